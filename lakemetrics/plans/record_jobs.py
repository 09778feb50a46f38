"""Jobs over stored lake records: the query script, the dashboard and the
summary reports.

``metric_records`` is the lake's content as a table (one row per stored row,
with its folder keys and file path).  Every job here works the same on a lake
read with :func:`lakemetrics.sources.lake.read_lake`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions import labels as L
from lakemetrics.functions import times as T
from lakemetrics.operators import records as R
from lakemetrics.schema import LAKE_COLUMNS, RECORD_COLUMNS
from lakemetrics.sources import lake
from lakemetrics.sources.tables import Tables

TODAY = "2026-03-28"


def _records(spark, root) -> DataFrame:
    return Tables(spark, root).metric_records


def project_records(spark: SparkSession, root: str, with_labels: bool = False) -> DataFrame:
    return R.project_records(_records(spark, root), with_labels)


def filter_records(spark: SparkSession, root: str, api_proxy: str = "checkout-gateway-v2",
                   metric: str = "") -> DataFrame:
    return R.filter_records(_records(spark, root), api_proxy, metric).select(*RECORD_COLUMNS)


def filter_selection(spark: SparkSession, root: str,
                     apps=("checkout-gateway-v2", "0815", "no-such-proxy"),
                     metrics=("request_count", "error_count")) -> DataFrame:
    return R.filter_selection(_records(spark, root), apps, metrics).select(*LAKE_COLUMNS)


def filter_day(spark: SparkSession, root: str, date: str | None = "2026-03-15", today: str = TODAY) -> DataFrame:
    return R.filter_day(_records(spark, root), date, today).select(*LAKE_COLUMNS)


def filter_last_days(spark: SparkSession, root: str, n: int = 3, today: str = TODAY) -> DataFrame:
    return R.filter_last_days(_records(spark, root), n, today).select(*LAKE_COLUMNS)


def filter_date_range(spark: SparkSession, root: str, start: str = "2026-02-25", end: str = "2026-03-03") -> DataFrame:
    return R.filter_date_range(_records(spark, root), start, end).select(*LAKE_COLUMNS)


def order_by_time(spark: SparkSession, root: str) -> DataFrame:
    return R.order_by_time(_records(spark, root).select(*RECORD_COLUMNS))


def preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return R.preview(_records(spark, root).select(*RECORD_COLUMNS), n)


def _file_name():
    return F.element_at(F.split("file_path", "/"), -1)


def combine_frames(spark: SparkSession, root: str) -> DataFrame:
    """Range-file rows (with labels) and snapshot rows (without) in one frame."""
    rec = _records(spark, root)
    a = rec.where(_file_name().startswith("metrics_")).select(*RECORD_COLUMNS)
    b = rec.where(_file_name() == "metrics.parquet").select(
        "timestamp", "metric_name", "value", "api_proxy", "date"
    )
    return R.combine(a, b).select(*RECORD_COLUMNS)


def total_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.total_requests(_records(spark, root))


def avg_response_time(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_response_time(_records(spark, root))


def error_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.error_counts(_records(spark, root))


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_totals(_records(spark, root))


def daily_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_requests(_records(spark, root))


def daily_peak(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_peak(_records(spark, root))


def time_series(spark: SparkSession, root: str) -> DataFrame:
    return R.time_series(_records(spark, root))


def available_dates(spark: SparkSession, root: str) -> DataFrame:
    return R.available_dates(_records(spark, root))


def available_proxies(spark: SparkSession, root: str, start: str = "2026-03-10", end: str = "2026-03-12") -> DataFrame:
    return R.available_proxies(_records(spark, root), start, end)


def default_proxies(spark: SparkSession, root: str, start: str = "2026-03-10", end: str = "2026-03-12") -> DataFrame:
    return R.default_proxies(R.available_proxies(_records(spark, root), start, end), 3)


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return R.date_bounds(_records(spark, root))


def selection_overview(spark: SparkSession, root: str, start: str = "2026-03-10", end: str = "2026-03-16",
                       apps=("checkout-gateway-v2", "0815", "retired-gateway")) -> DataFrame:
    return R.selection_overview(_records(spark, root), start, end, apps)


def gate_reports(spark: SparkSession, root: str, api_proxy: str = "checkout-gateway-v2",
                 start: str = "2026-03-21", end: str = "2026-03-28") -> DataFrame:
    sel = (F.col("api_proxy") == F.lit(api_proxy)) & R.folder_day().between(
        F.lit(T.to_date(start)), F.lit(T.to_date(end))
    )
    return R.gate_reports(_records(spark, root), sel)


def _page_selection(rec: DataFrame) -> DataFrame:
    return R.filter_date_range(rec, "2026-03-10", "2026-03-16").where(
        (F.col("metric_name") == "request_count") & (F.col("app") == "checkout-gateway-v2")
    )


PAGE_ORDER = ["timestamp", "api_proxy", "metric_name", "file_path", "labels_text"]


def paginate(spark: SparkSession, root: str, page: int = 3, page_size: int = 25) -> DataFrame:
    sel = _page_selection(_records(spark, root)).withColumn("labels_text", L.labels_text("labels"))
    out = R.paginate(sel, page, page_size, order=[F.col(c).asc() for c in PAGE_ORDER])
    return out.select("row_no", *R.REPORT_COLUMNS)


def page_count(spark: SparkSession, root: str) -> DataFrame:
    return R.page_count(_page_selection(_records(spark, root)))


def merge_slices(spark: SparkSession, root: str) -> DataFrame:
    return R.merge_slices(_records(spark, root)).select(
        "app", "metric_name", "labels", "timestamp", "value", "api_proxy", "date", "n_copies"
    )


def lake_hour_gaps(spark: SparkSession, root: str) -> DataFrame:
    return R.lake_hour_gaps(_records(spark, root))


def epoch_convert(spark: SparkSession, root: str) -> DataFrame:
    ts = _records(spark, root).select("timestamp").distinct()
    return ts.select(
        "timestamp",
        T.epoch_ms("timestamp").alias("epoch_ms"),
        F.floor(T.epoch_ms("timestamp") / 1000).cast("long").alias("epoch_s"),
        T.from_epoch_ms(T.epoch_ms("timestamp")).alias("back"),
    )


def label_value(spark: SparkSession, root: str, key: str = "error_type") -> DataFrame:
    lab = _records(spark, root).select(L.sorted_labels("labels").alias("labels")).distinct()
    return lab.select("labels", L.label_value("labels", key).alias("value"))


def labels_text(spark: SparkSession, root: str) -> DataFrame:
    lab = _records(spark, root).select(L.sorted_labels("labels").alias("labels")).distinct()
    return lab.select("labels", L.labels_text("labels").alias("text"))


# ------------------------------------------------------------ query script


@dataclass
class LakeReport:
    """What the query script produces: the selected rows, their preview, the
    CSV export (if any rows) and the summary reports that ran."""

    selection: DataFrame
    preview: DataFrame
    csv_path: str | None
    reports: dict


def run_lake_report(records: DataFrame, today=TODAY, last_days: int = 7, api_proxy: str = "",
                    metric: str = "request_count", csv_path: str | None = None) -> LakeReport:
    """Select rows of the last days (n + 1 folder days), a proxy and a metric;
    export them time-ordered; run each summary report whose metric occurs in the
    selection.  Fails when no folder day matches."""
    days = R.filter_last_days(records, last_days, today)
    if days.limit(1).count() == 0:
        raise FileNotFoundError(f"no lake folder for the {last_days + 1} days up to {today}")
    selected = R.filter_records(days, api_proxy, metric)
    rows = R.project_records(selected)
    written = lake.export_csv(rows, csv_path) if csv_path else False
    present = {r[0] for r in selected.select("metric_name").distinct().collect()}
    reports = {}
    for name, m in R.REPORT_METRICS.items():
        if m in present:
            reports[name] = lake.stage(getattr(R, name)(records), name)
    return LakeReport(rows, lake.stage(R.preview(rows, 5), "preview"), csv_path if written else None, reports)


def lake_report(spark: SparkSession, root: str, today: str = TODAY, last_days: int = 7,
                api_proxy: str = "", metric: str = "request_count", csv_path: str | None = None) -> DataFrame:
    """Run the query script (selection, CSV export, preview and the summary
    reports whose metric occurs) and return the selected rows in timestamp
    order."""
    from lakemetrics.session import work_dir

    csv_path = csv_path or work_dir(spark, "lake-report-csv")
    report = run_lake_report(_records(spark, root), today, last_days, api_proxy, metric, csv_path)
    return report.selection.orderBy("timestamp", "api_proxy", "value")


def export_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the query script's selection as CSV and read it back."""
    from lakemetrics.schema import RECORD
    from lakemetrics.session import work_dir

    out = out or work_dir(spark, "export-csv")
    rec = _records(spark, root)
    rows = R.project_records(R.filter_records(R.filter_last_days(rec, 7, TODAY), "", "request_count"))
    schema = RECORD.__class__([f for f in RECORD.fields if f.name != "labels"])
    if not lake.export_csv(rows, out, order=("timestamp", "api_proxy", "value")):
        return spark.createDataFrame([], schema)
    return lake.read_csv(spark, out, schema)


# --------------------------------------------------------------- dashboard


@dataclass
class DashboardView:
    """The dashboard's default view over a lake: the selection it makes and
    the tables it shows."""

    records: DataFrame
    days: list
    apps: list
    metric: str = "request_count"

    @property
    def selection(self) -> DataFrame:
        return R.filter_selection(self.records, self.apps, [self.metric])

    def overview(self) -> DataFrame:
        if not self.days:
            return self.records.sparkSession.createDataFrame([(0, 0, 0)], "n_records long, n_days int, n_proxies int")
        return R.selection_overview(self.records, min(self.days), max(self.days), self.apps, self.metric)

    def trend(self) -> DataFrame:
        return R.daily_totals_and_peaks(self.selection)

    def page(self, page: int, page_size: int = 25) -> DataFrame:
        return R.paginate(self.selection, page, page_size)

    def pages(self) -> DataFrame:
        return R.page_count(self.selection)


def default_dashboard(records: DataFrame, n_proxies: int = 3) -> DashboardView:
    """Every folder day holding rows, and the first apps in code-point order
    among them.  Only these short lists reach the driver."""
    days = [dt.date(*map(int, r[0].split("-"))) for r in R.available_dates(records).collect()]
    if not days:
        return DashboardView(records, [], [])
    avail = R.available_proxies(records, min(days), max(days))
    apps = [r["app"] for r in R.default_proxies(avail, n_proxies).orderBy("rank").collect()]
    return DashboardView(records, days, apps)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals and peaks of the default selection.  Its overview and first page are
    stored under the checkpoint folder on the way."""
    view = default_dashboard(_records(spark, root))
    lake.stage(view.overview(), "dashboard-overview")
    if not view.apps:
        return spark.createDataFrame([], "date string, api_proxy string, total_requests double, max_requests double")
    lake.stage(view.page(1), "dashboard-page")
    return view.trend()


def sql_over_metrics(spark: SparkSession, root: str,
                     sql: str = "SELECT api_proxy, metric_name, count(*) AS n_rows, sum(value) AS total "
                                "FROM metrics_data GROUP BY api_proxy, metric_name",
                     view: str = "metrics_data", args: dict | None = None) -> DataFrame:
    """Run the user's SQL over the selected rows, exposed as a temporary view.  It may use
    ``label_value(labels, name)`` and ``api_proxy_of(labels)``."""
    L.register_functions(spark)
    sel = R.filter_last_days(_records(spark, root), 7, TODAY)
    sel.select(*LAKE_COLUMNS).createOrReplaceTempView(view)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def path_keys(spark: SparkSession, root: str) -> DataFrame:
    return lake.path_keys(Tables(spark, root).lake_files)


def lake_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lake.lake_audit(t.lake_files, t.metric_records)


# ------------------------------------------------------------- rewriting


def write_encoded(spark: SparkSession, root: str, out: str | None = None, codec: str = "zstd",
                  row_group_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Write the records as a partitioned lake with a codec and row-group size,
    then read the lake back."""
    from lakemetrics.session import work_dir

    out = out or work_dir(spark, "encoded")
    lake.write_encoded(_records(spark, root).select(*LAKE_COLUMNS), out, codec, row_group_bytes)
    return lake.read_lake(spark, out)


def lake_compaction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compact the lake content: each point once, few files per partition.
    The compacted partitions replace the old ones as wholes; the result is
    the compacted lake read back."""
    from lakemetrics.session import work_dir

    out = out or work_dir(spark, "compacted")
    lake.replace_partitions(R.compact_records(_records(spark, root)), out)
    return lake.read_lake(spark, out)


def compact_lake(spark: SparkSession, root: str) -> None:
    """Compact a lake in place.  A partition whose points are all kept in others is left
    without rows."""
    lake.replace_all(R.compact_records(lake.read_lake(spark, root)), root)


def lake_migration(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Move the rows of all old lakes into one new lake below ``out`` and return its content.

    Range data and daily snapshots get lakes of their own (``range``, ``snapshot``), and
    ``report`` says what became of each old lake's rows.  The old lakes are only read.  Rows
    that the new lake holds already are kept, so migrating again changes nothing.  Fails if a
    point is missing afterwards."""
    from lakemetrics.session import work_dir

    out = (out or work_dir(spark, "migrated")).rstrip("/")
    stored = R.stored_points(_records(spark, root))
    migrated = lake.stage(R.migrated_records(stored), "migrated-points")
    frames = []
    for kind in ("range", "snapshot"):
        lake.upsert_range(migrated.where(F.col("kind") == kind), f"{out}/{kind}")
        frames.append(lake.read_lake(spark, f"{out}/{kind}").select(F.lit(kind).alias("kind"), *LAKE_COLUMNS))
    moved = R.combine(*frames)
    lost = stored.select(*R.POINT).join(moved.select(*R.POINT), R.POINT, "left_anti")
    if not lost.isEmpty():
        raise RuntimeError(f"points of the old lakes are missing below {out}, such as {lost.first()}")
    R.migration_report(stored, migrated).write.mode("overwrite").parquet(f"{out}/report")
    return moved


def traffic_forecast(spark: SparkSession, root: str, until: str = f"{TODAY}T00:00:00Z") -> DataFrame:
    """Hourly requests expected of each stored series in the day after ``until``."""
    in_range_file = F.substring_index("file_path", "/", -1).startswith("metrics_")
    rows = _records(spark, root).where(in_range_file & (F.col("metric_name") == "request_count"))
    points = R.merge_slices(rows.where(F.col("timestamp") <= T.from_epoch_ms(F.lit(T.to_ms(until)))))
    finite = ~F.isnan("value") & (F.abs("value") < float("inf"))
    return R.traffic_forecast(points.where(finite), until)


def service_level_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily service levels of every configured proxy."""
    return R.service_levels(_records(spark, root), Tables(spark, root).api_proxies)


# Reference statements of the report jobs for DuckDB, over the tables
# registered as views under their own names.

_FOLDER_DAY_SQL = "make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER))"

TOTAL_REQUESTS_SQL = """
SELECT api_proxy, sum(value) AS total_requests FROM metric_records
WHERE metric_name = 'request_count' GROUP BY api_proxy"""

AVG_RESPONSE_TIME_SQL = """
SELECT api_proxy, avg(value) AS avg_response_time_ms FROM metric_records
WHERE metric_name = 'response_time' GROUP BY api_proxy"""

ERROR_COUNTS_SQL = """
SELECT api_proxy, list_filter(labels, lambda e: e.key = 'error_type')[1].value AS error_type,
  sum(value) AS error_count
FROM metric_records WHERE metric_name = 'error_count' GROUP BY ALL"""

DAILY_TOTALS_SQL = """
SELECT date, api_proxy, sum(value) AS total_requests FROM metric_records
WHERE metric_name = 'request_count' GROUP BY date, api_proxy"""

DAILY_REQUESTS_SQL = """
SELECT date, api_proxy, sum(value) AS daily_requests FROM metric_records
WHERE metric_name = 'request_count' GROUP BY date, api_proxy"""

DAILY_PEAK_SQL = """
SELECT date, api_proxy, max(total) AS max_requests FROM (
  SELECT date, api_proxy, timestamp, sum(value) AS total FROM metric_records
  WHERE metric_name = 'request_count' GROUP BY ALL)
GROUP BY date, api_proxy"""

AVAILABLE_DATES_SQL = """
SELECT DISTINCT concat_ws('-', year, month, day) AS date FROM metric_records"""

DATE_BOUNDS_SQL = f"""
SELECT min({_FOLDER_DAY_SQL}) AS first_date, max({_FOLDER_DAY_SQL}) AS last_date FROM metric_records"""

TIME_SERIES_SQL = """
SELECT api_proxy, timestamp, value FROM metric_records WHERE metric_name = 'request_count'"""

FILTER_RECORDS_SQL = """
SELECT timestamp, metric_name, value, api_proxy, labels, date FROM metric_records
WHERE api_proxy = 'checkout-gateway-v2'"""

_LAKE_COLUMNS_SQL = "timestamp, metric_name, value, api_proxy, labels, date, year, month, day, app"

FILTER_DAY_SQL = f"""
SELECT {_LAKE_COLUMNS_SQL} FROM metric_records WHERE {_FOLDER_DAY_SQL} = DATE '2026-03-15'"""

FILTER_LAST_DAYS_SQL = f"""
SELECT {_LAKE_COLUMNS_SQL} FROM metric_records
WHERE {_FOLDER_DAY_SQL} BETWEEN DATE '2026-03-25' AND DATE '2026-03-28'"""

FILTER_DATE_RANGE_SQL = f"""
SELECT {_LAKE_COLUMNS_SQL} FROM metric_records
WHERE {_FOLDER_DAY_SQL} BETWEEN DATE '2026-02-25' AND DATE '2026-03-03'"""

PROJECT_RECORDS_SQL = """
SELECT timestamp, metric_name, value, api_proxy, date FROM metric_records"""

EPOCH_CONVERT_SQL = """
SELECT DISTINCT timestamp, epoch_ms(timestamp) AS epoch_ms,
  CAST(floor(epoch_ms(timestamp) / 1000.0) AS BIGINT) AS epoch_s, timestamp AS back
FROM metric_records"""

LABEL_VALUE_SQL = """
SELECT labels, list_filter(labels, lambda e: e.key = 'error_type')[1].value AS value
FROM (SELECT DISTINCT list_sort(labels) AS labels FROM metric_records)"""

AVAILABLE_PROXIES_SQL = f"""
WITH chosen AS (
  SELECT DISTINCT app FROM metric_records
  WHERE {_FOLDER_DAY_SQL} BETWEEN DATE '2026-03-10' AND DATE '2026-03-12')
SELECT app FROM chosen
UNION ALL
SELECT DISTINCT app FROM metric_records WHERE NOT EXISTS (SELECT 1 FROM chosen)"""

DEFAULT_PROXIES_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, app FROM (
  SELECT app, row_number() OVER (ORDER BY app) AS rank FROM ({AVAILABLE_PROXIES_SQL}))
WHERE rank <= 3"""

SELECTION_OVERVIEW_SQL = f"""
SELECT count(*) AS n_records, CAST(7 AS INTEGER) AS n_days, CAST(3 AS INTEGER) AS n_proxies
FROM metric_records
WHERE {_FOLDER_DAY_SQL} BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'
  AND app IN ('checkout-gateway-v2', '0815', 'retired-gateway') AND metric_name = 'request_count'"""

PATH_KEYS_SQL = """
SELECT path,
  CASE WHEN strpos(path, '/year=') > 0 THEN path[1:strpos(path, '/year=') - 1] END AS root,
  CASE WHEN regexp_matches(path, '(^|/)year=[^/]*/') THEN regexp_extract(path, '(?:^|/)year=([^/]*)/', 1) END AS year,
  CASE WHEN regexp_matches(path, '(^|/)month=[^/]*/') THEN regexp_extract(path, '(?:^|/)month=([^/]*)/', 1) END AS month,
  CASE WHEN regexp_matches(path, '(^|/)day=[^/]*/') THEN regexp_extract(path, '(?:^|/)day=([^/]*)/', 1) END AS day,
  CASE WHEN regexp_matches(path, '(^|/)app=[^/]*/') THEN regexp_extract(path, '(?:^|/)app=([^/]*)/', 1) END AS app,
  regexp_extract(path, '[^/]*$') AS file,
  suffix(regexp_extract(path, '[^/]*$'), '.parquet') AS is_parquet
FROM lake_files"""

MERGE_SLICES_SQL = """
SELECT app, metric_name, list_sort(labels) AS labels, timestamp, max(value) AS value,
  max(api_proxy) AS api_proxy, max(date) AS date, count(*) AS n_copies
FROM metric_records GROUP BY app, metric_name, list_sort(labels), timestamp"""

LAKE_MIGRATION_SQL = """
WITH r AS (
  SELECT *, CASE WHEN regexp_extract(file_path, '[^/]*$') = 'metrics.parquet' THEN 'snapshot' ELSE 'range' END AS kind,
    list_sort(labels) AS sorted
  FROM metric_records)
SELECT kind, timestamp, metric_name, max(value) AS value,
  coalesce(list_filter(sorted, lambda e: e.key = 'apiproxy')[1].value,
           list_filter(sorted, lambda e: e.key = 'app')[1].value, '') AS api_proxy,
  sorted AS labels, strftime(make_timestamp(epoch_us(timestamp)), '%Y-%m-%d') AS date,
  strftime(make_timestamp(epoch_us(timestamp)), '%Y') AS year,
  strftime(make_timestamp(epoch_us(timestamp)), '%m') AS month,
  strftime(make_timestamp(epoch_us(timestamp)), '%d') AS day, app
FROM r GROUP BY kind, app, metric_name, sorted, timestamp"""

LAKE_HOUR_GAPS_SQL = r"""
WITH r AS (
  SELECT app, metric_name, epoch_ms(timestamp) AS ms FROM metric_records
  WHERE regexp_extract(file_path, '[^/]*$') LIKE 'metrics\_%' ESCAPE '\'
    AND metric_name IN ('request_count', 'error_count')),
b AS (
  SELECT app, metric_name, CAST(ceil(min(ms) / 3600000) AS BIGINT) * 3600000 AS h0,
    CAST(floor(max(ms) / 3600000) AS BIGINT) * 3600000 AS h1
  FROM r GROUP BY app, metric_name),
hours AS (SELECT app, metric_name, unnest(range(h0, h1 + 1, 3600000)) AS ms FROM b WHERE h0 <= h1),
stored AS (SELECT DISTINCT app, metric_name, ms FROM r WHERE ms % 3600000 = 0)
SELECT app, metric_name, make_timestamp(ms * 1000) AS timestamp FROM hours h
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.app = h.app AND s.metric_name = h.metric_name AND s.ms = h.ms)"""

PAGE_COUNT_SQL = f"""
WITH n AS (
  SELECT count(*) AS total_rows FROM metric_records
  WHERE metric_name = 'request_count' AND app = 'checkout-gateway-v2'
    AND {_FOLDER_DAY_SQL} BETWEEN DATE '2026-03-10' AND DATE '2026-03-16')
SELECT CAST(s.page_size AS INTEGER) AS page_size, n.total_rows,
  CAST(greatest(1, ceil(n.total_rows / s.page_size)) AS BIGINT) AS total_pages
FROM (VALUES (10), (25), (50), (100)) s(page_size) CROSS JOIN n"""

GATE_REPORTS_SQL = f"""
WITH sel AS (
  SELECT DISTINCT metric_name FROM metric_records
  WHERE api_proxy = 'checkout-gateway-v2' AND {_FOLDER_DAY_SQL} BETWEEN DATE '2026-03-21' AND DATE '2026-03-28'),
r AS (SELECT * FROM (VALUES ('total_requests', 'request_count'), ('avg_response_time', 'response_time'),
                            ('error_counts', 'error_count')) v(report, metric)),
n AS (SELECT metric_name, count(*) AS n FROM metric_records GROUP BY metric_name)
SELECT r.report, r.metric IN (SELECT metric_name FROM sel) AS runs,
  CASE WHEN r.metric IN (SELECT metric_name FROM sel) THEN coalesce(n.n, 0) ELSE 0 END AS n_rows
FROM r LEFT JOIN n ON n.metric_name = r.metric"""

DASHBOARD_REFRESH_SQL = """
WITH apps AS (SELECT DISTINCT app FROM metric_records ORDER BY app LIMIT 3),
per_ts AS (
  SELECT date, api_proxy, timestamp, sum(value) AS s FROM metric_records
  WHERE metric_name = 'request_count' AND app IN (SELECT app FROM apps) GROUP BY ALL)
SELECT date, api_proxy, sum(s) AS total_requests, max(s) AS max_requests FROM per_ts GROUP BY date, api_proxy"""

_KEY_SQL = ("CASE WHEN regexp_matches({p}, '(^|/){k}=[^/]*/') "
            "THEN regexp_extract({p}, '(?:^|/){k}=([^/]*)/', 1) END")


def _audit_keys_sql(p: str) -> str:
    y, m, d, a = (_KEY_SQL.format(p=p, k=k) for k in ("year", "month", "day", "app"))
    date = f"CASE WHEN ({y}) IS NOT NULL AND ({m}) IS NOT NULL AND ({d}) IS NOT NULL THEN ({y}) || '-' || ({m}) || '-' || ({d}) END"
    return f"{date} AS date, {a} AS app"


LAKE_AUDIT_SQL = f"""
WITH n AS (SELECT file_path AS path, count(*) AS n_rows FROM metric_records GROUP BY file_path),
f AS (
  SELECT l.path, {_audit_keys_sql('l.path')}, regexp_extract(l.path, '[^/]*$') AS file,
    coalesce(n.n_rows, 0) AS n_rows
  FROM lake_files l LEFT JOIN n ON n.path = l.path),
folders AS (
  SELECT regexp_extract(path, '^(.*/app=[^/]*)/[^/]*$', 1) AS folder, bool_or(suffix(path, '.parquet')) AS has_pq
  FROM lake_files GROUP BY 1)
SELECT path, date, app, file, n_rows,
  CASE WHEN suffix(file, '.parquet') AND n_rows > 0 THEN 'read'
       WHEN suffix(file, '.parquet') THEN 'no_rows' ELSE 'skipped' END AS status
FROM f
UNION ALL
SELECT folder AS path, {_audit_keys_sql("folder || '/'")}, CAST(NULL AS VARCHAR) AS file,
  CAST(0 AS BIGINT) AS n_rows, 'no_parquet' AS status
FROM folders WHERE folder <> '' AND NOT has_pq"""

COMBINE_FRAMES_SQL = """
SELECT timestamp, metric_name, value, api_proxy, labels, date FROM metric_records
WHERE starts_with(regexp_extract(file_path, '[^/]*$'), 'metrics_')
UNION ALL
SELECT timestamp, metric_name, value, api_proxy, CAST(NULL AS STRUCT(key VARCHAR, value VARCHAR)[]) AS labels, date
FROM metric_records WHERE regexp_extract(file_path, '[^/]*$') = 'metrics.parquet'"""

LAKE_REPORT_SQL = f"""
SELECT timestamp, metric_name, value, api_proxy, date FROM metric_records
WHERE {_FOLDER_DAY_SQL} BETWEEN DATE '2026-03-21' AND DATE '2026-03-28' AND metric_name = 'request_count'"""

EXPORT_CSV_SQL = LAKE_REPORT_SQL

ORDER_BY_TIME_SQL = """
SELECT timestamp, metric_name, value, api_proxy, labels, date FROM metric_records"""

SERVICE_LEVEL_REPORT_SQL = r"""
WITH r AS (SELECT * FROM metric_records WHERE regexp_extract(file_path, '[^/]*$') LIKE 'metrics\_%' ESCAPE '\'),
m AS (SELECT app, metric_name, list_sort(labels) AS labels, timestamp, max(value) AS value, max(date) AS date
      FROM r GROUP BY app, metric_name, list_sort(labels), timestamp),
d AS (SELECT app, date, sum(value) FILTER (metric_name = 'request_count') AS requests,
        sum(value) FILTER (metric_name = 'error_count') AS errors,
        avg(value) FILTER (metric_name = 'response_time') AS avg_response_time_ms,
        count(DISTINCT timestamp) FILTER (metric_name = 'request_count') AS n_hours
      FROM m GROUP BY ALL),
p AS (SELECT app, min({'team': team, 'tier': tier}) AS o FROM api_proxies GROUP BY app)
SELECT p.app, c.date, o.team AS team, o.tier AS tier, requests, errors,
  CASE WHEN requests <> 0 THEN errors / requests END AS error_share, avg_response_time_ms, coalesce(n_hours, 0) AS n_hours
FROM p CROSS JOIN (SELECT DISTINCT date FROM r) c LEFT JOIN d ON d.app = p.app AND d.date = c.date"""
