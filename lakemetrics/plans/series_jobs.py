"""Jobs over the raw sample table.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The evaluation period is a parameter; its default is the hourly
grid over March 2026 that the sample tables cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions import labels as L
from lakemetrics.functions import times as T
from lakemetrics.operators import metrics as M
from lakemetrics.operators import quality as Q
from lakemetrics.operators import series as S
from lakemetrics.operators import summaries as H
from lakemetrics.schema import LAKE_COLUMNS
from lakemetrics.session import work_dir
from lakemetrics.sources import lake
from lakemetrics.sources.tables import Tables

PERIOD_START = "2026-03-01T00:00:00Z"
PERIOD_END = "2026-03-29T00:00:00Z"
HOURLY = S.Grid.of(PERIOD_START, PERIOD_END, 3600)


def _samples(spark, root, metrics=None) -> DataFrame:
    s = Tables(spark, root).metric_samples
    return s.where(F.col("metric").isin(list(metrics))) if metrics else s


def clean_samples(spark: SparkSession, root: str) -> DataFrame:
    """One value per series and millisecond, flagging redelivered rows and
    conflicting values.  The rows are stored in one pass; those in conflict go to a
    quarantine folder of their own."""
    cleaned = S.clean_samples(_samples(spark, root))
    # Kept as a number, since stored timestamps may be cut to milliseconds.
    stored = cleaned.withColumn("received_at", F.unix_micros("received_at")).withColumn("quarantine", F.col("conflict"))
    path = work_dir(spark, "clean-samples")
    stored.write.partitionBy("quarantine").parquet(path)
    rows = spark.read.schema(stored.schema).parquet(path)
    return rows.withColumn("received_at", F.timestamp_micros("received_at")).select(*cleaned.columns)


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Every counter reset of every counter series."""
    return S.counter_resets(_samples(spark, root, S.COUNTERS))


def counter_increase(spark: SparkSession, root: str, grid: S.Grid = HOURLY, window_s: int = 3600) -> DataFrame:
    """One-hour increase of every counter series at each hourly instant."""
    return S.counter_increase(_samples(spark, root, S.COUNTERS), window_s, grid)


def latest_value(spark: SparkSession, root: str, grid: S.Grid = HOURLY, lookback_s: int = 300) -> DataFrame:
    """Latest response-time gauge value of every series at each hourly instant."""
    return S.latest_value(_samples(spark, root, S.GAUGES), grid, lookback_s)


def select_series(spark: SparkSession, root: str, metric: str = "apigee_request_count",
                  matchers=(("apiproxy", "checkout-gateway-v2"), ("environment", "prod"))) -> DataFrame:
    """Raw samples picked by a selector ``metric{k="v", ...}``."""
    return S.select_series(_samples(spark, root), metric, dict(matchers)).select(
        "metric", "labels", "ts", "value", "received_at"
    )


def sum_by(spark: SparkSession, root: str, by=("app", "environment")) -> DataFrame:
    """Per-series hourly increases of the mesh request counter summed by labels."""
    inc = S.counter_increase(_samples(spark, root, ["istio_requests_total"]), 3600, HOURLY)
    return S.sum_by(inc, list(by))


def avg_by(spark: SparkSession, root: str, by=("apiproxy", "environment")) -> DataFrame:
    """Latest response times averaged across series by labels."""
    last = S.latest_value(_samples(spark, root, S.GAUGES), HOURLY, 300)
    return S.avg_by(last, list(by))


def samples_to_lake(spark: SparkSession, root: str, lake_root: str | None = None,
                    grid: S.Grid = HOURLY, compression: str = "snappy", summary_root: str | None = None) -> DataFrame:
    """Evaluate every usable configured definition for every configured proxy and upsert
    the results into a partitioned lake; a re-run replaces the same points and so adds no
    duplicates.  Returns the lake.

    Samples are read once, to summarise them by the hour.  With ``summary_root``, the
    summaries stored there are used instead."""
    t = Tables(spark, root)
    specs = M.specs_from_definitions(t.metric_definitions)
    if summary_root:
        summaries = H.read_summaries(spark, summary_root)
    else:
        used = _samples(spark, root, sorted({s.source_metric for s in specs}))
        summaries = lake.stage(H.hourly_summaries(used), "summaries")
    recs = M.definition_records(summaries, t.api_proxies, specs, grid)
    lake_root = lake_root or work_dir(spark, "samples-lake")
    lake.upsert_range(recs.select(*LAKE_COLUMNS), lake_root, compression)
    return lake.read_lake(spark, lake_root)


def series_summaries_to_lake(spark: SparkSession, root: str, summary_root: str | None = None,
                             grid: S.Grid = HOURLY) -> DataFrame:
    """Add all samples to a store of hourly summaries and return them.  The hourly request
    counts that follow from them are stored beside, as ``hourly_request_count``."""
    summary_root = summary_root or work_dir(spark, "series-summaries")
    H.add_samples(_samples(spark, root), summary_root)
    summaries = H.read_summaries(spark, summary_root)
    hourly = M.definition_records(summaries, _proxies(spark, root), [M.HOURLY_REQUEST_COUNT], grid)
    hourly.select("app", "timestamp", "value").write.mode("overwrite").parquet(f"{summary_root}/hourly_request_count")
    return summaries


def _proxies(spark, root):
    return Tables(spark, root).api_proxies


def hourly_request_count(spark: SparkSession, root: str, grid: S.Grid = HOURLY) -> DataFrame:
    return M.hourly_request_count(Tables(spark, root).metric_samples, _proxies(spark, root), grid)


def daily_request_count(spark: SparkSession, root: str, grid: S.Grid = HOURLY) -> DataFrame:
    return M.daily_request_count(Tables(spark, root).metric_samples, _proxies(spark, root), grid)


def mean_response_time(spark: SparkSession, root: str, grid: S.Grid = HOURLY) -> DataFrame:
    return M.mean_response_time(Tables(spark, root).metric_samples, _proxies(spark, root), grid)


def daily_error_count(spark: SparkSession, root: str, grid: S.Grid = HOURLY) -> DataFrame:
    return M.daily_error_count(Tables(spark, root).metric_samples, _proxies(spark, root), grid)


def response_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th and 99th percentile response time per day, proxy and environment."""
    return M.response_time_percentiles(Tables(spark, root).metric_samples, _proxies(spark, root))


def scrape_outages(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which monitoring was blind to a configured proxy."""
    return Q.scrape_outages(Tables(spark, root).metric_samples, _proxies(spark, root))


def lake_reconciliation(spark: SparkSession, root: str, grid: S.Grid = HOURLY) -> DataFrame:
    """Stored hourly request counts of configured proxies beside those recomputed from samples."""
    from lakemetrics.operators import records as R

    t = Tables(spark, root)
    in_range_file = F.element_at(F.split("file_path", "/"), -1).startswith("metrics_")
    ms = T.epoch_ms("timestamp")
    on_grid = (F.unix_micros("timestamp") % (grid.step_ms * 1000) == 0) & ms.between(grid.start_ms, grid.end_ms)
    kept = t.metric_records.where((F.col("metric_name") == "request_count") & in_range_file & on_grid)
    stored = R.merge_slices(kept.join(t.api_proxies.select("app").distinct(), "app", "left_semi"))
    sums = stored.groupBy("app", "timestamp").agg(F.sum("value").alias("value"))
    return Q.reconcile_hours(sums, hourly_request_count(spark, root, grid))


def error_share(spark: SparkSession, root: str, grid: S.Grid = HOURLY) -> DataFrame:
    """Hourly gateway errors per request."""
    return M.error_share(Tables(spark, root).metric_samples, _proxies(spark, root), grid)


def traffic_spikes(spark: SparkSession, root: str, grid: S.Grid = HOURLY) -> DataFrame:
    """Hours whose request count departs strongly from the day before."""
    return M.traffic_spikes(hourly_request_count(spark, root, grid))


def end_of_day_total(spark: SparkSession, root: str, first_day: str = "2026-03-01",
                     last_day: str = "2026-03-28") -> DataFrame:
    return M.end_of_day_total(Tables(spark, root).metric_samples, _proxies(spark, root), first_day, last_day)


def late_hours_to_recollect(spark: SparkSession, root: str, grid: S.Grid = HOURLY,
                            lateness_s: int = 600) -> DataFrame:
    """Proxy hours whose request count used late samples."""
    return Q.late_hours(Tables(spark, root).metric_samples, _proxies(spark, root), grid, lateness_s)


def unconfigured_series(spark: SparkSession, root: str) -> DataFrame:
    return Q.unconfigured_series(Tables(spark, root).metric_samples, _proxies(spark, root))


def label_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct label set, key-sorted, with its size."""
    lab = _samples(spark, root).select(L.sorted_labels("labels").alias("labels")).distinct()
    return lab.select("labels", F.size("labels").cast("int").alias("n_labels"))


def resolve_api_proxy(spark: SparkSession, root: str) -> DataFrame:
    """The proxy named by every distinct label set."""
    lab = _samples(spark, root).select(L.sorted_labels("labels").alias("labels")).distinct()
    return lab.select("labels", L.resolve_api_proxy("labels").alias("api_proxy"))


def utc_date(spark: SparkSession, root: str) -> DataFrame:
    """UTC day text of every distinct sample time."""
    ts = _samples(spark, root).select("ts").distinct()
    return ts.select("ts", T.utc_date_text("ts").alias("date"))


# Brute-force statements of the same results for DuckDB, over the tables
# registered as views under their own names.  The window joins below test
# every (sample, instant) pair, which is what the bucketed Spark plan avoids.

_CLEAN_COUNTERS_SQL = """
  s AS (
    SELECT metric, list_sort(labels) AS labels, epoch_us(ts) // 1000 AS ts_ms, max(value) AS value
    FROM metric_samples
    WHERE metric IN ('istio_requests_total','apigee_request_count','apigee_error_count') AND (isfinite(value) OR isinf(value))
    GROUP BY ALL),
  c AS (
    SELECT *, CASE WHEN value < lag(value) OVER w THEN lag(value) OVER w ELSE 0 END AS corr
    FROM s WINDOW w AS (PARTITION BY metric, labels ORDER BY ts_ms))
"""


def _increase_sql(window_ms: int, grid_sql: str, where: str = "TRUE") -> str:
    return f"""
WITH {_CLEAN_COUNTERS_SQL},
  g AS ({grid_sql}),
  w AS (
    SELECT metric, labels, t_ms, count(*) AS n,
      min(ts_ms) / 1000.0 AS t_first, arg_min(value, ts_ms) AS first,
      max(ts_ms) / 1000.0 AS t_last, arg_max(value, ts_ms) AS last,
      sum(corr) - arg_min(corr, ts_ms) AS resets
    FROM c JOIN g ON c.ts_ms > g.t_ms - {window_ms} AND c.ts_ms <= g.t_ms
    WHERE {where}
    GROUP BY ALL HAVING count(*) >= 2),
  x AS (
    SELECT *, last - first + resets AS raw, t_last - t_first AS span,
      (t_last - t_first) / (n - 1) AS gap,
      t_first - (t_ms / 1000.0 - {window_ms / 1000.0}) AS head0, t_ms / 1000.0 - t_last AS tail0
    FROM w),
  y AS (
    SELECT *, CASE WHEN head0 >= gap * 1.1 THEN gap / 2 ELSE head0 END AS head1,
      CASE WHEN tail0 >= gap * 1.1 THEN gap / 2 ELSE tail0 END AS tail
    FROM x),
  z AS (
    SELECT *, CASE WHEN raw > 0 AND first >= 0 THEN least(head1, span * first / raw) ELSE head1 END AS head
    FROM y)
SELECT metric, labels, make_timestamp(t_ms * 1000) AS timestamp, raw * (span + head + tail) / span AS value
FROM z"""


HOURLY_GRID_SQL = (
    "SELECT range AS t_ms FROM range(epoch_ms(TIMESTAMP '2026-03-01 00:00:00'), "
    "epoch_ms(TIMESTAMP '2026-03-29 00:00:00') + 1, 3600000)"
)

COUNTER_INCREASE_SQL = _increase_sql(3_600_000, HOURLY_GRID_SQL)

HOURLY_REQUEST_COUNT_SQL = f"""
WITH inc AS ({_increase_sql(3_600_000, HOURLY_GRID_SQL, "c.metric = 'istio_requests_total'")})
SELECT p.app, i.timestamp, sum(i.value) AS value
FROM inc i JOIN (SELECT DISTINCT app FROM api_proxies) p
  ON list_filter(i.labels, lambda e: e.key = 'app')[1].value = p.app
GROUP BY ALL"""

DAILY_REQUEST_COUNT_SQL = f"""
WITH inc AS ({_increase_sql(86_400_000, HOURLY_GRID_SQL, "c.metric = 'apigee_request_count'")})
SELECT p.app, list_filter(i.labels, lambda e: e.key = 'environment')[1].value AS environment,
  i.timestamp, sum(i.value) AS value
FROM inc i JOIN (SELECT DISTINCT app FROM api_proxies) p
  ON list_filter(i.labels, lambda e: e.key = 'apiproxy')[1].value = p.app
GROUP BY ALL"""

DAILY_ERROR_COUNT_SQL = f"""
WITH inc AS ({_increase_sql(86_400_000, HOURLY_GRID_SQL, "c.metric = 'apigee_error_count'")})
SELECT p.app, list_filter(i.labels, lambda e: e.key = 'environment')[1].value AS environment,
  list_filter(i.labels, lambda e: e.key = 'error_type')[1].value AS error_type,
  i.timestamp, sum(i.value) AS value
FROM inc i JOIN (SELECT DISTINCT app FROM api_proxies) p
  ON list_filter(i.labels, lambda e: e.key = 'apiproxy')[1].value = p.app
GROUP BY ALL"""

END_OF_DAY_TOTAL_SQL = f"""
WITH inc AS ({_increase_sql(
    86_400_000,
    "SELECT range AS t_ms FROM range(epoch_ms(TIMESTAMP '2026-03-01 23:59:59'), "
    "epoch_ms(TIMESTAMP '2026-03-28 23:59:59') + 1, 86400000)",
    "c.metric = 'istio_requests_total'")})
SELECT p.app, CAST(i.timestamp AS DATE) AS date, sum(i.value) AS value
FROM inc i JOIN (SELECT DISTINCT app FROM api_proxies) p
  ON list_filter(i.labels, lambda e: e.key = 'app')[1].value = p.app
GROUP BY ALL"""

_LATEST_SQL = """
WITH s AS (
    SELECT metric, list_sort(labels) AS labels, epoch_us(ts) // 1000 AS ts_ms, max(value) AS value
    FROM metric_samples WHERE metric = 'apigee_response_time_ms' AND (isfinite(value) OR isinf(value))
    GROUP BY ALL),
  g AS (""" + HOURLY_GRID_SQL + """)
SELECT metric, labels, make_timestamp(t_ms * 1000) AS timestamp, arg_max(value, ts_ms) AS value
FROM s JOIN g ON s.ts_ms > g.t_ms - 300000 AND s.ts_ms <= g.t_ms
GROUP BY ALL"""

LATEST_VALUE_SQL = _LATEST_SQL

MEAN_RESPONSE_TIME_SQL = f"""
WITH l AS ({_LATEST_SQL})
SELECT p.app, list_filter(l.labels, lambda e: e.key = 'environment')[1].value AS environment,
  l.timestamp, avg(l.value) AS value
FROM l JOIN (SELECT DISTINCT app FROM api_proxies) p
  ON list_filter(l.labels, lambda e: e.key = 'apiproxy')[1].value = p.app
GROUP BY ALL"""

COUNTER_RESETS_SQL = """
WITH s AS (
    SELECT metric, list_sort(labels) AS labels, epoch_us(ts) // 1000 AS ts_ms, max(value) AS value
    FROM metric_samples
    WHERE metric IN ('istio_requests_total','apigee_request_count','apigee_error_count') AND (isfinite(value) OR isinf(value))
    GROUP BY ALL),
  l AS (SELECT *, lag(ts_ms) OVER w AS p_ms, lag(value) OVER w AS previous_value
        FROM s WINDOW w AS (PARTITION BY metric, labels ORDER BY ts_ms))
SELECT metric, labels, make_timestamp(ts_ms * 1000) AS ts, make_timestamp(p_ms * 1000) AS previous_ts,
  previous_value, value
FROM l WHERE value < previous_value"""

CLEAN_SAMPLES_SQL = """
SELECT metric, list_sort(labels) AS labels, make_timestamp((epoch_us(ts) // 1000) * 1000) AS ts,
  coalesce(max(value) FILTER (WHERE (isfinite(value) OR isinf(value))), max(value)) AS value,
  count(*) AS n_rows,
  count(DISTINCT value) AS n_values,
  count(DISTINCT value) > 1 AS conflict,
  min(received_at) AS received_at
FROM metric_samples GROUP BY metric, list_sort(labels), epoch_us(ts) // 1000"""

SERIES_SUMMARIES_SQL = """
WITH s AS (
    SELECT metric, list_sort(labels) AS labels, epoch_us(ts) // 1000 AS ts_ms, max(value) AS value
    FROM metric_samples WHERE isfinite(value) OR isinf(value) GROUP BY ALL),
  h AS (SELECT *, ((ts_ms + 3599999) // 3600000) * 3600000 AS h_ms FROM s),
  l AS (SELECT *, lag(value) OVER (PARTITION BY metric, labels, h_ms ORDER BY ts_ms) AS before FROM h)
SELECT metric, labels, make_timestamp(h_ms * 1000) AS timestamp, count(*) AS n_samples,
  make_timestamp(min(ts_ms) * 1000) AS first_ts, arg_min(value, ts_ms) AS first_value,
  make_timestamp(max(ts_ms) * 1000) AS last_ts, arg_max(value, ts_ms) AS last_value,
  coalesce(sum(before) FILTER (value < before), 0) AS reset_sum,
  min(value) AS min_value, max(value) AS max_value, sum(value) AS sum_value
FROM l GROUP BY metric, labels, h_ms"""

LATE_HOURS_TO_RECOLLECT_SQL = """
WITH s AS (
    SELECT p.app, epoch_us(ts) // 1000 AS ts_ms, epoch_us(received_at) AS rx_us
    FROM metric_samples m JOIN (SELECT DISTINCT app FROM api_proxies) p
      ON list_filter(m.labels, lambda e: e.key = 'app')[1].value = p.app
    WHERE m.metric = 'istio_requests_total' AND (isfinite(m.value) OR isinf(m.value))),
  g AS (""" + HOURLY_GRID_SQL + """)
SELECT app, make_timestamp(t_ms * 1000) AS timestamp, count(*) AS n_late,
  max((rx_us - t_ms * 1000) // 1000000) AS max_delay_s
FROM s JOIN g ON s.ts_ms > g.t_ms - 3600000 AND s.ts_ms <= g.t_ms
WHERE rx_us > (t_ms + 600000) * 1000
GROUP BY ALL"""

UNCONFIGURED_SERIES_SQL = """
WITH s AS (
    SELECT metric, list_sort(labels) AS labels, count(*) AS n_samples, min(ts) AS first_ts, max(ts) AS last_ts
    FROM metric_samples WHERE metric LIKE 'istio\\_%' ESCAPE '\\' OR metric LIKE 'apigee\\_%' ESCAPE '\\'
    GROUP BY ALL),
  q AS (
    SELECT *, list_filter(labels, lambda e: e.key = CASE WHEN metric LIKE 'istio\\_%' ESCAPE '\\' THEN 'app' ELSE 'apiproxy' END)[1].value AS proxy
    FROM s)
SELECT metric, labels, proxy, n_samples, first_ts, last_ts FROM q
WHERE proxy IS NULL OR proxy NOT IN (SELECT app FROM api_proxies)"""

SUM_BY_SQL = f"""
WITH inc AS ({_increase_sql(3_600_000, HOURLY_GRID_SQL, "c.metric = 'istio_requests_total'")})
SELECT timestamp, list_filter(labels, lambda e: e.key = 'app')[1].value AS app,
  list_filter(labels, lambda e: e.key = 'environment')[1].value AS environment, sum(value) AS value
FROM inc GROUP BY ALL"""

AVG_BY_SQL = f"""
WITH l AS ({_LATEST_SQL})
SELECT timestamp, list_filter(labels, lambda e: e.key = 'apiproxy')[1].value AS apiproxy,
  list_filter(labels, lambda e: e.key = 'environment')[1].value AS environment,
  avg(value) AS value, count(*) AS n_series
FROM l GROUP BY ALL"""

SELECT_SERIES_SQL = """
SELECT metric, labels, ts, value, received_at FROM metric_samples
WHERE metric = 'apigee_request_count'
  AND list_contains(labels, {'key': 'apiproxy', 'value': 'checkout-gateway-v2'})
  AND list_contains(labels, {'key': 'environment', 'value': 'prod'})"""

LABEL_ENTRIES_SQL = """
SELECT DISTINCT list_sort(labels) AS labels, len(labels) AS n_labels FROM metric_samples"""

RESOLVE_API_PROXY_SQL = """
SELECT DISTINCT list_sort(labels) AS labels,
  coalesce(list_filter(labels, lambda e: e.key = 'apiproxy')[1].value,
           list_filter(labels, lambda e: e.key = 'app')[1].value, '') AS api_proxy
FROM metric_samples"""

UTC_DATE_SQL = """
SELECT DISTINCT ts, strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d') AS date
FROM metric_samples"""

SCRAPE_OUTAGES_SQL = """
WITH t AS (
  SELECT DISTINCT p.app, epoch_us(m.ts) AS us FROM metric_samples m JOIN api_proxies p
    ON p.app = list_filter(m.labels, lambda e: e.key = CASE WHEN starts_with(m.metric, 'istio_') THEN 'app'
                                                            WHEN starts_with(m.metric, 'apigee_') THEN 'apiproxy' END)[1].value),
  n AS (SELECT *, lead(us) OVER (PARTITION BY app ORDER BY us) AS next_us,
          (SELECT max(epoch_us(ts)) FROM metric_samples) AS latest FROM t)
SELECT app, make_timestamp(us) AS outage_start, make_timestamp(next_us) AS outage_end,
  (coalesce(next_us, latest) - us) // 1000000 AS duration_s
FROM n WHERE coalesce(next_us, latest) - us > 600000000"""

LAKE_RECONCILIATION_SQL = f"""
WITH r AS ({HOURLY_REQUEST_COUNT_SQL}),
  m AS (
    SELECT app, list_sort(labels) AS labels, timestamp, max(value) AS value FROM metric_records
    WHERE metric_name = 'request_count' AND starts_with(regexp_extract(file_path, '[^/]*$'), 'metrics_') GROUP BY ALL),
  s AS (
    SELECT app, timestamp, sum(value) AS value FROM m
    WHERE app IN (SELECT app FROM api_proxies) AND epoch_us(timestamp) IN (SELECT t_ms * 1000 FROM ({HOURLY_GRID_SQL}))
    GROUP BY ALL)
SELECT app, timestamp, s.value AS stored, r.value AS recomputed,
  CASE WHEN r.value <> 0 THEN s.value / r.value END AS ratio,
  CASE WHEN s.value IS NULL THEN 'not_stored' WHEN r.value IS NULL THEN 'no_samples'
       WHEN abs(s.value - r.value) <= 1e-6 * greatest(abs(s.value), abs(r.value)) AND isfinite(s.value) THEN 'equal'
       ELSE 'different' END AS status
FROM s FULL JOIN r USING (app, timestamp)"""

ERROR_SHARE_SQL = f"""
WITH inc AS ({_increase_sql(3_600_000, HOURLY_GRID_SQL, "c.metric IN ('apigee_error_count', 'apigee_request_count')")}),
s AS (
  SELECT p.app, i.timestamp,
    sum(i.value) FILTER (i.metric = 'apigee_error_count') AS errors,
    sum(i.value) FILTER (i.metric = 'apigee_request_count') AS requests
  FROM inc i JOIN (SELECT DISTINCT app FROM api_proxies) p
    ON list_filter(i.labels, lambda e: e.key = 'apiproxy')[1].value = p.app
  GROUP BY ALL)
SELECT *, CASE WHEN requests <> 0 THEN errors / requests WHEN errors = 0 THEN CAST('NaN' AS DOUBLE)
          ELSE CAST('Infinity' AS DOUBLE) END AS value
FROM s WHERE errors IS NOT NULL AND requests IS NOT NULL"""

TRAFFIC_SPIKES_SQL = f"""
WITH h AS ({HOURLY_REQUEST_COUNT_SQL}),
m AS (
  SELECT a.app, a.timestamp, a.value AS hour_value, avg(b.value) AS day_mean, count(*) AS n_hours
  FROM h a JOIN h b ON a.app = b.app AND b.timestamp < a.timestamp AND b.timestamp >= a.timestamp - INTERVAL 24 HOUR
  GROUP BY ALL)
SELECT *, CASE WHEN hour_value >= 2 * day_mean THEN 'spike' ELSE 'drop' END AS change
FROM m WHERE day_mean <> 0 AND (hour_value >= 2 * day_mean OR hour_value <= day_mean / 2)"""
