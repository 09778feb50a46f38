"""Stored-record operators: building records, projecting, filtering, ordering,
paging, merging slice-edge copies, and the summary reports over the lake.

Folder keys (``year``, ``month``, ``day``, ``app``) are partition columns of the
lake, so filters on them prune folders before any file is opened; the ``date``
data column would not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemetrics.functions import labels as L
from lakemetrics.functions import times as T
from lakemetrics.schema import LAKE_COLUMNS, RECORD_COLUMNS

REPORT_COLUMNS = ["timestamp", "metric_name", "value", "api_proxy", "date"]


def to_records(points: DataFrame) -> DataFrame:
    """Stored record of each point (``app, metric_name, timestamp, value,
    labels``): ms timestamp, sorted labels, resolved proxy, UTC day and its
    zero-padded folder parts.  Extra columns of ``points`` are kept in front."""
    extra = [c for c in points.columns if c not in ("app", "metric_name", "timestamp", "value", "labels")]
    ts = T.from_epoch_ms(T.epoch_ms("timestamp"))
    return points.select(
        *extra,
        ts.alias("timestamp"),
        "metric_name",
        "value",
        L.resolve_api_proxy("labels").alias("api_proxy"),
        L.sorted_labels("labels").alias("labels"),
        T.utc_date_text("timestamp").alias("date"),
        *T.partition_keys("timestamp"),
        "app",
    )


def project_records(records: DataFrame, with_labels: bool = False) -> DataFrame:
    """Report projection: time, metric, value, proxy, day (and labels)."""
    cols = REPORT_COLUMNS[:4] + (["labels"] if with_labels else []) + ["date"]
    return records.select(*cols)


def filter_records(records: DataFrame, api_proxy: str = "", metric: str = "") -> DataFrame:
    """Equality tests on ``api_proxy`` and ``metric_name``; an empty value means
    no test.  Values are compared as literal text."""
    cond = F.lit(True)
    if api_proxy:
        cond = cond & (F.col("api_proxy") == F.lit(api_proxy))
    if metric:
        cond = cond & (F.col("metric_name") == F.lit(metric))
    return records.where(cond)


def filter_selection(records: DataFrame, apps, metrics) -> DataFrame:
    """Rows whose folder ``app`` and ``metric_name`` are in the lists; the
    ``api_proxy`` column is not consulted.  Empty lists are refused."""
    apps, metrics = list(apps), list(metrics)
    if not apps or not metrics:
        raise ValueError("choose at least one proxy and one metric")
    return records.where(F.col("app").isin(apps) & F.col("metric_name").isin(metrics))


def folder_day() -> Column:
    return T.folder_day("year", "month", "day")


def filter_date_range(records: DataFrame, start, end) -> DataFrame:
    """Rows whose folder day lies in ``[start, end]``; days without data are
    fine, and ``start > end`` gives nothing."""
    return records.where(folder_day().between(F.lit(T.to_date(start)), F.lit(T.to_date(end))))


def filter_day(records: DataFrame, date=None, today=None) -> DataFrame:
    """Rows of one folder day, ``today`` when no date is given."""
    day = T.to_date(date if date is not None else (today or dt.date.today()))
    return records.where(folder_day() == F.lit(day))


def filter_last_days(records: DataFrame, n: int, today) -> DataFrame:
    """Rows of the folder days from ``today - n`` to ``today`` inclusive: n + 1
    days, as the query script has always counted them.  ``n = 0`` is the single
    day ``today``."""
    today = T.to_date(today)
    if not n:
        return filter_day(records, today)
    return filter_date_range(records, today - dt.timedelta(days=n), today)


def time_order(records: DataFrame) -> list[Column]:
    """Total order of record rows: time, proxy, metric, label text, value."""
    return [
        F.col("timestamp").asc(),
        F.col("api_proxy").asc(),
        F.col("metric_name").asc(),
        L.labels_text("labels").asc(),
        F.col("value").asc(),
    ]


def order_by_time(records: DataFrame) -> DataFrame:
    return records.orderBy(*time_order(records))


def preview(records: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows in time order (a top-n, not a full sort)."""
    return order_by_time(records).limit(n)


def combine(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; missing columns become null, duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def merge_slices(records: DataFrame) -> DataFrame:
    """One row per (app, metric_name, label set, timestamp): neighbouring slices
    store their shared edge point twice.  The largest value wins (NaN above all
    numbers); ``n_copies`` counts merged rows."""
    return (
        records.withColumn("labels", L.sorted_labels("labels"))
        .groupBy("app", "metric_name", "labels", "timestamp")
        .agg(
            F.max("value").alias("value"),
            F.max("api_proxy").alias("api_proxy"),
            F.max("date").alias("date"),
            F.count(F.lit(1)).alias("n_copies"),
        )
    )


def compact_records(records: DataFrame) -> DataFrame:
    """Lake rows with every point once: per (app, metric, label set, timestamp)
    the row with the largest value (NaN above all) is kept whole; ``date`` is
    recomputed from the timestamp and the folder keys stay as stored."""
    kept = F.max(F.struct("value", "year", "month", "day", "api_proxy")).alias("kept")
    return (
        records.withColumn("labels", L.sorted_labels("labels"))
        .groupBy("app", "metric_name", "labels", "timestamp")
        .agg(kept)
        .select(
            "timestamp",
            "metric_name",
            F.col("kept.value").alias("value"),
            F.col("kept.api_proxy").alias("api_proxy"),
            "labels",
            T.utc_date_text("timestamp").alias("date"),
            F.col("kept.year").alias("year"),
            F.col("kept.month").alias("month"),
            F.col("kept.day").alias("day"),
            "app",
        )
    )


POINT = ["kind", "app", "metric_name", "labels", "timestamp"]


def stored_points(records: DataFrame) -> DataFrame:
    """Every stored row with its ``kind`` (a day's 'snapshot' or 'range' data, by file name)
    and the lake ``old_root`` that it lies in; labels are sorted."""
    name = F.substring_index("file_path", "/", -1)
    return records.withColumns({
        "kind": F.when(name == "metrics.parquet", "snapshot").otherwise("range"),
        "old_root": F.substring_index("file_path", "/year=", 1),
        "labels": L.sorted_labels("labels"),
        "timestamp": T.from_epoch_ms(T.epoch_ms("timestamp")),
    })


def migrated_records(stored: DataFrame) -> DataFrame:
    """Lake rows with every point of :func:`stored_points` once, under its UTC day.

    Whatever lake, folder day or file its copies came from, the largest value counts (NaN
    above all); ``old_root`` is the lake it was taken from."""
    best = stored.groupBy(*POINT).agg(F.max(F.struct("value", "old_root")).alias("best"))
    return to_records(best.select(*POINT, "best.*"))


def migration_report(stored: DataFrame, migrated: DataFrame) -> DataFrame:
    """Per old lake: rows read, rows merged into a copy of the same point, and rows that
    moved to another day."""
    old_day = F.concat_ws("-", "year", "month", "day")
    read = stored.groupBy("old_root").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~old_day.eqNullSafe(T.utc_date_text("timestamp"))).alias("n_day_changed"),
    )
    taken = migrated.groupBy("old_root").agg(F.count(F.lit(1)).alias("n_taken"))
    merged = F.col("n_rows") - F.coalesce("n_taken", F.lit(0))
    return read.join(taken, "old_root", "left").select("old_root", "n_rows", merged.alias("n_merged"), "n_day_changed")


def traffic_forecast(history: DataFrame, until, hours: int = 24, days: int = 28, level_days: int = 3) -> DataFrame:
    """Expected value of each series (app, labels) at the ``hours`` whole hours after ``until``.

    The median of the same hour of day over the series's last ``days`` days, or of all
    hours where it lacks that one, times its present level: the median ratio of its last
    ``level_days`` days to those medians, at least a half and at most two.  Medians keep
    single outages and spikes from the forecast.  ``history`` holds finite values; rows after
    ``until`` are not looked at."""
    until_ms = T.to_ms(until)
    series = ["app", "labels"]
    hour_of = lambda ms: F.pmod(F.floor(ms / T.MS_PER_HOUR), F.lit(24))
    past = history.select(*series, T.epoch_ms("timestamp").alias("ms"), "value").where(F.col("ms") <= until_ms)
    last = past.groupBy(*series).agg(F.max("ms").alias("last_ms"))
    age = (F.col("last_ms") - F.col("ms")) / (24 * T.MS_PER_HOUR)
    recent = past.join(last, series).select(*series, hour_of(F.col("ms")).alias("hour"), "value", age.alias("age")).where(F.col("age") < days)
    usual = recent.groupBy(*series, "hour").agg(F.median("value").alias("usual"))
    ratio = F.when((F.col("usual") > 0) & (F.col("age") < level_days), F.col("value") / F.col("usual"))
    overall = recent.join(usual, [*series, "hour"]).groupBy(*series).agg(
        F.median("value").alias("any_hour"), F.coalesce(F.median(ratio), F.lit(1.0)).alias("level")
    )
    first = (until_ms // T.MS_PER_HOUR + 1) * T.MS_PER_HOUR
    instants = F.sequence(F.lit(first), F.lit(first + (hours - 1) * T.MS_PER_HOUR), F.lit(T.MS_PER_HOUR))
    ahead = overall.withColumn("at", F.explode(instants)).withColumn("hour", hour_of(F.col("at")))
    level = F.least(F.greatest("level", F.lit(0.5)), F.lit(2.0))
    value = F.greatest(F.coalesce("usual", "any_hour") * level, F.lit(0.0))
    return ahead.join(usual, [*series, "hour"], "left").select(*series, T.from_epoch_ms("at").alias("timestamp"), value.alias("value"))


# ---------------------------------------------------------------- reports


def _metric(records: DataFrame, name: str) -> DataFrame:
    return records.where(F.col("metric_name") == F.lit(name))


def total_requests(records: DataFrame) -> DataFrame:
    """Sum of ``request_count`` per proxy, largest first."""
    return (
        _metric(records, "request_count")
        .groupBy("api_proxy")
        .agg(F.sum("value").alias("total_requests"))
        .orderBy(F.desc("total_requests"), "api_proxy")
    )


def avg_response_time(records: DataFrame) -> DataFrame:
    """Unweighted mean ``response_time`` per proxy, slowest first."""
    return (
        _metric(records, "response_time")
        .groupBy("api_proxy")
        .agg(F.avg("value").alias("avg_response_time_ms"))
        .orderBy(F.desc("avg_response_time_ms"), "api_proxy")
    )


def error_counts(records: DataFrame) -> DataFrame:
    """Sum of ``error_count`` per proxy and ``error_type`` label (null group for
    rows without one), largest first."""
    return (
        _metric(records, "error_count")
        .withColumn("error_type", L.label_value("labels", "error_type"))
        .groupBy("api_proxy", "error_type")
        .agg(F.sum("value").alias("error_count"))
        .orderBy(F.desc("error_count"), "api_proxy", "error_type")
    )


def _daily(records: DataFrame, alias: str) -> DataFrame:
    return (
        _metric(records, "request_count")
        .groupBy("date", "api_proxy")
        .agg(F.sum("value").alias(alias))
    )


def daily_totals(records: DataFrame) -> DataFrame:
    """Daily request totals per proxy, by date then total descending."""
    return _daily(records, "total_requests").orderBy("date", F.desc("total_requests"), "api_proxy")


def daily_requests(records: DataFrame) -> DataFrame:
    """The same daily sums under the guide's alias, by date then proxy."""
    return _daily(records, "daily_requests").orderBy("date", "api_proxy")


def daily_peak(records: DataFrame) -> DataFrame:
    """Per day and proxy, the largest per-timestamp request total (NaN above
    all numbers)."""
    per_ts = (
        _metric(records, "request_count")
        .groupBy("date", "api_proxy", "timestamp")
        .agg(F.sum("value").alias("s"))
    )
    return per_ts.groupBy("date", "api_proxy").agg(F.max("s").alias("max_requests"))


def daily_totals_and_peaks(records: DataFrame) -> DataFrame:
    """Daily total and peak per proxy from one per-timestamp aggregation."""
    per_ts = (
        _metric(records, "request_count")
        .groupBy("date", "api_proxy", "timestamp")
        .agg(F.sum("value").alias("s"))
    )
    return per_ts.groupBy("date", "api_proxy").agg(
        F.sum("s").alias("total_requests"), F.max("s").alias("max_requests")
    )


def time_series(records: DataFrame) -> DataFrame:
    """Each stored request-count row as (proxy, time, value), time-ordered."""
    return (
        _metric(records, "request_count")
        .select("api_proxy", "timestamp", "value")
        .orderBy("timestamp", "api_proxy", "value")
    )


def service_levels(records: DataFrame, proxies: DataFrame) -> DataFrame:
    """Requests, errors, error share, mean response time and hours covered of every
    configured proxy on every day that range files hold; silent proxies included."""
    stored = records.where(F.element_at(F.split("file_path", "/"), -1).startswith("metrics_"))
    of = lambda metric, column="value": F.when(F.col("metric_name") == metric, F.col(column))
    daily = merge_slices(stored).groupBy("app", "date").agg(
        F.sum(of("request_count")).alias("requests"),
        F.sum(of("error_count")).alias("errors"),
        F.avg(of("response_time")).alias("avg_response_time_ms"),
        F.count_distinct(of("request_count", "timestamp")).alias("n_hours"),
    )
    owners = proxies.groupBy("app").agg(F.min(F.struct("team", "tier")).alias("owner"))
    # Configured proxies times calendar days: exactly the rows of the report.
    calendar = owners.crossJoin(stored.select("date").distinct())
    return calendar.join(daily, ["app", "date"], "left").select(
        "app", "date", "owner.team", "owner.tier", "requests", "errors",
        F.try_divide("errors", "requests").alias("error_share"),
        "avg_response_time_ms", F.coalesce("n_hours", F.lit(0)).alias("n_hours"),
    )


def available_dates(records: DataFrame) -> DataFrame:
    """Folder days holding rows, newest first."""
    return (
        records.select(F.concat_ws("-", "year", "month", "day").alias("date"))
        .distinct()
        .orderBy(F.desc("date"))
    )


def available_proxies(records: DataFrame, start, end) -> DataFrame:
    """Folder apps with rows on the days ``[start, end]``; when none has, every
    app of the lake.  Sorted by code point."""
    in_range = folder_day().between(F.lit(T.to_date(start)), F.lit(T.to_date(end)))
    apps = records.groupBy("app").agg(F.max(in_range.cast("int")).alias("hit"))
    any_hit = apps.agg(F.max("hit").alias("any_hit"))
    return (
        apps.crossJoin(F.broadcast(any_hit))
        .where((F.col("hit") == 1) | (F.coalesce(F.col("any_hit"), F.lit(0)) == 0))
        .select("app")
        .orderBy("app")
    )


def default_proxies(available: DataFrame, n: int = 3) -> DataFrame:
    """First ``n`` available apps in code-point order, ranked from 1."""
    top = available.orderBy("app").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("app")).cast("int").alias("rank"), "app"
    )


def date_bounds(records: DataFrame) -> DataFrame:
    """Oldest and newest folder day."""
    d = folder_day()
    return records.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def selection_overview(records: DataFrame, start, end, apps, metric="request_count") -> DataFrame:
    """Rows loaded for a selection, with the number of days and proxies chosen
    (whether or not they hold data)."""
    start, end = T.to_date(start), T.to_date(end)
    apps = list(dict.fromkeys(apps))
    sel = filter_date_range(records, start, end).where(
        F.col("app").isin(apps) & (F.col("metric_name") == F.lit(metric))
    )
    n_days = max((end - start).days + 1, 0)
    return sel.agg(F.count(F.lit(1)).alias("n_records")).select(
        "n_records", F.lit(n_days).cast("int").alias("n_days"), F.lit(len(apps)).cast("int").alias("n_proxies")
    )


REPORT_METRICS = {
    "total_requests": "request_count",
    "avg_response_time": "response_time",
    "error_counts": "error_count",
}


def gate_reports(records: DataFrame, selection: Column) -> DataFrame:
    """Which summary reports run: one runs if its metric occurs among the rows
    picked by ``selection``; ``n_rows`` is what it would then read (all rows of
    its metric, unfiltered).  One pass over the records."""
    aggs = []
    for report, metric in REPORT_METRICS.items():
        is_m = F.col("metric_name") == F.lit(metric)
        aggs += [
            F.max((is_m & selection).cast("int")).alias(f"{report}__hit"),
            F.count_if(is_m).alias(f"{report}__n"),
        ]
    one = records.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("report"),
                (F.coalesce(F.col(f"{r}__hit"), F.lit(0)) == 1).alias("runs"),
                F.when(F.coalesce(F.col(f"{r}__hit"), F.lit(0)) == 1, F.col(f"{r}__n"))
                .otherwise(F.lit(0))
                .cast("long")
                .alias("n_rows"),
            )
            for r in REPORT_METRICS
        ]
    )
    return one.select(F.inline(rows))


def paginate(selection: DataFrame, page: int, page_size: int = 25, order=None) -> DataFrame:
    """One 1-based page of the ordered rows; a page past the end becomes the
    last page.  ``row_no`` is the position in the whole ordering.

    ``order`` starts with the timestamp, ascending.  Rows are counted by UTC day, then
    within the days that the page touches by hour, and so on down to the millisecond, until
    little more than the page is left to sort."""
    order = order or time_order(selection)
    skip, earlier, left = None, 0, selection
    for unit in (T.MS_PER_DAY, T.MS_PER_HOUR, 60_000, 1000, 1):
        start = (F.floor(T.epoch_ms("timestamp") / unit) * unit).alias("start")
        # Rows without a time come first, as in an ascending sort.
        counts = sorted(left.groupBy(start).count().collect(), key=lambda r: (r["start"] is not None, r["start"]))
        if skip is None:
            pages = max(1, -(-sum(r["count"] for r in counts) // page_size))
            skip = (min(max(page, 1), pages) - 1) * page_size
        touched, seen = [], earlier
        for r in counts:
            if seen + r["count"] <= skip:
                earlier += r["count"]
            elif seen < skip + page_size:
                touched.append(r)
            seen += r["count"]
        times = [r["start"] for r in touched if r["start"] is not None]
        inside = F.lit(False)
        if times:
            inside = F.col("timestamp").between(T.from_epoch_ms(F.lit(times[0])), T.from_epoch_ms(F.lit(times[-1] + unit)) - F.expr("INTERVAL 1 MICROSECOND"))
        left = left.where(inside | F.col("timestamp").isNull() if len(times) < len(touched) else inside)
        if sum(r["count"] for r in touched) <= 4 * page_size:
            break
    at = skip - earlier
    rows = left.orderBy(*order).limit(at + page_size).offset(at)
    return rows.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*order)).cast("long") + F.lit(skip)
    )


PAGE_SIZES = (10, 25, 50, 100)


def page_count(selection: DataFrame, sizes=PAGE_SIZES) -> DataFrame:
    """Rows and pages (at least one) of a selection for each page size."""
    spark = selection.sparkSession
    n = selection.agg(F.count(F.lit(1)).alias("total_rows"))
    s = spark.createDataFrame([(int(x),) for x in sizes], "page_size int")
    return s.crossJoin(n).select(
        "page_size",
        "total_rows",
        F.greatest(F.lit(1), F.ceil(F.col("total_rows") / F.col("page_size"))).cast("long").alias("total_pages"),
    )


def lake_hour_gaps(records: DataFrame, metrics=("request_count", "error_count")) -> DataFrame:
    """Whole UTC hours missing from each (app folder, metric) hourly series of the
    range files, between its first and last stored timestamp."""
    rng = records.where(
        F.element_at(F.split("file_path", "/"), -1).startswith("metrics_")
        & F.col("metric_name").isin(list(metrics))
    ).select("app", "metric_name", T.epoch_ms("timestamp").alias("ms"))
    hour = T.MS_PER_HOUR
    bounds = rng.groupBy("app", "metric_name").agg(
        (F.ceil(F.min("ms") / hour) * hour).alias("h0"), (F.floor(F.max("ms") / hour) * hour).alias("h1")
    ).where(F.col("h0") <= F.col("h1"))
    hours = bounds.select(
        "app", "metric_name", F.explode(F.sequence("h0", "h1", F.lit(hour))).alias("ms")
    )
    stored = rng.where(F.col("ms") % hour == 0).distinct()
    return hours.join(stored, ["app", "metric_name", "ms"], "left_anti").select(
        "app", "metric_name", T.from_epoch_ms("ms").alias("timestamp")
    )
