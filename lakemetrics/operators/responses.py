"""Metric-server answers: classification, decoding, unit failure and reports.

An answer is ``{"status": ..., "data": {"resultType": ..., "result": [...]}}``
with optional ``warnings``, or an error envelope.  The envelope is parsed with
``result`` kept as raw JSON text, so a scalar result keeps its type and broken
JSON leaves a null status; the result is then parsed once as a vector or a
matrix.  Point times are epoch seconds, possibly fractional; they are cut to
whole milliseconds through a decimal, never through a binary double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemetrics.functions import labels as L

ENVELOPE = (
    "status string, errorType string, error string, warnings array<string>, "
    "data struct<resultType string, result string>, _corrupt string"
)
# A body that is not well-formed JSON (such as one cut off mid-way) lands here
# whole; Spark's permissive parser would otherwise return its first fields.
CORRUPT = {"columnNameOfCorruptRecord": "_corrupt"}
VECTOR = "array<struct<metric map<string,string>, value array<string>>>"
MATRIX = "array<struct<metric map<string,string>, values array<array<string>>>>"

OK, EMPTY, ERROR, UNSUPPORTED = "ok", "empty", "error", "unsupported"
ACCEPTED = {"range": ("matrix",), "instant": ("vector", "matrix")}


def parse_envelope(responses: DataFrame) -> DataFrame:
    """Adds ``env`` (parsed envelope), ``result_type``, ``vector`` and ``matrix``."""
    env = F.from_json("body", ENVELOPE, CORRUPT)
    df = responses.withColumn("env", env).withColumn("result_type", F.col("env.data.resultType"))
    res = F.col("env.data.result")
    return df.withColumn(
        "vector", F.when(F.col("result_type") == "vector", F.from_json(res, VECTOR))
    ).withColumn("matrix", F.when(F.col("result_type") == "matrix", F.from_json(res, MATRIX)))


def _n_series() -> Column:
    return F.coalesce(F.size("vector"), F.size("matrix"), F.lit(0))


def _n_points() -> Column:
    matrix_points = F.aggregate("matrix", F.lit(0), lambda acc, e: acc + F.coalesce(F.size(e["values"]), F.lit(0)))
    return F.coalesce(F.when(F.col("vector").isNotNull(), F.size("vector")), matrix_points, F.lit(0))


def _accepted() -> Column:
    cond = F.lit(False)
    for kind, types in ACCEPTED.items():
        cond = cond | ((F.col("kind") == kind) & F.col("result_type").isin(list(types)))
    return cond


def classify_responses(responses: DataFrame) -> DataFrame:
    """Adds ``status`` (ok, empty, error, unsupported), ``n_series``,
    ``n_points``, ``n_warnings`` and ``error_text`` to every response."""
    df = parse_envelope(responses)
    failed = (
        F.col("http_status").isNull()
        | (F.col("http_status") != 200)
        | F.col("body").isNull()
        | F.col("env.status").isNull()
        | F.col("env._corrupt").isNotNull()
        | (F.col("env.status") != "success")
    )
    # A success whose result is not a well-formed vector or matrix is treated as
    # not accepted.
    parsed = F.col("vector").isNotNull() | F.col("matrix").isNotNull()
    status = (
        F.when(failed, F.lit(ERROR))
        .when(~_accepted() | ~parsed, F.lit(UNSUPPORTED))
        .when(_n_points() == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    df = df.withColumn("status", status)
    counted = F.col("status").isin(OK, EMPTY)
    body_error = F.when(F.col("status") == ERROR, F.col("env.error"))
    return df.select(
        *responses.columns,
        "status",
        F.when(counted, _n_series()).otherwise(0).cast("int").alias("n_series"),
        F.when(counted, _n_points()).otherwise(0).cast("int").alias("n_points"),
        F.coalesce(F.size("env.warnings"), F.lit(0)).cast("int").alias("n_warnings"),
        F.coalesce(F.col("error"), body_error).alias("error_text"),
        "result_type",
        "vector",
        "matrix",
    )


def epoch_text_to_ts(text: Column) -> Column:
    """Epoch seconds written as text (plain or exponent form) to a timestamp cut
    to whole milliseconds."""
    ms = F.floor(text.try_cast("decimal(38,9)") * F.lit(1000)).cast("long")
    return F.timestamp_millis(ms)


def value_of(text: Column) -> Column:
    """Sample value text as double; NaN, +Inf and -Inf are kept."""
    return text.try_cast("double")


def _entries_to_labels(metric: Column) -> Column:
    return F.array_sort(F.coalesce(F.map_entries(metric), F.array().cast("array<struct<key:string,value:string>>")))


def _success(df: DataFrame, result_type: str) -> DataFrame:
    return df.where(
        (F.col("env.status") == "success") & F.col("env._corrupt").isNull() & (F.col("result_type") == result_type)
    )


def decode_vector(responses: DataFrame, keep=("request_id", "app", "metric_name")) -> DataFrame:
    """One point per vector entry of successful vector answers."""
    df = _success(parse_envelope(responses), "vector")
    e = df.select(*keep, F.explode("vector").alias("e"))
    return e.select(
        *keep,
        epoch_text_to_ts(F.col("e.value")[0]).alias("timestamp"),
        value_of(F.col("e.value")[1]).alias("value"),
        _entries_to_labels(F.col("e.metric")).alias("labels"),
    )


def decode_matrix(responses: DataFrame, keep=("request_id", "app", "metric_name")) -> DataFrame:
    """One row per point of every series of successful matrix answers; the
    series labels repeat on each point."""
    df = _success(parse_envelope(responses), "matrix")
    e = df.select(*keep, F.explode("matrix").alias("e"))
    p = e.select(*keep, F.col("e.metric").alias("metric"), F.explode("e.values").alias("p"))
    return p.select(
        *keep,
        epoch_text_to_ts(F.col("p")[0]).alias("timestamp"),
        value_of(F.col("p")[1]).alias("value"),
        _entries_to_labels(F.col("metric")).alias("labels"),
    )


def decode_points(classified: DataFrame, keep) -> DataFrame:
    """Points of already classified answers, vector and matrix alike.  A vector entry is
    read as a series of one point, so every answer is parsed and exploded once."""
    keep = list(keep)
    one_point = F.transform("vector", lambda e: F.struct(e["metric"].alias("metric"), F.array(e["value"]).alias("values")))
    return (
        classified.select(*keep, F.explode(F.coalesce("matrix", one_point)).alias("e"))
        .select(*keep, F.col("e.metric").alias("metric"), F.explode("e.values").alias("p"))
        .select(
            *keep,
            epoch_text_to_ts(F.col("p")[0]).alias("timestamp"),
            value_of(F.col("p")[1]).alias("value"),
            _entries_to_labels(F.col("metric")).alias("labels"),
        )
    )


UNIT = ["run_id", "app", "slice_start"]


def failed_units(classified: DataFrame, unit=UNIT) -> DataFrame:
    """Units holding at least one error or unsupported answer."""
    return classified.where(F.col("status").isin(ERROR, UNSUPPORTED)).select(*unit).distinct()


def drop_failed_units(classified: DataFrame, unit=UNIT) -> DataFrame:
    """Answers whose whole unit succeeded: one failure discards the unit."""
    return classified.join(failed_units(classified, unit), list(unit), "left_anti")


def collection_report(classified: DataFrame, unit=UNIT) -> DataFrame:
    """Outcome of every unit: status, requests, points, warnings, distinct
    errors and the slowest request."""
    bad = F.col("status").isin(ERROR, UNSUPPORTED)
    good = F.col("status") == OK
    return classified.groupBy(*unit).agg(
        F.when(F.max(bad.cast("int")) == 1, F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.when(good, F.col("n_points")).otherwise(0)).cast("long").alias("n_points"),
        F.sum(F.when(good, F.col("n_warnings")).otherwise(0)).cast("long").alias("n_warnings"),
        F.array_sort(F.collect_set("error_text")).alias("errors"),
        F.max("elapsed_ms").alias("elapsed_ms"),
    )


def strict_success(classified: DataFrame, result_types) -> Column:
    """HTTP 200, status success and one of ``result_types``."""
    return (
        (F.col("http_status") == 200)
        & F.col("status").isin(OK, EMPTY)
        & F.col("result_type").isin(list(result_types))
    )


def latest_answers(good: DataFrame, *within: str) -> DataFrame:
    """Of the runs that answered one (app, metric, slice), all queries of the one with the
    latest answer; each query once.  ``within`` narrows what counts as one slice."""
    piece = [*within, "app", "metric_name", "slice_start"]
    latest = Window.partitionBy(*piece).orderBy(F.desc("fetched_at"), F.desc("run_id"), F.desc("request_id"))
    asked = Window.partitionBy(*piece, "run_id", "query").orderBy(F.desc("fetched_at"), F.desc("request_id"))
    return (
        good.withColumn("last_run", F.first("run_id").over(latest))
        .where(F.col("run_id").eqNullSafe(F.col("last_run")))
        .withColumn("place", F.row_number().over(asked))
        .where("place = 1")
        .drop("last_run", "place")
    )


def range_records(classified: DataFrame) -> DataFrame:
    """Lake records from saved range answers that are classified.

    Every failed answer drops its unit (run, app, slice).  Of several runs, the latest
    counts.  Points shared by neighbouring slices are stored once, the largest value
    winning (NaN above all)."""
    from lakemetrics.operators.records import to_records

    succeeded = strict_success(classified, ("matrix",))
    bad_units = classified.where(~F.coalesce(succeeded, F.lit(False))).select(*UNIT).distinct()
    good = classified.join(bad_units, UNIT, "left_anti")
    return dedupe_points(to_records(decode_points(latest_answers(good), ["app", "metric_name"])))


def collected_records(answers: DataFrame, unit) -> DataFrame:
    """Lake records of the range answers of one run: all points of every unit without a
    failure.  Points that slices, ranges or parts of an answer share are stored once."""
    from lakemetrics.operators.records import to_records

    good = drop_failed_units(classify_responses(answers), unit)
    return dedupe_points(to_records(decode_points(good, ["app", "metric_name"])))


def dedupe_points(records: DataFrame) -> DataFrame:
    """One row per folder day and (app, metric, labels, timestamp), largest value kept."""
    return records.groupBy("year", "month", "day", "app", "metric_name", "labels", "timestamp").agg(
        F.max("value").alias("value"),
        F.max("api_proxy").alias("api_proxy"),
        F.max("date").alias("date"),
    )


def snapshot_records(responses: DataFrame) -> DataFrame:
    """Lake records from saved instant answers: per (app, UTC day of the
    instant) only the latest run that returned points survives, whole.  A run
    with any failed answer for an app gives nothing for that app.  Folder keys
    come from the instant's UTC day."""
    from lakemetrics.functions import times as T
    from lakemetrics.operators.records import to_records

    c = classify_responses(responses.where(F.col("kind") == "instant"))
    c = c.withColumn("ok_", strict_success(c, ("vector", "matrix")))
    run_unit = ["run_id", "app"]
    bad = c.where(~F.col("ok_")).select(*run_unit).distinct()
    good = c.join(bad, run_unit, "left_anti").withColumn("snap_day", T.utc_day("slice_start"))
    points = decode_points(good, ["run_id", "app", "metric_name", "slice_start", "snap_day"])
    runs = points.groupBy("app", "snap_day", "run_id").agg(F.max("slice_start").alias("at"))
    pick = Window.partitionBy("app", "snap_day").orderBy(F.desc("at"), F.desc("run_id"))
    winners = runs.withColumn("rk", F.row_number().over(pick)).where("rk = 1").select("app", "snap_day", "run_id")
    kept = points.join(winners, ["app", "snap_day", "run_id"], "left_semi")
    recs = to_records(kept)
    y, m, d = T.partition_keys("slice_start")
    return recs.select(
        "timestamp", "metric_name", "value", "api_proxy", "labels", "date",
        y, m, d, "app",
    )


SLICE = ["range_id", "app", "slice_start"]


def recollection_changes(responses: DataFrame) -> DataFrame:
    """Points that a later successful run of the same slice added, dropped or changed.

    Each run's points are compared with those of the run before it.  Every point is
    laid once beside its own run and once beside the next, so one aggregation finds all
    differences without joining the points with themselves."""
    asked = responses.where((F.col("kind") == "range") & F.col("range_id").isNotNull())
    c = classify_responses(asked)
    failed = F.max(F.col("status").isin(ERROR, UNSUPPORTED).cast("int"))
    units = c.groupBy(*SLICE, "run_id").agg(failed.alias("failed"), F.max("fetched_at").alias("at")).where("failed = 0")
    order = Window.partitionBy(*SLICE).orderBy("at", "run_id")
    runs = units.select(
        *SLICE, "run_id", F.lag("run_id").over(order).alias("before"), F.lead("run_id").over(order).alias("after")
    ).where("before is not null or after is not null")
    points = decode_points(c.join(runs, [*SLICE, "run_id"]), [*SLICE, "metric_name", "run_id", "before", "after"])
    later, earlier = F.col("before").isNotNull(), F.col("after").isNotNull()
    sides = F.array(
        F.when(later, F.struct(F.col("run_id").alias("run"), F.lit(True).alias("is_new"))),
        F.when(earlier, F.struct(F.col("after").alias("run"), F.lit(False).alias("is_new"))),
    )
    beside = points.withColumn("side", F.explode(sides)).where("side is not null")
    compared = beside.groupBy(
        F.col("side.run").alias("run_id"), *SLICE, "metric_name", "labels", "timestamp"
    ).agg(
        F.max(F.when(F.col("side.is_new"), F.col("value"))).alias("new_value"),
        F.max(F.when(~F.col("side.is_new"), F.col("value"))).alias("old_value"),
        F.max("side.is_new").alias("in_new"),
        F.min("side.is_new").alias("only_new"),
    )
    change = (
        F.when(F.col("only_new"), "added")
        .when(~F.col("in_new"), "dropped")
        .when(~F.col("new_value").eqNullSafe(F.col("old_value")), "changed")
    )
    return compared.withColumn("change", change).where("change is not null").select(
        "run_id", *SLICE, "metric_name", "labels", "timestamp", "change", "old_value", "new_value"
    )
