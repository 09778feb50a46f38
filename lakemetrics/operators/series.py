"""Raw time-series operators: cleaning, selection, counter increase, latest value
and aggregation across series.

A series is a metric plus its set of labels.  Label lists arrive in any entry
order, so every operator works on the key-sorted list (``sorted_labels``).

Windowed evaluation avoids a range join.  Samples are first summarised per
series into buckets of ``g = gcd(window, step)`` milliseconds aligned on the
grid; a window is then a range of whole buckets, read by a window frame over
them.

Raw samples are shuffled once, on (series, bucket), never on the series alone:
a series that carries a large share of all rows still spreads over as many
tasks as it has buckets.  Steps that need a series' whole history in time
order (reset detection) run inside each bucket and are stitched across
bucket edges on the per-bucket summaries, whose size is bounded by the time
range, not by the traffic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.functions import labels as L
from lakemetrics.functions import times as T
from lakemetrics.session import shuffle_tasks

COUNTERS = ("istio_requests_total", "apigee_request_count", "apigee_error_count")
GAUGES = ("apigee_response_time_ms",)
SERIES = ["metric", "labels"]
# Samples that one task sorts and groups: 2 to 3 KB of memory each, most of it labels.
SAMPLES_PER_TASK = 250_000


@dataclass(frozen=True)
class Grid:
    """Evaluation instants ``start + k * step`` for k = 0..n, both ends included."""

    start_ms: int
    end_ms: int
    step_ms: int

    @classmethod
    def of(cls, start, end, step=3600) -> "Grid":
        return cls(T.to_ms(start), T.to_ms(end), T.duration_ms(step))

    @property
    def last_k(self) -> int:
        return (self.end_ms - self.start_ms) // self.step_ms


def normalise_series(samples: DataFrame) -> DataFrame:
    """Replace each label list by its key-sorted form."""
    return samples.withColumn("labels", L.sorted_labels("labels"))


def tasks_for(spark: SparkSession, n_samples: int) -> int:
    """Number of tasks for a shuffle of samples: as many as the session sets, and more where
    these would get too many samples for their memory."""
    return max(shuffle_tasks(spark), math.ceil(n_samples / SAMPLES_PER_TASK))


def sample_tasks(samples: DataFrame) -> int:
    """:func:`tasks_for` the samples, which are counted."""
    return tasks_for(samples.sparkSession, samples.count())


def clean_samples(samples: DataFrame) -> DataFrame:
    """One row per (metric, labels, ts to the millisecond).

    value is the largest non-NaN value (NaN only if every row is NaN); n_rows
    counts merged rows; n_values counts distinct values with NaN as one value;
    conflict flags more than one value; received_at is the earliest arrival.
    """
    s = normalise_series(samples).withColumn("ts", T.from_epoch_ms(T.epoch_ms("ts")))
    real = F.when(~F.isnan("value"), F.col("value"))
    # Few rows are merged, so grouping them before the shuffle would only cost memory.
    s = s.repartition(sample_tasks(samples), *SERIES, "ts")
    return s.groupBy("metric", "labels", "ts").agg(
        F.coalesce(F.max(real), F.max("value")).alias("value"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("value").alias("n_values"),
        F.min("received_at").alias("received_at"),
    ).withColumn("conflict", F.col("n_values") > 1).select(
        "metric", "labels", "ts", "value", "n_rows", "n_values", "conflict", "received_at"
    )


def _dedup_for_evaluation(samples: DataFrame, bucket_ms: int, origin_ms: int = 0, tasks: int | None = None) -> DataFrame:
    """NaN dropped, one (largest) value per series and millisecond, with the
    bucket index ``j`` of each sample (buckets ``(origin + (j-1)*g, origin + j*g]``).

    Rows are clustered by (series, bucket) so later per-bucket steps add no
    shuffle and one busy series never lands in a single task."""
    s = (
        normalise_series(samples.select("metric", "labels", "ts", "value"))
        .where(~F.isnan("value"))
        .withColumn("ts_ms", T.epoch_ms("ts"))
    )
    s = s.withColumn("j", F.ceil((F.col("ts_ms") - F.lit(origin_ms)) / F.lit(bucket_ms)).cast("long"))
    s = s.repartition(tasks or sample_tasks(samples), *SERIES, "j")
    return s.groupBy(*SERIES, "j", "ts_ms").agg(F.max("value").alias("value"))


def _with_previous(s: DataFrame) -> DataFrame:
    """Add each sample's predecessor in its series (``previous_ts_ms``,
    ``previous_value``; null for a series' first sample).

    The predecessor is found inside the sample's bucket; for a bucket's first
    sample it is the last sample of the series' previous non-empty bucket,
    found by ordering the per-bucket summaries."""
    in_bucket = Window.partitionBy(*SERIES, "j").orderBy("ts_ms")
    s = s.withColumn("previous_ts_ms", F.lag("ts_ms").over(in_bucket)).withColumn(
        "previous_value", F.lag("value").over(in_bucket)
    )
    by_bucket = Window.partitionBy(*SERIES).orderBy("j")
    edges = (
        s.groupBy(*SERIES, "j")
        .agg(F.max(F.struct("ts_ms", "value")).alias("last"))
        .select(
            *SERIES,
            "j",
            F.lag("last").over(by_bucket).alias("before"),
        )
    )
    return s.join(edges, [*SERIES, "j"], "left").select(
        *SERIES,
        "j",
        "ts_ms",
        "value",
        F.coalesce("previous_ts_ms", F.col("before.ts_ms")).alias("previous_ts_ms"),
        F.coalesce("previous_value", F.col("before.value")).alias("previous_value"),
    )


# Bucket width used when only sample order matters (reset detection).
HOUR_MS = 3_600_000


def select_series(samples: DataFrame, metric: str, matchers: dict | None = None) -> DataFrame:
    """Rows of one metric whose labels equal every matcher exactly; a missing
    label never matches.  Rows come back as stored."""
    cond = F.col("metric") == F.lit(metric)
    for k, v in (matchers or {}).items():
        cond = cond & F.exists("labels", _entry_equals(k, v))
    return samples.where(cond)


def _entry_equals(key: str, value: str):
    return lambda e: (e["key"] == F.lit(key)) & (e["value"] == F.lit(value))


def counter_resets(samples: DataFrame) -> DataFrame:
    """Every sample strictly lower than its series' previous sample."""
    s = _with_previous(_dedup_for_evaluation(samples, HOUR_MS))
    return s.where(F.col("value") < F.col("previous_value")).select(
        "metric",
        "labels",
        T.from_epoch_ms("ts_ms").alias("ts"),
        T.from_epoch_ms("previous_ts_ms").alias("previous_ts"),
        "previous_value",
        "value",
    )


def _bucket_plan(window_ms: int, grid: Grid):
    g = math.gcd(window_ms, grid.step_ms)
    return g, grid.step_ms // g, window_ms // g


def _instants_of_bucket(j: Column, grid: Grid, window_ms: int) -> Column:
    """Grid indices whose window (t - w, t] covers bucket j, clipped to the grid;
    an empty range gives an empty array."""
    g, r, m = _bucket_plan(window_ms, grid)
    k_lo = F.greatest(F.ceil(j / F.lit(r)), F.lit(0)).cast("long")
    k_hi = F.least(F.floor((j + F.lit(m - 1)) / F.lit(r)), F.lit(grid.last_k)).cast("long")
    return F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi)).otherwise(F.array().cast("array<bigint>"))


def _bucket_index(ts_ms: Column, grid: Grid, window_ms: int) -> Column:
    g, _, _ = _bucket_plan(window_ms, grid)
    return F.ceil((ts_ms - F.lit(grid.start_ms)) / F.lit(g)).cast("long")


def summarise(samples: DataFrame, bucket_ms: int, origin_ms: int = 0, tasks: int | None = None) -> DataFrame:
    """One row per series and bucket ``j`` with a sample: their number, the first and the
    last one, the smallest, largest and summed value, and ``resets``, the sum of the values
    that came right before a drop inside the bucket.

    NaN values are dropped, and one (the largest) value counts per series and millisecond.
    Without a number of ``tasks``, the samples are counted to find one."""
    s = _dedup_for_evaluation(samples, bucket_ms, origin_ms, tasks)
    before = F.lag("value").over(Window.partitionBy(*SERIES, "j").orderBy("ts_ms"))
    return s.withColumn("reset", F.when(F.col("value") < before, before).otherwise(0.0)).groupBy(*SERIES, "j").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts_ms").alias("t_first"),
        F.min_by("value", "ts_ms").alias("v_first"),
        F.max("ts_ms").alias("t_last"),
        F.max_by("value", "ts_ms").alias("v_last"),
        F.sum("reset").alias("resets"),
        F.min("value").alias("v_min"),
        F.max("value").alias("v_max"),
        F.sum("value").alias("v_sum"),
    )


def counter_increase(
    samples: DataFrame, window, grid: Grid, extrapolate: bool = True
) -> DataFrame:
    """Increase of each counter series over ``(t - window, t]`` at every grid
    instant ``t``, with reset handling and edge extrapolation.

    Samples are NaN-free and one per series and millisecond.  With fewer than
    two samples in a window there is no row.  ``raw = last - first`` plus the
    previous value at every drop; the result is extrapolated towards both window
    edges (by at most half a sample gap when the edge is far, never below zero).
    """
    g = math.gcd(T.duration_ms(window), grid.step_ms)
    return bucket_increase(summarise(samples, g, grid.start_ms), g, window, grid, extrapolate)


def bucket_increase(buckets: DataFrame, bucket_ms: int, window, grid: Grid, extrapolate: bool = True) -> DataFrame:
    """:func:`counter_increase` from the buckets of :func:`summarise`, which start at the
    grid's start and divide its step and the window.

    Buckets stay single rows.  Where a series has none at an instant that still sees an
    earlier one, an empty row marks the instant.  A frame of range ``window`` then sums up
    the buckets before each instant."""
    w_ms = T.duration_ms(window)
    if w_ms % bucket_ms or grid.step_ms % bucket_ms:
        raise ValueError(f"buckets of {bucket_ms} ms divide neither a window of {w_ms} ms nor steps of {grid.step_ms} ms")
    per_step, per_window = grid.step_ms // bucket_ms, w_ms // bucket_ms
    by_series = Window.partitionBy(*SERIES).orderBy("j")
    # A drop between two buckets counts in all windows but those that start with the second.
    before = F.lag("v_last").over(by_series)
    edge = F.when(F.col("v_first") < before, before).otherwise(0.0)
    seen_until = F.least(F.lead("j").over(by_series) - 1, F.col("j") + per_window - 1, F.lit(grid.last_k * per_step))
    next_instant = F.greatest(F.ceil((F.col("j") + 1) / per_step), F.lit(0)).cast("long") * per_step
    instants = F.when(next_instant <= seen_until, F.sequence(next_instant, seen_until, F.lit(per_step).cast("long")))
    rows = (
        buckets.select(
            *SERIES, "j", instants.alias("instants"),
            F.struct("n", "t_first", "v_first", "t_last", "v_last", edge.alias("edge"), (F.col("resets") + edge).alias("resets")).alias("bucket"),
        )
        .withColumn("at", F.explode(F.concat(F.array("j"), F.coalesce("instants", F.array().cast("array<long>")))))
        .select(*SERIES, "at", F.when(F.col("at") == F.col("j"), F.col("bucket")).alias("bucket"))
    )
    seen = Window.partitionBy(*SERIES).orderBy("at").rangeBetween(1 - per_window, 0)
    per_instant = rows.select(
        *SERIES, "at",
        F.sum("bucket.n").over(seen).alias("n"),
        F.first("bucket", ignorenulls=True).over(seen).alias("one"),
        F.last("bucket", ignorenulls=True).over(seen).alias("other"),
        F.sum("bucket.resets").over(seen).alias("resets"),
    ).where((F.col("at") % per_step == 0) & F.col("at").between(0, grid.last_k * per_step) & (F.col("n") >= 2)).select(
        *SERIES, "n", (F.lit(grid.start_ms) + F.col("at") * bucket_ms).alias("t_ms"),
        F.col("one.t_first").alias("t_first"), F.col("one.v_first").alias("first"),
        F.col("other.t_last").alias("t_last"), F.col("other.v_last").alias("last"),
        (F.col("resets") - F.col("one.edge")).alias("resets"),
    )
    value = _extrapolated(per_instant, F.col("t_ms"), w_ms) if extrapolate else (
        F.col("last") - F.col("first") + F.col("resets")
    )
    return per_instant.select(*SERIES, T.from_epoch_ms("t_ms").alias("timestamp"), value.alias("value"))


def _extrapolated(df: DataFrame, t_ms: Column, w_ms: int) -> Column:
    """Extrapolate the raw increase to the window edges, in seconds."""
    raw = F.col("last") - F.col("first") + F.col("resets")
    t_first = F.col("t_first") / 1000.0
    t_last = F.col("t_last") / 1000.0
    t = t_ms / 1000.0
    span = t_last - t_first
    gap = span / (F.col("n") - 1)
    head = t_first - (t - F.lit(w_ms / 1000.0))
    tail = t - t_last
    threshold = gap * 1.1
    head = F.when(head >= threshold, gap / 2).otherwise(head)
    tail = F.when(tail >= threshold, gap / 2).otherwise(tail)
    head = F.when((raw > 0) & (F.col("first") >= 0), F.least(head, span * F.col("first") / raw)).otherwise(head)
    return raw * (span + head + tail) / span


def latest_value(samples: DataFrame, grid: Grid, lookback=300) -> DataFrame:
    """Each series' latest sample value within ``(t - lookback, t]`` at every
    grid instant; no sample gives no row."""
    w_ms = T.duration_ms(lookback)
    # The latest sample wins; at one millisecond the largest value wins.  Both
    # steps are plain aggregations, combined map-side before each shuffle.
    s = (
        normalise_series(samples.select("metric", "labels", "ts", "value"))
        .where(~F.isnan("value"))
        .withColumn("ts_ms", T.epoch_ms("ts"))
        .withColumn("j", _bucket_index(F.col("ts_ms"), grid, w_ms))
    )
    buckets = s.groupBy(*SERIES, "j").agg(F.max(F.struct("ts_ms", "value")).alias("last"))
    per_instant = (
        buckets.withColumn("k", F.explode(_instants_of_bucket(F.col("j"), grid, w_ms)))
        .groupBy(*SERIES, "k")
        .agg(F.max("last").alias("last"))
        .select(*SERIES, "k", F.col("last.value").alias("value"))
    )
    t_ms = F.lit(grid.start_ms) + F.col("k") * F.lit(grid.step_ms)
    return per_instant.select("metric", "labels", T.from_epoch_ms(t_ms).alias("timestamp"), "value")


def _group_by_labels(series: DataFrame, by, agg: str, keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    cols = [L.label_value("labels", k).alias(k) for k in by]
    if agg not in ("sum", "avg"):
        raise ValueError(f"unknown aggregate {agg!r}; choose sum or avg")
    fn = F.sum if agg == "sum" else F.avg
    return (
        series.select(*keep, "timestamp", *cols, "value")
        .groupBy(*keep, "timestamp", *by)
        .agg(fn("value").alias("value"), F.count(F.lit(1)).alias("n_series"))
    )


def sum_by(series: DataFrame, by) -> DataFrame:
    """Sum of series values at each instant per value of the ``by`` labels; a
    missing label is a null group of its own."""
    return _group_by_labels(series, by, "sum").select("timestamp", *by, "value")


def avg_by(series: DataFrame, by) -> DataFrame:
    """Mean of series values at each instant per value of the ``by`` labels,
    with the number of series averaged."""
    return _group_by_labels(series, by, "avg").select("timestamp", *by, "value", "n_series")


def aggregate_by(series: DataFrame, by, agg: str, keep=None) -> DataFrame:
    """Shared form of :func:`sum_by` and :func:`avg_by` that can carry extra
    per-series columns (such as the proxy) into the grouping."""
    return _group_by_labels(series, by, agg, keep)
