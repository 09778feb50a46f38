"""Named metrics evaluated per configured proxy over raw samples.

A :class:`MetricSpec` says which raw metric to read, which label names the
proxy, whether to take the counter increase over a window or the latest gauge
value, and how to combine series (sum or mean by a list of labels).  The shipped
metrics are presets; the configured ``metric_definitions`` table can be turned
into specs with :func:`specs_from_definitions`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemetrics.functions import labels as L
from lakemetrics.functions import times as T
from lakemetrics.operators import series as S
from lakemetrics.operators import summaries as H
from lakemetrics.operators.records import to_records

LOOKBACK_S = 300
PROXY = "proxy"


@dataclass(frozen=True)
class MetricSpec:
    name: str
    source_metric: str
    proxy_label: str
    window_s: int | None  # None: latest gauge value
    agg: str  # 'sum' or 'avg'
    by: tuple = field(default_factory=tuple)
    tests: tuple = field(default_factory=tuple)  # further (label, operator, value) tests


#: A label test of a query: name, operator and quoted value.
LABEL_TEST = re.compile(r'([A-Za-z_][A-Za-z0-9_]*)\s*(=~|!~|!=|=)\s*"((?:[^"\\]|\\.)*)"')


def label_tests(query: str, proxy_label: str) -> tuple:
    """The label tests in the braces of a query template, but for the one that asks for
    the proxy."""
    inside = " ".join(re.findall(r"\{((?:[^}\"]|\"(?:[^\"\\]|\\.)*\")*)\}", query or ""))
    unquoted = lambda v: re.sub(r"\\(.)", r"\1", v)
    found = {(k, op, unquoted(v)) for k, op, v in LABEL_TEST.findall(inside)}
    return tuple(sorted(t for t in found if t != (proxy_label, "=", "%s")))


def passes(labels, tests) -> Column:
    """Whether a series passes label tests.  A missing label counts as empty, and patterns
    match whole values, as metrics servers have it."""
    passed = F.lit(True)
    for label, operator, value in tests:
        has = F.coalesce(L.label_value(labels, label), F.lit(""))
        same = has.rlike(f"^(?s:{value})$") if operator.endswith("~") else has == F.lit(value)
        passed = passed & (~same if operator.startswith("!") else same)
    return passed


def proxy_samples(samples: DataFrame, proxies: DataFrame, metric: str, proxy_label: str,
                  tests=()) -> DataFrame:
    """Samples of ``metric`` whose ``proxy_label`` equals a configured proxy
    exactly; the proxy is kept as column ``app``.  The proxy list is a small
    configuration table."""
    s = S.select_series(samples, metric).where(passes("labels", tests)).withColumn(
        "app", L.label_value("labels", proxy_label)
    ).where(F.col("app").isNotNull())
    apps = proxies.select("app").distinct()
    return s.join(apps, "app", "inner")


def evaluate_series(samples: DataFrame, window_s, grid: S.Grid) -> DataFrame:
    if window_s is None:
        return S.latest_value(samples, grid, LOOKBACK_S)
    return S.counter_increase(samples, window_s, grid)


def evaluate_metric(samples: DataFrame, proxies: DataFrame, spec: MetricSpec,
                    grid: S.Grid) -> DataFrame:
    """Rows ``proxy, timestamp, <by labels>, value, n_series`` for one spec;
    ``proxy`` is the configured proxy, apart from any ``app`` grouping label."""
    picked = proxy_samples(samples, proxies, spec.source_metric, spec.proxy_label, spec.tests)
    return combine_series(evaluate_series(picked.drop("app"), spec.window_s, grid), spec)


def combine_series(per_series: DataFrame, spec: MetricSpec) -> DataFrame:
    """The values of single series combined as the spec says, apart for each proxy."""
    per_series = per_series.withColumn(PROXY, L.label_value("labels", spec.proxy_label))
    return S.aggregate_by(per_series, list(spec.by), spec.agg, keep=[PROXY])


HOURLY_REQUEST_COUNT = MetricSpec("request_count", "istio_requests_total", "app", 3600, "sum")
DAILY_REQUEST_COUNT = MetricSpec(
    "daily_request_count", "apigee_request_count", "apiproxy", 86400, "sum", ("environment",)
)
MEAN_RESPONSE_TIME = MetricSpec(
    "response_time", "apigee_response_time_ms", "apiproxy", None, "avg", ("environment",)
)
DAILY_ERROR_COUNT = MetricSpec(
    "error_count", "apigee_error_count", "apiproxy", 86400, "sum", ("environment", "error_type")
)


def hourly_request_count(samples, proxies, grid) -> DataFrame:
    """One-hour increase of the mesh request counter summed per proxy."""
    return evaluate_metric(samples, proxies, HOURLY_REQUEST_COUNT, grid).select(
        F.col(PROXY).alias("app"), "timestamp", "value"
    )


def daily_request_count(samples, proxies, grid) -> DataFrame:
    """One-day increase of the gateway request counter per proxy and environment."""
    return evaluate_metric(samples, proxies, DAILY_REQUEST_COUNT, grid).select(
        F.col(PROXY).alias("app"), "environment", "timestamp", "value"
    )


def mean_response_time(samples, proxies, grid) -> DataFrame:
    """Mean latest response time per proxy and environment."""
    return evaluate_metric(samples, proxies, MEAN_RESPONSE_TIME, grid).select(
        F.col(PROXY).alias("app"), "environment", "timestamp", "value"
    )


def daily_error_count(samples, proxies, grid) -> DataFrame:
    """One-day increase of the gateway error counter per proxy, environment and
    error type."""
    return evaluate_metric(samples, proxies, DAILY_ERROR_COUNT, grid).select(
        F.col(PROXY).alias("app"), "environment", "error_type", "timestamp", "value"
    )


def end_of_day_total(samples, proxies, first_day, last_day) -> DataFrame:
    """24-hour request increase per proxy evaluated at 23:59:59 UTC of each day,
    i.e. the calendar-day total."""
    d0, d1 = T.to_date(first_day), T.to_date(last_day)
    start = T.to_ms(d0) + 86_399_000
    grid = S.Grid(start, start + (d1 - d0).days * 86_400_000, 86_400_000)
    spec = MetricSpec("requests_per_day", "istio_requests_total", "app", 86400, "sum")
    return evaluate_metric(samples, proxies, spec, grid).select(
        F.col(PROXY).alias("app"), T.utc_day("timestamp").alias("date"), "value"
    )


def error_share(samples, proxies, grid) -> DataFrame:
    """Hourly gateway errors per request of every proxy, where both were counted.  No
    requests give NaN without errors and infinity with some."""
    source, label = F.col("metric"), "apiproxy"
    counters = samples.where(source.isin("apigee_error_count", "apigee_request_count"))
    named = counters.withColumn("app", L.label_value("labels", label))
    picked = named.join(proxies.select("app").distinct(), "app", "left_semi").drop("app")
    hourly = S.counter_increase(picked, 3600, grid).withColumn("app", L.label_value("labels", label))
    sums = hourly.groupBy("app", "timestamp").agg(
        F.sum(F.when(source == "apigee_error_count", F.col("value"))).alias("errors"),
        F.sum(F.when(source == "apigee_request_count", F.col("value"))).alias("requests"),
    )
    share = (
        F.when(F.col("requests") != 0, F.try_divide("errors", "requests"))
        .when(F.col("errors") == 0, F.lit(float("nan")))
        .otherwise(F.lit(float("inf")))
    )
    return sums.where("errors is not null and requests is not null").withColumn("value", share)


def response_time_percentiles(samples: DataFrame, proxies: DataFrame, percentiles=(0.5, 0.95, 0.99)) -> DataFrame:
    """Daily percentiles of a proxy's response times by environment, over all samples of all
    its series.  Each is one of the values, at most a thousandth of the samples off in rank."""
    picked = proxy_samples(samples, proxies, MEAN_RESPONSE_TIME.source_metric, MEAN_RESPONSE_TIME.proxy_label)
    times = S.clean_samples(picked).where(~F.isnan("value")).select(
        L.label_value("labels", MEAN_RESPONSE_TIME.proxy_label).alias("app"),
        L.label_value("labels", "environment").alias("environment"), T.utc_day("ts").alias("date"), "value",
    )
    found = F.percentile_approx("value", F.array(*map(F.lit, percentiles)), F.lit(10_000))
    return times.groupBy("app", "environment", "date").agg(F.count("*").alias("n_samples"), found.alias("p")).select(
        "app", "environment", "date", "n_samples",
        *[F.col("p")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(percentiles)],
    )


def traffic_spikes(hourly: DataFrame, factor: float = 2.0, hours: int = 24) -> DataFrame:
    """Rows of ``hourly`` (app, timestamp, value) at least ``factor`` times the proxy's mean
    of the ``hours`` before, or at most that part of it.  Missing hours don't count."""
    hour = F.floor(T.epoch_ms("timestamp") / 3_600_000)
    before = Window.partitionBy("app").orderBy(hour).rangeBetween(-hours, -1)
    compared = hourly.select(
        "app", "timestamp", F.col("value").alias("hour_value"),
        F.avg("value").over(before).alias("day_mean"), F.count("value").over(before).alias("n_hours"),
    )
    value, mean = F.col("hour_value"), F.col("day_mean")
    change = F.when(value >= factor * mean, "spike").when(value <= mean / factor, "drop")
    return compared.where("n_hours > 0 and day_mean <> 0").withColumn("change", change).where("change is not null")


def specs_from_definitions(definitions: DataFrame) -> list[MetricSpec]:
    """Specs for every distinct definition that can be evaluated over samples
    (it names a source metric, an aggregate and a proxy label).  The definitions
    table is configuration: a handful of rows."""
    rows = (
        definitions.where(
            F.col("source_metric").isNotNull() & F.col("agg").isNotNull() & F.col("proxy_label").isNotNull()
        )
        .select("metric_name", "query", "source_metric", "proxy_label", "window_s", "agg", "by_labels")
        .distinct()
        .collect()
    )
    specs = {
        MetricSpec(r["metric_name"], r["source_metric"], r["proxy_label"],
                   r["window_s"], r["agg"], tuple(r["by_labels"] or ()), label_tests(r["query"], r["proxy_label"]))
        for r in rows
    }
    return sorted(specs, key=str)


def definition_records(summaries: DataFrame, proxies: DataFrame, specs, grid: S.Grid) -> DataFrame:
    """Lake records of every spec for every configured proxy at each grid instant: one row
    per (proxy, metric name, group labels, instant); where specs share a name, the largest
    value counts.

    The record's labels are the spec's grouping labels that the group has, sorted.
    ``summaries`` are hourly.  Series are evaluated once per window, and each result goes
    to all specs that use it."""
    if not specs:
        raise ValueError("no metric definition can be evaluated over samples")
    used = None
    for window in {s.window_s for s in specs}:
        here = [(i, s) for i, s in enumerate(specs) if s.window_s == window]
        sources = summaries.where(F.col("metric").isin(sorted({s.source_metric for _, s in here})))
        values = H.latest(sources, grid, LOOKBACK_S) if window is None else H.increase(sources, window, grid)
        uses = [
            F.when(
                (F.col("metric") == s.source_metric) & passes("labels", s.tests),
                F.struct(F.lit(i).alias("spec"), L.label_value("labels", s.proxy_label).alias("app"), L.keep_labels("labels", s.by).alias("labels")),
            )
            for i, s in here
        ]
        rows = values.select("timestamp", "value", F.explode(F.array_compact(F.array(*uses))).alias("use"))
        rows = rows.select("timestamp", "value", "use.*")
        used = rows if used is None else used.unionByName(rows)
    named = F.array(*[F.struct(F.lit(s.name).alias("name"), F.lit(s.agg).alias("agg")) for s in specs])
    groups = (
        used.join(proxies.select("app").distinct(), "app")
        .groupBy("app", "spec", "labels", "timestamp")
        .agg(F.sum("value").alias("sum"), F.avg("value").alias("avg"))
        .withColumn("of", F.get(named, F.col("spec")))
    )
    points = groups.groupBy("app", F.col("of.name").alias("metric_name"), "labels", "timestamp").agg(
        F.max(F.when(F.col("of.agg") == "sum", F.col("sum")).otherwise(F.col("avg"))).alias("value")
    )
    return to_records(points)
