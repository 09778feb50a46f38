"""Percentiles against the sorted samples of each group."""

from collections import defaultdict
from math import isnan

from lakemetrics.plans import series_jobs as SJ
from lakemetrics.sources.tables import Tables


def test_percentiles_have_the_right_rank(spark, odd):
    tables = Tables(spark, odd)
    proxies = {r.app for r in tables.api_proxies.collect()}
    samples = defaultdict(dict)
    for r in tables.metric_samples.where("metric = 'apigee_response_time_ms'").collect():
        labels = {e.key: e.value for e in r.labels or []}
        if labels.get("apiproxy") in proxies and r.value is not None and not isnan(r.value):
            group = samples[labels["apiproxy"], labels.get("environment"), r.ts.date()]
            key = (frozenset(labels.items()), r.ts)
            group[key] = max(group.get(key, r.value), r.value)
    rows = SJ.response_time_percentiles(spark, odd).collect()
    assert {(r.app, r.environment, r.date): r.n_samples for r in rows} == {k: len(v) for k, v in samples.items()} and rows
    for r in rows:
        values = list(samples[r.app, r.environment, r.date].values())
        for q, found in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert found in values
            assert sum(v < found for v in values) <= (q + 0.001) * len(values)
            assert sum(v <= found for v in values) >= (q - 0.001) * len(values)
