"""Series evaluation checked against a direct per-window computation."""

import math
import random

import pytest

from helpers import LABELS_TYPE, labels, norm, rows_of, ts
from lakemetrics.functions import times as T
from lakemetrics.operators import series as S

SCHEMA = f"metric string, labels {LABELS_TYPE}, ts timestamp, value double, received_at timestamp"


def brute_increase(points, t_ms, w_ms):
    """Increase over (t - w, t] with resets and edge extrapolation."""
    s = sorted((x, v) for x, v in points if t_ms - w_ms < x <= t_ms)
    if len(s) < 2:
        return None
    raw = s[-1][1] - s[0][1] + sum(s[i - 1][1] for i in range(1, len(s)) if s[i][1] < s[i - 1][1])
    span = (s[-1][0] - s[0][0]) / 1000
    gap = span / (len(s) - 1)
    head = (s[0][0] - (t_ms - w_ms)) / 1000
    tail = (t_ms - s[-1][0]) / 1000
    if head >= gap * 1.1:
        head = gap / 2
    if tail >= gap * 1.1:
        tail = gap / 2
    if raw > 0 and s[0][1] >= 0:
        head = min(head, span * s[0][1] / raw)
    return raw * (span + head + tail) / span


def clean(rows):
    """NaN dropped, the largest value per series and millisecond."""
    out = {}
    for m, lab, t, v in rows:
        if math.isnan(v):
            continue
        key = (m, tuple(sorted((e["key"], e["value"]) for e in lab)), T.to_ms(t))
        out[key] = max(out.get(key, v), v)
    return out


def make_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    base = T.to_ms("2026-03-01T00:00:00Z")
    for sid in range(5):
        # Label order differs between rows of one series on purpose.
        lab_a = labels(app=f"p{sid % 2}", instance=f"i{sid}")
        lab_b = labels(instance=f"i{sid}", app=f"p{sid % 2}")
        value, t = rnd.uniform(0, 50), base + rnd.randint(0, 60_000)
        while t < base + 4 * 3_600_000:
            value += rnd.uniform(0, 30)
            if rnd.random() < 0.05:
                value = rnd.uniform(0, 5)  # counter reset
            lab = lab_a if rnd.random() < 0.5 else lab_b
            rows.append(("c", lab, t, value))
            if rnd.random() < 0.05:
                rows.append(("c", lab, t, value))  # redelivered
            if rnd.random() < 0.03:
                rows.append(("c", lab, t, value + 1.5))  # conflicting value
            if rnd.random() < 0.03:
                rows.append(("c", lab, t + 1, float("nan")))
            t += rnd.choice([15_000, 60_000, 300_000])
    return rows


def to_df(spark, rows):
    import datetime as dt

    data = [
        (m, lab, dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc), v, None) for m, lab, t, v in rows
    ]
    return spark.createDataFrame(data, SCHEMA)


@pytest.mark.parametrize("window_s,step_s", [(3600, 3600), (1800, 600), (86400, 3600), (600, 900)])
def test_counter_increase_matches_direct_computation(spark, window_s, step_s):
    rows = make_rows()
    grid = S.Grid.of("2026-03-01T00:00:00Z", "2026-03-01T05:00:00Z", step_s)
    got = S.counter_increase(to_df(spark, rows), window_s, grid)
    series = {}
    for (m, lab, t), v in clean(rows).items():
        series.setdefault((m, lab), []).append((t, v))
    expected = []
    for (m, lab), pts in series.items():
        for k in range(grid.last_k + 1):
            t_ms = grid.start_ms + k * grid.step_ms
            v = brute_increase(pts, t_ms, window_s * 1000)
            if v is not None:
                key = (m, tuple(tuple(sorted({"key": a, "value": b}.items())) for a, b in lab), ts_of(t_ms))
                expected.append((key, v))
    got_map = {(r.metric, norm(r.labels), r.timestamp): r.value for r in got.collect()}
    want = dict(expected)
    assert set(got_map) == set(want)
    for k, v in want.items():
        assert math.isclose(got_map[k], v, rel_tol=1e-9, abs_tol=1e-9), k


def ts_of(ms):
    import datetime as dt

    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)


def test_latest_value_takes_last_sample_in_lookback(spark):
    rows = [
        ("g", labels(apiproxy="a"), T.to_ms("2026-03-01T00:56:00Z"), 1.0),
        ("g", labels(apiproxy="a"), T.to_ms("2026-03-01T00:58:00Z"), 2.0),
        ("g", labels(apiproxy="a"), T.to_ms("2026-03-01T00:59:00Z"), float("nan")),
        ("g", labels(apiproxy="a"), T.to_ms("2026-03-01T01:00:00Z"), 3.0),
        ("g", labels(apiproxy="a"), T.to_ms("2026-03-01T01:00:00Z"), 2.5),
        ("g", labels(apiproxy="b"), T.to_ms("2026-03-01T01:55:00Z"), 9.0),  # exactly 5 min old at 02:00
    ]
    grid = S.Grid.of("2026-03-01T00:00:00Z", "2026-03-01T02:00:00Z", 3600)
    got = rows_of(S.latest_value(to_df(spark, rows), grid, 300), ["labels", "timestamp", "value"])
    assert got == [((( ("key", "apiproxy"), ("value", "a")),), ts("2026-03-01T01:00:00Z"), 3.0)]


def test_clean_samples_flags_repeats_and_conflicts(spark):
    t = T.to_ms("2026-03-01T00:00:00.123Z")
    rows = [
        ("c", labels(app="x", env="1"), t, 5.0),
        ("c", labels(env="1", app="x"), t, 5.0),
        ("c", labels(app="x", env="1"), t, 7.0),
        ("c", labels(app="x", env="1"), t + 1000, float("nan")),
    ]
    got = S.clean_samples(to_df(spark, rows)).orderBy("ts").collect()
    assert [(r.value if not math.isnan(r.value) else "NaN", r.n_rows, r.n_values, r.conflict) for r in got] == [
        (7.0, 3, 2, True),
        ("NaN", 1, 1, False),
    ]


def test_counter_resets_lists_every_drop(spark):
    base = T.to_ms("2026-03-01T00:00:00Z")
    vals = [10.0, 20.0, 3.0, 8.0, 8.0, 1.0]
    rows = [("c", labels(app="x"), base + i * 60_000, v) for i, v in enumerate(vals)]
    got = S.counter_resets(to_df(spark, rows)).orderBy("ts").collect()
    assert [(r.previous_value, r.value) for r in got] == [(20.0, 3.0), (8.0, 1.0)]


def test_sum_by_keeps_missing_label_as_own_group(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("c", labels(app="a", env="p"), t, 1.0), ("c", labels(app="a", env="p", i="2"), t, 2.0),
         ("c", labels(app="a"), t, 4.0)],
        f"metric string, labels {LABELS_TYPE}, timestamp timestamp, value double",
    )
    got = {(r.app, r.env): r.value for r in S.sum_by(df, ["app", "env"]).collect()}
    assert got == {("a", "p"): 3.0, ("a", None): 4.0}


@pytest.mark.parametrize("operator", [S.counter_resets, lambda s: S.summarise(s, S.HOUR_MS)])
def test_samples_stay_spread_over_all_tasks(spark, small, operator):
    samples = spark.read.parquet(f"{small}/metric_samples.parquet")
    assert operator(samples).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
