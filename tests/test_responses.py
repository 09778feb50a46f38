"""Classification and decoding of saved answers.  Every body below is made up
for the test, including the truncated one."""

import datetime as dt
import math

from helpers import ts
from lakemetrics.operators import responses as R

COLS = ("request_id bigint, run_id bigint, app string, metric_name string, query string, kind string, "
        "slice_start timestamp, slice_end timestamp, step_ms bigint, range_id bigint, fetched_at timestamp, "
        "http_status int, body string, error string, elapsed_ms bigint")

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 3, 1, 6, tzinfo=dt.timezone.utc)

MATRIX = ('{"status":"success","data":{"resultType":"matrix","result":['
          '{"metric":{"apiproxy":"a","environment":"prod"},"values":[[1772323200,"1.5"],[1772326800,"NaN"]]},'
          '{"metric":{"app":"b"},"values":[[1772326800.123,"+Inf"]]}]},"warnings":["w1","w2"]}')
VECTOR = ('{"status":"success","data":{"resultType":"vector","result":['
          '{"metric":{"apiproxy":""},"value":[1772323200.5,"7"]}]}}')


def row(rid, kind, status, body, error=None, run=1, start=T0):
    end = T1 if kind == "range" else None
    return (rid, run, "a", "m", "q", kind, start, end, 3_600_000 if end else None, 9 if end else None,
            T1, status, body, error, 10)


def frame(spark):
    return spark.createDataFrame([
        row(1, "range", 200, MATRIX),
        row(2, "range", 200, '{"status":"success","data":{"resultType":"matrix","result":[]}}'),
        row(3, "range", 200, VECTOR),
        row(4, "instant", 200, VECTOR),
        row(5, "instant", 503, '{"status":"error","errorType":"unavailable","error":"busy"}'),
        row(6, "range", None, None, error="timeout"),
        row(7, "range", 200, MATRIX[:40]),
        row(8, "instant", 200, '{"status":"success","data":{"resultType":"scalar","result":[1,"2"]}}'),
        row(9, "instant", 200, MATRIX),
    ], COLS)


def test_classify(spark):
    got = {r.request_id: (r.status, r.n_series, r.n_points, r.n_warnings, r.error_text)
           for r in R.classify_responses(frame(spark)).collect()}
    assert got == {
        1: ("ok", 2, 3, 2, None),
        2: ("empty", 0, 0, 0, None),
        3: ("unsupported", 0, 0, 0, None),
        4: ("ok", 1, 1, 0, None),
        5: ("error", 0, 0, 0, "busy"),
        6: ("error", 0, 0, 0, "timeout"),
        7: ("error", 0, 0, 0, None),
        8: ("unsupported", 0, 0, 0, None),
        9: ("ok", 2, 3, 2, None),
    }


def test_decode_matrix_repeats_labels_and_keeps_special_values(spark):
    got = sorted(
        ((r.timestamp, tuple((e.key, e.value) for e in r.labels), r.value)
         for r in R.decode_matrix(frame(spark).where("request_id = 1")).collect()),
        key=repr,
    )
    assert [(g[0], g[1]) for g in got] == sorted([
        (ts("2026-03-01T00:00:00Z"), (("apiproxy", "a"), ("environment", "prod"))),
        (ts("2026-03-01T01:00:00Z"), (("apiproxy", "a"), ("environment", "prod"))),
        (ts("2026-03-01T01:00:00.123Z"), (("app", "b"),)),
    ], key=repr)
    values = {g[0]: g[2] for g in got}
    assert values[ts("2026-03-01T00:00:00Z")] == 1.5
    assert math.isnan(values[ts("2026-03-01T01:00:00Z")])
    assert values[ts("2026-03-01T01:00:00.123Z")] == math.inf


def test_decode_vector_keeps_empty_proxy_label(spark):
    got = R.decode_vector(frame(spark).where("request_id = 4")).collect()
    assert [(r.timestamp, r.value, [(e.key, e.value) for e in r.labels]) for r in got] == [
        (ts("2026-03-01T00:00:00.500Z"), 7.0, [("apiproxy", "")])
    ]


def test_failed_unit_drops_its_other_answers(spark):
    df = frame(spark).where("request_id in (1, 2, 6)")
    kept = R.drop_failed_units(R.classify_responses(df)).collect()
    assert kept == []
    kept = R.drop_failed_units(R.classify_responses(frame(spark).where("request_id in (1, 2)"))).collect()
    assert sorted(r.request_id for r in kept) == [1, 2]
