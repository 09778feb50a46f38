"""Collecting from a server that is busy at first and refuses large ranges."""

import datetime as dt
import json
from urllib.parse import parse_qs, urlparse

import pytest

from lakemetrics.operators import responses as R
from lakemetrics.sources import metrics_server as MS

REQUEST = (
    "app string, metric_name string, query string, kind string, slice_start timestamp, slice_end timestamp, "
    "step_ms long, range_id long, eval_start timestamp, eval_end timestamp"
)


def canned(limit, failures):
    """A server that fails ``failures`` times per URL and then answers ranges of at most
    ``limit`` points with the instants themselves as values."""
    asked = {}

    def fetch(url, timeout_s):
        asked[url] = asked.get(url, 0) + 1
        if asked[url] <= failures:
            if asked[url] == 1:
                raise TimeoutError("made up for the test")
            return 503, "busy"
        q = {k: v[0] for k, v in parse_qs(urlparse(url).query).items()}
        start, end, step = float(q["start"]), float(q["end"]), float(q["step"][:-1])
        n = int((end - start) // step) + 1
        if n > limit:
            return 422, json.dumps({"status": "error", "errorType": "execution", "error": "query processing would load too many samples into memory"})
        values = [[start + i * step, str(start + i * step)] for i in range(n)]
        return 200, json.dumps({"status": "success", "data": {"resultType": "matrix", "result": [{"metric": {"app": "a"}, "values": values}]}})

    return fetch


@pytest.mark.parametrize("limit", [100, 7, 1])
def test_every_point_comes_once_from_a_busy_and_limited_server(spark, limit):
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    rows = [("a", "m", "q", "range", at(0), at(12), 3_600_000, 1, at(0), at(12)), ("a", "m", "one", "range", at(0), at(1), 3_600_000, 1, at(0), at(0))]
    answers = MS.fetch_answers(spark.createDataFrame(rows, REQUEST), "http://metrics", 1, fetch=canned(limit, 2), wait_s=0.001)
    points = R.decode_points(R.classify_responses(answers), ["query"]).collect()
    got = sorted((p.query, p.timestamp.hour, p.value == p.timestamp.replace(tzinfo=dt.timezone.utc).timestamp()) for p in points)
    assert got == [("one", 0, True)] + [("q", h, True) for h in range(13)]
    assert answers.count() == 2


def test_a_lasting_failure_is_reported(spark):
    row = ("a", "m", "q", "range", dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1, 5), 3_600_000, 1, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1, 5))
    ask = lambda failures: MS.fetch_answers(spark.createDataFrame([row], REQUEST), "http://metrics", 1, fetch=canned(100, failures), tries=3, wait_s=0.001).first()
    assert ask(9).http_status == 503
    assert ask(1).http_status == 200


def test_parts_of_an_answer():
    good = lambda *v, **more: json.dumps({"status": "success", "data": {"resultType": "matrix", "result": list(v)}} | more)
    assert json.loads(MS.joined([good(1, warnings=["w"]), good(2)])) == json.loads(good(1, 2, warnings=["w"]))
    assert MS.joined([good(1), "{cut"]) == "{cut"
    scalar = '{"status": "success", "data": {"resultType": "scalar", "result": [0, "1"]}}'
    assert MS.joined([good(1), scalar]) == scalar
