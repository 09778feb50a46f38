"""Live collection with the HTTP call replaced by a function that answers
from canned bodies.  The answers are made up for the test; no server runs."""

import json
import tempfile
import urllib.parse

from lakemetrics.plans import collection_jobs as CJ
from lakemetrics.sources import lake
from lakemetrics.sources.metrics_server import request_url


def test_request_url_forms():
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1)
    t1 = dt.datetime(2026, 3, 1, 6)
    u = request_url("http://m:9090/", "range", 'sum(x{a="b"})', t0, t1, 3_600_000)
    q = urllib.parse.parse_qs(urllib.parse.urlparse(u).query)
    assert u.startswith("http://m:9090/api/v1/query_range?")
    assert q == {"query": ['sum(x{a="b"})'], "start": ["1772323200.000"], "end": ["1772344800.000"], "step": ["3600s"]}
    u = request_url("http://m:9090", "instant", "up", t0)
    assert urllib.parse.parse_qs(urllib.parse.urlparse(u).query)["time"] == ["1772323200.000"]


def fake_server(fail_proxy: str):
    """A fetch function: matrix answers echoing the query's range, an error
    for one proxy's queries, a transport error for 'timeout' queries."""

    def fetch(url, timeout_s):
        q = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
        query = q["query"][0]
        if f'"{fail_proxy}"' in query:
            return 503, json.dumps({"status": "error", "errorType": "unavailable", "error": "busy"})
        if "query_range" in url:
            start, end = float(q["start"][0]), float(q["end"][0])
            step = float(q["step"][0].rstrip("s"))
            points, t = [], start
            while t <= end:
                points.append([t, "1"])
                t += step
            result = [{"metric": {"apiproxy": "p"}, "values": points}]
            return 200, json.dumps({"status": "success", "data": {"resultType": "matrix", "result": result}})
        result = [{"metric": {"apiproxy": "p"}, "value": [float(q["time"][0]), "2"]}]
        return 200, json.dumps({"status": "success", "data": {"resultType": "vector", "result": result}})

    return fetch


def test_collect_range_stores_successful_units(spark, small):
    root = tempfile.mkdtemp(prefix="collect-range-")
    from lakemetrics.sources.tables import Tables

    apps = sorted(r.app for r in Tables(spark, small).backfill_ranges.select("app").distinct().collect())
    report = CJ.collect_range(spark, small, "http://metrics:9090", root, run_id=1, fetch=fake_server(apps[0]), wait_s=0)
    statuses = {r.status for r in report.collect()}
    assert statuses <= {"ok", "failed"}
    stored = lake.read_lake(spark, root)
    assert stored.count() > 0
    assert stored.where(stored.app == apps[0]).count() == 0
    assert {r.value for r in stored.select("value").distinct().collect()} == {1.0}


def test_collect_instant_writes_one_snapshot_per_proxy(spark, small):
    root = tempfile.mkdtemp(prefix="collect-instant-")
    report = CJ.collect_instant(spark, small, "http://metrics:9090", "2026-03-05T12:00:00Z", root, run_id=7,
                                fetch=fake_server("no-such-proxy"))
    assert {r.status for r in report.collect()} == {"ok"}
    stored = lake.read_lake(spark, root)
    assert stored.count() > 0
    assert {(r.year, r.month, r.day) for r in stored.select("year", "month", "day").distinct().collect()} == {
        ("2026", "03", "05")
    }
