"""Collecting answers from a metrics server's HTTP query API.

The request list is a DataFrame (one row per proxy, definition and slice or
instant).  It is spread over ``parallelism`` tasks and each task sends its
requests with Arrow-batched ``mapInPandas``; the answers come back with the
same columns as the saved answers table (status, body, transport error,
timing), so everything downstream (classification, decoding, unit failure,
records, lake writes) is shared with the jobs over saved answers.

A server that is busy or out of reach is asked again after growing waits.  A range that
it refuses as too large is asked for in halves, and those in halves again if need be;
their series come back as one answer.

``fetch`` can replace the HTTP call: a function ``(url, timeout_s) ->
(http_status, body)`` that raises on transport errors.
"""

from __future__ import annotations

import json
import random
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemetrics.streaming.response_stream import RESPONSE_SCHEMA

DEFAULT_TIMEOUT_S = 30
#: How often a request is sent at most, and seconds before it is sent again; each further
#: wait is twice as long.
DEFAULT_TRIES, DEFAULT_WAIT_S = 4, 0.5
#: HTTP statuses of a server that may answer later.
BUSY = (408, 429, 500, 502, 503, 504)
#: Parts of the errors that refuse a range for its number of points.
TOO_LARGE = ("too many samples", "exceeded maximum resolution")


def http_fetch(url: str, timeout_s: float):
    """GET ``url``; an HTTP error still returns its status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as r:
            return r.status, r.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def is_too_large(body: str | None) -> bool:
    return any(text in (body or "") for text in TOO_LARGE)


def patient(fetch, tries: int = DEFAULT_TRIES, wait_s: float = DEFAULT_WAIT_S):
    """``fetch``, repeated while the server is busy or out of reach.  The last outcome
    counts.  Waits vary by half, so that tasks don't all come back at once."""
    def ask(url: str, timeout_s: float):
        for again in range(tries - 1):
            try:
                status, body = fetch(url, timeout_s)
                if status not in BUSY or is_too_large(body):
                    return status, body
            except Exception:
                # Sent again below; the last try raises.
                pass
            time.sleep(wait_s * 2**again * random.uniform(0.5, 1.5))
        return fetch(url, timeout_s)

    return ask


def ask_range(ask, start, end, step):
    """The answer for the instants from ``start`` to ``end``; ``ask(start, end)`` gives HTTP
    status and body.  If a part fails for good, its answer is the whole one's."""
    status, body = ask(start, end)
    instants = (end - start) // step + 1
    if instants < 2 or not is_too_large(body):
        return status, body
    middle = start + (instants - 1) // 2 * step
    parts = [ask_range(ask, start, middle, step), ask_range(ask, middle + step, end, step)]
    for status, body in parts:
        if status != 200:
            return status, body
    return 200, joined([body for _, body in parts])


def joined(bodies: list[str]) -> str:
    """One answer with the series and warnings of several; an answer that isn't a readable
    success stands for all."""
    answers = []
    for body in bodies:
        try:
            answer = json.loads(body)
            answers.append((answer["data"]["result"], answer["data"]["resultType"], answer.get("warnings") or []))
        except (ValueError, KeyError, TypeError):
            return body
    kinds = {kind for _, kind, _ in answers}
    if kinds != {"matrix"}:
        return next(b for b, a in zip(bodies, answers) if a[1] != "matrix")
    data = {"resultType": "matrix", "result": [series for result, _, _ in answers for series in result]}
    warnings = [w for _, _, some in answers for w in some]
    return json.dumps({"status": "success", "data": data} | ({"warnings": warnings} if warnings else {}))


def _seconds(ts, tz: str) -> str:
    """Epoch seconds of a timestamp as handed to Python tasks: wall time in
    the session time zone, without a zone."""
    import pandas as pd

    t = pd.Timestamp(ts)
    t = t.tz_localize(tz) if t.tzinfo is None else t
    return f"{t.timestamp():.3f}"


def request_url(base_url: str, kind: str, query: str, start, end=None, step_ms=None, tz: str = "UTC") -> str:
    """URL of an instant query at ``start`` or a range query over
    ``[start, end]`` with ``step_ms``."""
    base = base_url.rstrip("/")
    if kind == "instant":
        params = {"query": query, "time": _seconds(start, tz)}
        return f"{base}/api/v1/query?{urllib.parse.urlencode(params)}"
    params = {"query": query, "start": _seconds(start, tz), "end": _seconds(end, tz), "step": f"{step_ms / 1000:g}s"}
    return f"{base}/api/v1/query_range?{urllib.parse.urlencode(params)}"


def request_id() -> Column:
    """Identifier of a request, from everything that tells it apart from others."""
    return F.xxhash64("run_id", "range_id", "app", "metric_name", "query", "kind", "slice_start", "slice_end", "step_ms")


def fetch_answers(requests: DataFrame, base_url: str, run_id: int, timeout_s: float = DEFAULT_TIMEOUT_S,
                  parallelism: int = 8, fetch=None, tries: int = DEFAULT_TRIES,
                  wait_s: float = DEFAULT_WAIT_S) -> DataFrame:
    """Answers to every request, one each.  ``requests`` has ``app, metric_name, query,
    kind, slice_start, slice_end, step_ms, range_id`` and, for range requests,
    the first and last instant to evaluate (``eval_start``, ``eval_end``);
    instant requests use ``slice_start``."""
    fetch = patient(fetch or http_fetch, tries, wait_s)
    tz = requests.sparkSession.conf.get("spark.sql.session.timeZone")
    cols = ["app", "metric_name", "query", "kind", "slice_start", "slice_end", "step_ms", "range_id"]
    for c, t in (("eval_start", "timestamp"), ("eval_end", "timestamp")):
        if c not in requests.columns:
            requests = requests.withColumn(c, F.lit(None).cast(t))
    req = requests.select(
        F.lit(run_id).cast("long").alias("run_id"),
        *cols,
        "eval_start",
        "eval_end",
    ).withColumn("request_id", request_id())

    def send(batches):
        import datetime as dt

        import pandas as pd

        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                start = r.eval_start if r.kind == "range" and not pd.isna(r.eval_start) else r.slice_start
                end = r.eval_end if r.kind == "range" and not pd.isna(r.eval_end) else r.slice_end
                ask = lambda a, b: fetch(request_url(base_url, r.kind, r.query, a, b, r.step_ms, tz), timeout_s)
                t0 = time.monotonic()
                status, body, error = None, None, None
                try:
                    if r.kind == "range":
                        # Instants are a fixed time apart, whatever the clocks do.
                        start, end = (pd.Timestamp(t).tz_localize(tz) for t in (start, end))
                        status, body = ask_range(ask, start, end, pd.Timedelta(milliseconds=r.step_ms))
                    else:
                        status, body = ask(start, end)
                except Exception as e:
                    error = f"{type(e).__name__}: {e}"
                out.append({
                    "request_id": r.request_id, "run_id": r.run_id, "app": r.app,
                    "metric_name": r.metric_name, "query": r.query, "kind": r.kind,
                    "slice_start": r.slice_start, "slice_end": r.slice_end,
                    "step_ms": r.step_ms, "range_id": r.range_id,
                    "fetched_at": dt.datetime.now(dt.timezone.utc),
                    "http_status": status, "body": body, "error": error,
                    "elapsed_ms": int((time.monotonic() - t0) * 1000),
                })
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RESPONSE_SCHEMA.split(", ")])

    return req.repartition(parallelism).mapInPandas(send, RESPONSE_SCHEMA)


def instant_requests(proxies: DataFrame, definitions: DataFrame, *at) -> DataFrame:
    """One instant request per proxy and distinct definition, at each instant ``at``."""
    from lakemetrics.functions import times as T
    from lakemetrics.operators.backfill import render_queries

    instants = F.array(*[F.lit(T.to_ms(a)).cast("long") for a in at])
    q = render_queries(proxies, definitions).withColumn("at_ms", F.explode(instants))
    return q.select(
        "app", "metric_name", "query", F.lit("instant").alias("kind"),
        T.from_epoch_ms("at_ms").alias("slice_start"),
        F.lit(None).cast("timestamp").alias("slice_end"),
        F.lit(None).cast("long").alias("step_ms"),
        F.lit(None).cast("long").alias("range_id"),
    )


def range_requests(expanded: DataFrame) -> DataFrame:
    """Range requests from the backfill request list."""
    return expanded.select(
        "app", "metric_name", "query", F.lit("range").alias("kind"),
        "slice_start", "slice_end", "step_ms", "range_id", "eval_start", "eval_end",
    )
