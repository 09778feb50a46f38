"""Answers taken from a table of recorded server replies instead of a live server.

A reply belongs to every request with its query text and instants.  Of the replies to
one request all successful ones count, since an answer may come in several parts; if
none was successful, the latest failure does."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemetrics.operators import responses as R
from lakemetrics.sources.metrics_server import request_id
from lakemetrics.streaming.response_stream import RESPONSE_COLUMNS

REQUEST = ["query", "start_at", "end_at", "step_ms"]


def settled_replies(replies: DataFrame) -> DataFrame:
    """The replies that count for each request, under column names of their own."""
    kind = F.when(F.col("end_at").isNull(), "instant").otherwise("range")
    good = F.col("status").isin(R.OK, R.EMPTY)
    judged = R.classify_responses(replies.withColumn("kind", kind)).select(*replies.columns, good.alias("good"))
    latest_failure = F.when(~F.col("good"), F.col("reply_id"))
    best = Window.partitionBy(*REQUEST).orderBy(F.desc("good"), F.desc(latest_failure))
    kept = judged.withColumn("place", F.rank().over(best)).where("place = 1").drop("place", "good")
    return kept.withColumnsRenamed({c: f"reply_{c}" for c in REQUEST})


def recorded_answers(requests: DataFrame, replies: DataFrame, run_id: int) -> DataFrame:
    """Answers to every request, with the columns of saved answers.  A request without a
    recorded reply gets a transport error."""
    for c in ("eval_start", "eval_end"):
        if c not in requests.columns:
            requests = requests.withColumn(c, F.lit(None).cast("timestamp"))
    at = F.coalesce("eval_start", "slice_start")
    same = (
        (F.col("query") == F.col("reply_query"))
        & (at == F.col("reply_start_at"))
        & F.col("eval_end").eqNullSafe(F.col("reply_end_at"))
        & F.col("step_ms").eqNullSafe(F.col("reply_step_ms"))
    )
    answered = requests.join(settled_replies(replies), same, "left")
    return (
        answered.withColumn("run_id", F.lit(run_id).cast("long"))
        .withColumn("request_id", request_id())
        .withColumn("fetched_at", F.coalesce("eval_end", at))
        .withColumn("error", F.when(F.col("reply_id").isNull(), "no reply recorded").otherwise(F.col("error")))
        .select(*RESPONSE_COLUMNS)
    )
