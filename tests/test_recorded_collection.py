"""Collection from recorded replies, and ticks.  The proxies, definitions and replies are
made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import ts
from lakemetrics.operators.records import compact_records
from lakemetrics.plans import record_jobs as RJ
from lakemetrics.schema import LAKE_COLUMNS
from lakemetrics.session import work_dir
from lakemetrics.sources import lake
from lakemetrics.sources.recorded_replies import recorded_answers
from lakemetrics.streaming.response_stream import RESPONSE_COLUMNS
from lakemetrics.streaming.tick_stream import TickStream

REPLY = ("reply_id long, query string, start_at timestamp, end_at timestamp, step_ms long, http_status int, "
         "body string, error string, elapsed_ms long")
NOON, NEXT_NOON = ts("2026-03-01T12:00:00Z"), ts("2026-03-02T12:00:00Z")


def vector(at, value, **labels):
    epoch = at.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()
    return json.dumps({"status": "success", "data": {
        "resultType": "vector", "result": [{"metric": labels, "value": [epoch, str(value)]}]}})


@pytest.fixture(scope="module")
def tables(spark):
    root = work_dir(spark, "tables")
    replies = [
        (1, 'up{app="a"}', NOON, None, None, 503, None, None, 5),
        (2, 'up{app="a"}', NOON, None, None, 200, vector(NOON, 1, app="a", part="x"), None, 5),
        (3, 'up{app="a"}', NOON, None, None, 200, vector(NOON, 2, app="a", part="y"), None, 5),
        (4, 'up{app="b"}', NOON, None, None, 503, None, "busy", 5),
        (5, 'up{app="a"}', NEXT_NOON, None, None, 200, vector(NEXT_NOON, 3, app="a"), None, 5),
    ]
    spark.createDataFrame(replies, REPLY).write.parquet(f"{root}/server_replies.parquet")
    spark.createDataFrame([("a",), ("b",)], "app string").write.parquet(f"{root}/api_proxies.parquet")
    spark.createDataFrame([("up", 'up{app="%s"}')], "metric_name string, query string").write.parquet(
        f"{root}/metric_definitions.parquet")
    return root


def test_all_parts_count_after_a_failure(spark, tables):
    asked = [("a", "up", 'up{app="a"}', "instant", NOON, None, None, None),
             ("b", "up", 'up{app="b"}', "instant", NOON, None, None, None),
             ("c", "up", 'up{app="c"}', "instant", NOON, None, None, None)]
    requests = spark.createDataFrame(asked, "app string, metric_name string, query string, kind string, "
                                            "slice_start timestamp, slice_end timestamp, step_ms long, range_id long")
    answers = recorded_answers(requests, spark.read.parquet(f"{tables}/server_replies.parquet"), 1)
    assert answers.columns == RESPONSE_COLUMNS
    got = sorted((r.app, r.http_status or 0, r.error or "") for r in answers.collect())
    assert got == [("a", 200, ""), ("a", 200, ""), ("b", 503, "busy"), ("c", 0, "no reply recorded")]


def test_due_ticks_are_collected_together(spark):
    source, state, asked = work_dir(spark, "ticks"), work_dir(spark, "state"), []

    def collect(instants):
        asked.append(instants)
        return spark.createDataFrame([(ms,) for ms in instants], "run_id long")

    spark.createDataFrame([(NEXT_NOON,), (NOON,)], "tick timestamp").coalesce(1).write.parquet(source)
    TickStream(spark, state, collect).run(spark.readStream.schema("tick timestamp").parquet(source))
    assert [b - a for a, b in asked] == [86_400_000]


def test_compaction_in_place_leaves_each_point_once(spark):
    root = work_dir(spark, "lake")
    row = spark.range(1).select(
        F.lit(NOON).alias("timestamp"), F.lit("m").alias("metric_name"), F.lit(1.0).alias("value"),
        F.lit("a").alias("api_proxy"), F.expr("array(named_struct('key', 'app', 'value', 'a'))").alias("labels"),
        F.lit("2026-03-01").alias("date"), F.lit("2026").alias("year"), F.lit("03").alias("month"),
        F.explode(F.array(F.lit("01"), F.lit("02"))).alias("day"), F.lit("a").alias("app"))
    lake.write_encoded(row.select(*LAKE_COLUMNS), root)
    assert lake.read_lake(spark, root).count() == 2
    want = compact_records(row).collect()
    RJ.compact_lake(spark, root)
    assert [r.day for r in lake.read_lake(spark, root).collect()] == [r.day for r in want] == ["02"]
