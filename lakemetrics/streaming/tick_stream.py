"""Collection at start-up and then on every tick.

Ticks arrive as a stream of instants.  Each one after the last instant done is a round:
its snapshots go to the lake, then its report to the state folder.  Rounds that are due
together, as after a pause, are collected together.  Rounds stopped in between run again
and overwrite their own snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions import times as T
from lakemetrics.session import configure
from lakemetrics.sources import lake


def clock(spark: SparkSession, every_s: int) -> DataFrame:
    """A tick at start-up and one for every further period of ``every_s`` seconds."""
    now = spark.readStream.format("rate").load()
    return now.select(F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / every_s) * every_s).alias("tick"))


class TickStream:
    """Runs ``collect(instants in epoch ms)``, which stores a round for each and returns their
    report with the instant as ``run_id``, for all new ticks."""

    def __init__(self, spark: SparkSession, state: str, collect: Callable[[list[int]], DataFrame]):
        self.spark = configure(spark)
        self.collect = collect
        self.reports = f"{state.rstrip('/')}/reports"
        self.checkpoint = f"{state.rstrip('/')}/checkpoint"

    def last_done(self) -> int | None:
        if not lake.exists(self.spark, self.reports):
            return None
        return self.spark.read.parquet(self.reports).agg(F.max("tick_ms")).first()[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Collect the new ticks of one micro-batch.  Their number follows the clock, not the
        data."""
        done = self.last_done()
        ticks = batch.select(T.epoch_ms("tick").alias("ms")).where("ms is not null").distinct().orderBy("ms")
        new = [ms for (ms,) in ticks.collect() if done is None or ms > done]
        if new:
            report = self.collect(new).withColumn("tick_ms", F.col("run_id"))
            report.write.mode("overwrite").partitionBy("tick_ms").parquet(self.reports)

    def run(self, ticks: DataFrame, trigger: dict | None = None) -> None:
        """Follow ``ticks``; without a trigger, stop when those available are done."""
        writer = ticks.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        writer.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()
