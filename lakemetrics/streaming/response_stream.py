"""Saved metric-server answers ingested as a stream, in fetch order.

Each micro-batch stores its answers (partitioned by the UTC day of the slice
start, under its own batch id, so a replayed batch overwrites itself) and then
rebuilds only the lake partitions its answers can change:

* range answers: a point lands in the partition of its own UTC day, and every
  answer that can hold a point of day ``d`` starts its slice on day ``d - 1``
  or ``d``.  The touched partitions are recomputed from the stored answers of
  those days with the batch rules (failed units dropped, latest run per slice,
  shared edge points once) and replaced whole;
* instant answers: each (proxy, day) snapshot is recomputed from the stored
  answers of that proxy and day, the latest successful run winning.

So after every batch the two lakes hold what the batch jobs would build from
all answers seen so far, and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions import times as T
from lakemetrics.operators import responses as R
from lakemetrics.schema import LAKE_COLUMNS, PARTITION_COLUMNS
from lakemetrics.session import configure
from lakemetrics.sources import lake

RESPONSE_SCHEMA = (
    "request_id bigint, run_id bigint, app string, metric_name string, query string, kind string, "
    "slice_start timestamp, slice_end timestamp, step_ms bigint, range_id bigint, fetched_at timestamp, "
    "http_status int, body string, error string, elapsed_ms bigint"
)
RESPONSE_COLUMNS = [c.split()[0] for c in RESPONSE_SCHEMA.split(", ")]


class ResponseStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.store = f"{self.root}/answers"
        self.range_lake = f"{self.root}/range-lake"
        self.snapshot_lake = f"{self.root}/snapshot-lake"
        self.checkpoint = f"{self.root}/checkpoint"

    def _stored(self, batch_id: int) -> DataFrame:
        return (
            self.spark.read.schema(RESPONSE_SCHEMA + ", sday date, batch bigint")
            .parquet(self.store)
            .where(F.col("batch") <= F.lit(batch_id))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        (
            batch_df.select(*RESPONSE_COLUMNS)
            .withColumn("sday", T.utc_day("slice_start"))
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .partitionBy("sday", "batch")
            .parquet(self.store)
        )
        stored = self._stored(batch_id)
        ranges = batch_df.where(F.col("kind") == "range")
        self._rebuild_ranges(stored, ranges.select("app", T.utc_day("slice_start").alias("sday")).distinct())
        # A failed answer withdraws its whole run for the proxy, on every day.
        runs = batch_df.where(F.col("kind") == "instant").select("run_id", "app").distinct()
        touched = (
            stored.where(F.col("kind") == "instant").join(runs, ["run_id", "app"], "left_semi")
            .select("app", "sday").distinct()
        )
        self._rebuild_snapshots(stored, touched)

    def _replace(self, recs: DataFrame, parts: DataFrame, root: str, name: str) -> None:
        """Write the rebuilt partitions; those left without rows become empty."""
        staged = lake.stage(recs.select(*LAKE_COLUMNS), name)
        if staged.limit(1).count() > 0:
            lake.write_encoded(staged, root)
        keys = parts.select(*T.day_keys("pday"), "app")
        emptied = keys.join(staged.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS, "left_anti")
        # Most of them never had rows.  Tasks find those that do, so that few keys are left.
        days = [tuple(r) for r in emptied.select("year", "month", "day").distinct().collect()]
        held = lake.read_days(self.spark, root, days).select(*PARTITION_COLUMNS).distinct()
        withdrawn = emptied.join(held, PARTITION_COLUMNS, "left_semi").collect()
        lake.empty_partitions(self.spark, root, [tuple(r) for r in withdrawn])

    def _rebuild_ranges(self, stored: DataFrame, touched: DataFrame) -> None:
        # Partitions (app, point day) the batch can change: its slice days and the next days.
        parts = touched.select("app", F.explode(F.array("sday", F.date_add("sday", 1))).alias("pday")).distinct()
        # Answers that can hold points of those partitions: slices starting that day or the day before.
        need = parts.select("app", F.explode(F.array("pday", F.date_sub("pday", 1))).alias("sday")).distinct()
        answers = stored.where(F.col("kind") == "range").join(need, ["app", "sday"], "left_semi")
        recs = R.range_records(R.classify_responses(answers.drop("sday", "batch")))
        recs = recs.withColumn("pday", T.folder_day("year", "month", "day")).join(
            parts, ["app", "pday"], "left_semi"
        )
        self._replace(recs, parts, self.range_lake, "stream-range")

    def _rebuild_snapshots(self, stored: DataFrame, touched: DataFrame) -> None:
        answers = stored.where(F.col("kind") == "instant").join(touched, ["app", "sday"], "left_semi")
        recs = R.snapshot_records(answers.drop("sday", "batch"))
        self._replace(recs, touched.withColumnRenamed("sday", "pday"), self.snapshot_lake, "stream-snapshot")

    def run(self, source: DataFrame) -> None:
        q = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def result(self) -> DataFrame:
        return lake.read_lake(self.spark, self.range_lake).unionByName(
            lake.read_lake(self.spark, self.snapshot_lake)
        )


def response_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Saved answers arriving as Parquet files in ``folder``, oldest file first."""
    return spark.readStream.schema(RESPONSE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
