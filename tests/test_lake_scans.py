"""Scans of lakes with many folders.  The lakes are made up for the test."""

import uuid

import pytest
from pyspark.sql import functions as F

from lakemetrics.schema import LAKE_COLUMNS
from lakemetrics.session import work_dir
from lakemetrics.sources import lake


@pytest.fixture(scope="module")
def parent(spark):
    """Three lakes of one day with 40 proxies each."""
    folder = work_dir(spark, "many-folders")
    rows = spark.range(40).select(
        F.lit("2026-03-01T01:00:00Z").cast("timestamp").alias("timestamp"), F.lit("m").alias("metric_name"),
        F.col("id").cast("double").alias("value"), F.concat(F.lit("p "), "id").alias("api_proxy"),
        F.expr("array(named_struct('key', 'app', 'value', 'a'))").alias("labels"), F.lit("2026-03-01").alias("date"),
        F.lit("2026").alias("year"), F.lit("03").alias("month"), F.lit("01").alias("day"), F.concat(F.lit("p"), "id").alias("app"))
    for root in ("a/x", "b/y", "b/z"):
        lake.write_encoded(rows.select(*LAKE_COLUMNS), f"{folder}/{root}")
    return folder


def n_jobs(spark, work):
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        work()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("scan", [lake.scan_with_provenance, lake.file_states])
def test_more_folders_take_no_more_jobs(spark, parent, scan):
    one, two = (n_jobs(spark, lambda: scan(spark, f"{parent}/{part}").count()) for part in "ab")
    assert scan(spark, f"{parent}/b").count() == 80
    assert one == two


def test_wildcards(spark, parent):
    def found(pattern):
        return sorted(r.value for r in lake.scan_glob(spark, f"{parent}/{pattern}").collect())

    assert found("*/[!x]/year=2026/month=0?/day=01/app=p{3,1[0-1]}/part-*.parquet") == [3, 3, 10, 10, 11, 11]
    assert found("a/x/year=2026/month=03/day=0*") == list(range(40))
    with pytest.raises(FileNotFoundError):
        found("a/x/year=2027/*")
    assert n_jobs(spark, lambda: found("a/*/*/*/*/*/*.parquet")) == n_jobs(spark, lambda: found("b/*/*/*/*/*/*.parquet"))
