"""Evaluating the configured definitions into the lake gives, for the shipped
metrics, exactly the rows of the dedicated jobs, and a re-run adds nothing."""

import tempfile

from pyspark.sql import functions as F

from helpers import rows_of
from lakemetrics.functions import labels as L
from lakemetrics.plans import series_jobs as SJ


def test_definitions_match_dedicated_jobs_and_rerun_is_stable(spark, small):
    root = tempfile.mkdtemp(prefix="samples-lake-")
    first = rows_of(SJ.samples_to_lake(spark, small, lake_root=root))
    lake = SJ.samples_to_lake(spark, small, lake_root=root)
    assert rows_of(lake) == first

    hourly = lake.where(F.col("metric_name") == "request_count").select(
        "app", "timestamp", "value"
    )
    assert rows_of(hourly) == rows_of(SJ.hourly_request_count(spark, small))

    # Read from the same bucket summaries as the hourly errors.
    daily = lake.where(F.col("metric_name") == "daily_request_count").select(
        "app", L.label_value("labels", "environment").alias("environment"), "timestamp", "value"
    )
    assert rows_of(daily) == rows_of(SJ.daily_request_count(spark, small))

    mean = lake.where(F.col("metric_name") == "response_time").select(
        "app", L.label_value("labels", "environment").alias("environment"), "timestamp", "value"
    )
    assert rows_of(mean) == rows_of(SJ.mean_response_time(spark, small))

    labels_ok = lake.where(
        (F.col("metric_name") == "error_count") & (F.size("labels") == 0)
    ).count()
    assert labels_ok == 0
