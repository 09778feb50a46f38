"""Moving old lakes into a new one, forecasting from stored hours, and repair requests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import LABELS_TYPE, labels, rows_of, ts
from lakemetrics.operators import records as R
from lakemetrics.plans import record_jobs as RJ
from lakemetrics.session import work_dir

STORED = f"timestamp timestamp, metric_name string, value double, labels {LABELS_TYPE}, year string, month string, day string, app string, file_path string"


def stored(spark, rows):
    """Rows (time, value, labels, folder day, app, root, file)."""
    return spark.createDataFrame(
        [(ts(t), "request_count", v, lab, *day.split("-"), app, f"{root}/year={day[:4]}/x/{file}") for t, v, lab, day, app, root, file in rows],
        STORED,
    )


def test_migration_merges_copies_and_reports_each_old_lake(spark):
    one, turned = labels(app="a", env="p"), labels(env="p", app="a")
    rows = stored(spark, [
        ("2026-03-01T23:30:00Z", 1.0, one, "2026-03-02", "0815", "/old/a", "metrics_1.parquet"),
        ("2026-03-01T23:30:00Z", 2.0, turned, "2026-03-01", "0815", "/old/b", "metrics_2.parquet"),
        ("2026-03-01T23:30:00Z", math.nan, one, "2026-03-01", "0815", "/old/b", "metrics.parquet"),
        ("2026-03-01T23:30:00Z", 5.0, one, "2026-03-01", "0815", "/old/b", "metrics.parquet"),
    ])
    points = R.stored_points(rows)
    got = R.migrated_records(points)
    assert rows_of(got, ["kind", "value", "date", "app", "api_proxy", "old_root"]) == [
        ("range", 2.0, "2026-03-01", "0815", "a", "/old/b"),
        ("snapshot", "NaN", "2026-03-01", "0815", "a", "/old/b"),
    ]
    assert rows_of(R.migration_report(points, got)) == [("/old/a", 1, 1, 1), ("/old/b", 3, 1, 0)]


def test_migrating_again_changes_nothing(spark, small):
    out = work_dir(spark, "new-lake")
    first = rows_of(RJ.lake_migration(spark, small, out))
    assert rows_of(RJ.lake_migration(spark, small, out)) == first
    report = spark.read.parquet(f"{out}/report").agg(F.sum("n_rows"), F.sum("n_merged")).first()
    assert report[0] - report[1] == len(first)


def hourly(spark, value, days, app="a"):
    start = dt.datetime(2026, 3, 1)
    rows = [(app, labels(app=app), start + dt.timedelta(hours=h), float(value(h))) for h in range(24 * days + 1)]
    return spark.createDataFrame(rows, f"app string, labels {LABELS_TYPE}, timestamp timestamp, value double")


def test_forecast_follows_hour_and_level_and_ignores_the_future(spark):
    daily = lambda h: 100 + 50 * math.sin(h % 24 / 24 * 2 * math.pi)
    doubled = lambda h: daily(h) * (1.5 if h > 24 * 16 else 1) * (1000 if h > 24 * 20 else 1)
    got = R.traffic_forecast(hourly(spark, doubled, 22), "2026-03-21T00:00:00Z").orderBy("timestamp").collect()
    assert [r["timestamp"] for r in got] == [dt.datetime(2026, 3, 21) + dt.timedelta(hours=h) for h in range(1, 25)]
    assert all(abs(r["value"] - 1.5 * daily(h)) < 0.01 * r["value"] for h, r in enumerate(got, 1))


def test_forecast_of_short_empty_and_zero_histories(spark):
    one = hourly(spark, lambda h: 7, 0)
    assert {r["value"] for r in R.traffic_forecast(one, "2026-03-05T00:00:00Z").collect()} == {7.0}
    silent = R.traffic_forecast(hourly(spark, lambda h: 0, 2), "2026-03-03T00:00:00Z").collect()
    assert len(silent) == 24 and {r["value"] for r in silent} == {0.0}
    assert R.traffic_forecast(one, "2026-02-01T00:00:00Z").count() == 0


def test_stored_forecast_is_close_to_the_hours_that_followed(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    records = spark.read.parquet(f"{folder}/metric_records.parquet").where("metric_name = 'request_count'")
    true = R.merge_slices(records.where(F.col("file_path").rlike("/metrics_[^/]*$"))).select("app", "labels", "timestamp", F.col("value").alias("true"))
    both = RJ.traffic_forecast(spark, folder).join(true, ["app", "labels", "timestamp"])
    error = both.agg(F.sum(F.abs(F.col("value") - F.col("true"))) / F.sum("true")).first()[0]
    assert error < 0.05
