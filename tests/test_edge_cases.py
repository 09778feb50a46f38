"""Rare inputs with the rows stated by hand."""

from urllib.parse import unquote

import pytest

from helpers import LABELS_TYPE, labels, rows_of, ts
from lakemetrics.operators import responses, series
from lakemetrics.schema import LAKE, RECORD_COLUMNS
from lakemetrics.session import work_dir
from lakemetrics.sources import lake

NAMES = ["a:b", "x/y", "p%q", "", "0815"]


def record(app, hour, value, day="03"):
    at = ts(f"2026-03-{day}T{hour:02}:00:00Z")
    return (at, "request_count", value, app, labels(app=app), f"2026-03-{day}", "2026", "03", day, app)


@pytest.fixture
def stored(spark):
    root = work_dir(spark, "names")
    rows = [record(a, h, 1.0) for a in NAMES for h in (1, 2)]
    lake.write_encoded(spark.createDataFrame(rows, LAKE), root)
    return root


def test_any_app_name_survives_writing_scanning_and_upserts(spark, stored):
    for app in NAMES:
        assert lake.scan_lake(spark, stored, "2026-03-03", "2026-03-03", [app]).count() == 2
    again = spark.createDataFrame([record(a, 2, 5.0) for a in NAMES], LAKE)
    for _ in range(2):
        lake.upsert_range(again, stored)
        got = rows_of(lake.read_lake(spark, stored), ["app", "timestamp", "value"])
        assert got == sorted(((a, ts(f"2026-03-03T0{h}:00:00Z"), v) for a in NAMES for h, v in ((1, 1.0), (2, 5.0))), key=repr)
    lake.empty_partitions(spark, stored, [("2026", "03", "03", a) for a in NAMES[:4]])
    assert rows_of(lake.read_lake(spark, stored), ["app"]) == [("0815",), ("0815",)]


def test_scan_lists_only_folders_of_the_chosen_apps(spark, stored):
    # Another writer may leave signs in a folder name that Spark would escape.
    spark.createDataFrame([record("a[b]{c", 1, 1.0)], LAKE).select(*RECORD_COLUMNS).write.parquet(f"{stored}/year=2026/month=03/day=03/app=a[b]{{c")
    found = lake.scan_lake(spark, stored, "2026-03-03", "2026-03-03", ["x/y", "a[b]{c"])
    assert rows_of(found, ["app"]) == [("a[b]{c",), ("x/y",), ("x/y",)]
    listed = {unquote(unquote(f)).rsplit("/app=", 1)[1].rsplit("/", 1)[0] for f in found.inputFiles()}
    assert listed == {"x/y", "a[b]{c"}


ANSWERS = (
    "request_id long, run_id long, app string, metric_name string, query string, kind string, slice_start timestamp, "
    "slice_end timestamp, step_ms long, range_id long, fetched_at timestamp, http_status int, body string, error string, elapsed_ms long"
)


def answer(i, run, query, status, body):
    start, end = ts("2026-03-01T00:00:00Z"), ts("2026-03-01T06:00:00Z")
    return (i, run, "p", "errors", query, "range", start, end, 3600000, 1, ts(f"2026-03-02T00:00:0{i}Z"), status, body, None, 5)


def matrix(code, value):
    """A made-up answer with one series of one point."""
    return '{"status":"success","data":{"resultType":"matrix","result":[{"metric":{"code":"%s"},"values":[[1772323200,"%s"]]}]}}' % (code, value)


def test_error_text_of_a_body_with_another_status(spark):
    df = spark.createDataFrame([answer(1, 1, "q", 500, '{"status":"fail","error":"boom"}')], ANSWERS)
    assert rows_of(responses.classify_responses(df), ["status", "error_text"]) == [("error", "boom")]


def test_definitions_that_share_a_name_both_count(spark):
    rows = [answer(1, 1, "a", 200, matrix("4", 1)), answer(2, 2, "a", 200, matrix("4", 2)), answer(3, 2, "b", 200, matrix("5", 3))]
    got = responses.range_records(responses.classify_responses(spark.createDataFrame(rows, ANSWERS)))
    assert rows_of(got, ["value"]) == [(2.0,), (3.0,)]


def test_unknown_aggregate_is_refused(spark):
    df = spark.createDataFrame([], f"labels {LABELS_TYPE}, timestamp timestamp, value double")
    with pytest.raises(ValueError):
        series.aggregate_by(df, ["app"], "max")


def test_csv_keeps_outer_spaces(spark):
    path = work_dir(spark, "csv")
    df = spark.createDataFrame([(ts("2026-03-01T00:00:00Z"), " lead ")], "timestamp timestamp, name string")
    assert lake.export_csv(df, path) and rows_of(lake.read_csv(spark, path, df.schema)) == rows_of(df)


def test_csv_is_one_ordered_file_with_one_header(spark, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    rows = spark.range(999, -1, -1, 4).selectExpr("id", "'a,b' AS `odd, name`")
    try:
        assert lake.export_csv(rows, str(tmp_path / "out.csv"), order=("id",))
    finally:
        spark.conf.unset(setting)
    lines = (tmp_path / "out.csv").read_text().splitlines()
    assert lines == ['id,"odd, name"', *(f'{i},"a,b"' for i in range(1000))]
    assert not lake.export_csv(rows.where("false"), str(tmp_path / "none.csv"), order=("id",))
    assert not (tmp_path / "none.csv").exists()
