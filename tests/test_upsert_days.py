"""Adding points to a lake reads the days that they touch and no others."""

import datetime as dt

from helpers import labels, rows_of
from lakemetrics.schema import LAKE
from lakemetrics.sources import lake


def point(day, value):
    at = dt.datetime(2026, 3, day)
    return (at, "m", value, "a", labels(app="a"), f"2026-03-{day:02}", "2026", "03", f"{day:02}", "a")


def test_upsert_lists_only_days_that_it_touches(spark, tmp_path, monkeypatch):
    root, frame = str(tmp_path / "lake"), lambda *points: spark.createDataFrame(
        [dict(zip(("timestamp", "metric_name", "value", "api_proxy", "labels", "date", "year", "month", "day", "app"), p)) for p in points], LAKE)
    lake.upsert_range(frame(point(1, 1.0), point(2, 1.0)), root)
    read, seen = lake._read_folders, []
    monkeypatch.setattr(lake, "_read_folders", lambda spark, root, *folders: seen.extend(folders) or read(spark, root, *folders))
    for _ in range(2):
        lake.upsert_range(frame(point(2, 2.0), point(3, 2.0)), root)
    assert {f.rsplit("/", 1)[1] for f in seen} == {"day=02", "day=03"}
    assert rows_of(lake.read_lake(spark, root), ["day", "value"]) == [("01", 1.0), ("02", 2.0), ("03", 2.0)]


def test_many_folders_are_written_side_by_side(spark, tmp_path):
    root, at = str(tmp_path / "lake"), dt.datetime(2026, 3, 1)
    rows = [(at, "m", 1.0, f"a{i}", labels(app=f"a{i}"), "2026-03-01", "2026", "03", "01", f"a{i}") for i in range(40)]
    columns = ["timestamp", "metric_name", "value", "api_proxy", "labels", "date", "year", "month", "day", "app"]
    lake.upsert_range(spark.createDataFrame([dict(zip(columns, r)) for r in rows], LAKE), root)
    files = list((tmp_path / "lake").rglob("part-*.parquet"))
    assert len(files) == 40 and len({f.name.split("-")[1] for f in files}) > 4
