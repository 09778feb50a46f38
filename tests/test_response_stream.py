"""Rebuilding the partitions that new answers touch."""

import datetime as dt

from helpers import labels
from lakemetrics.schema import LAKE, LAKE_COLUMNS
from lakemetrics.sources import lake
from lakemetrics.streaming.response_stream import ResponseStream


def test_only_partitions_that_hold_rows_are_emptied(spark, tmp_path, monkeypatch):
    day = dt.date(2026, 3, 1)
    row = {"timestamp": dt.datetime(2026, 3, 1), "metric_name": "m", "value": 1.0, "api_proxy": "a",
           "labels": labels(app="a"), "date": "2026-03-01", "year": "2026", "month": "03", "day": "01", "app": "a"}
    root, stream, emptied = str(tmp_path / "lake"), ResponseStream(spark, str(tmp_path)), []
    lake.write_encoded(spark.createDataFrame([row], LAKE).select(*LAKE_COLUMNS), root)
    empty = lake.empty_partitions
    monkeypatch.setattr(lake, "empty_partitions", lambda spark, root, keys: emptied.extend(keys) or empty(spark, root, keys))
    parts = spark.createDataFrame([("a", day), ("b", day), ("a", day + dt.timedelta(days=1))], "app string, pday date")
    stream._replace(spark.createDataFrame([], LAKE), parts, root, "rebuilt")
    assert emptied == [("2026", "03", "01", "a")]
    assert lake.read_lake(spark, root).count() == 0
