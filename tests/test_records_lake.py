"""Lake record jobs and lake storage: brute-force checks over the small tables
and round trips through folders written here."""

import datetime as dt
import json
import math
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import LABELS_TYPE, labels, norm, rows_of
from lakemetrics.functions import labels as L
from lakemetrics.operators import records as R
from lakemetrics.plans import record_jobs as RJ
from lakemetrics.schema import LAKE_COLUMNS
from lakemetrics.sources import lake
from lakemetrics.sources.tables import Tables


@pytest.fixture(scope="module")
def records_pd(spark, small):
    return Tables(spark, small).metric_records.toPandas()


def label_text(lab):
    return "" if len(lab) == 0 else json.dumps(
        {e["key"]: e["value"] for e in sorted(lab, key=lambda e: e["key"].encode())},
        separators=(",", ":"), ensure_ascii=False,
    )


def page_rows(records_pd):
    sel = records_pd[
        (records_pd.metric_name == "request_count")
        & (records_pd.app == "checkout-gateway-v2")
        & records_pd.apply(lambda r: "2026-03-10" <= f"{int(r.year):04d}-{int(r.month):02d}-{int(r.day):02d}" <= "2026-03-16", axis=1)
    ].copy()
    sel["lt"] = sel["labels"].map(label_text)
    return sorted(sel.itertuples(), key=lambda r: (r.timestamp, r.api_proxy, r.metric_name, r.file_path, r.lt))


@pytest.mark.parametrize("page", [1, 3, 999])
def test_paginate_matches_sorted_selection(spark, small, records_pd, page):
    rows = page_rows(records_pd)
    pages = max(1, -(-len(rows) // 25))
    p = min(page, pages)
    want = [(i + 1, r.value) for i, r in enumerate(rows)][(p - 1) * 25: p * 25]
    got = [(r.row_no, r.value) for r in RJ.paginate(spark, small, page=page).orderBy("row_no").collect()]
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [norm(g[1]) for g in got] == [norm(w[1]) for w in want]


def test_every_page_follows_on_from_the_one_before(spark):
    """Made-up rows: three days of uneven size and one row without a time."""
    times = [None, *(dt.datetime(2026, 3, d, h) for d, n in ((1, 2), (2, 9), (5, 3)) for h in range(n))]
    rows = spark.createDataFrame(list(enumerate(times)), "place int, timestamp timestamp").orderBy(F.desc("place"))
    seen = []
    for page in range(1, 5):
        found = R.paginate(rows, page, 4, order=[F.col("timestamp").asc()]).orderBy("row_no").collect()
        seen += [(r.row_no - 1, r.place) for r in found]
    assert seen == [(i, i) for i in range(15)]
    assert R.paginate(rows.where("false"), 3, 4, order=[F.col("timestamp").asc()]).count() == 0


def test_page_count(spark, small, records_pd):
    n = len(page_rows(records_pd))
    got = {r.page_size: (r.total_rows, r.total_pages) for r in RJ.page_count(spark, small).collect()}
    assert got == {s: (n, max(1, -(-n // s))) for s in (10, 25, 50, 100)}


def test_merge_slices_keeps_one_row_per_point(spark, small, records_pd):
    want = {}
    for r in records_pd.itertuples():
        key = (r.app, r.metric_name, tuple(sorted((e["key"], e["value"]) for e in r.labels)), r.timestamp)
        v = r.value
        old = want.get(key)
        if old is None or math.isnan(v) or (not math.isnan(old[0]) and v > old[0]):
            want[key] = (v, (old[1] if old else 0) + 1)
        else:
            want[key] = (old[0], old[1] + 1)
    got = RJ.merge_slices(spark, small).collect()
    assert len(got) == len(want)
    total = sum(r.n_copies for r in got)
    assert total == len(records_pd)


def test_labels_text_round_trips(spark):
    # Label values made up for the test, with characters JSON must escape.
    df = spark.createDataFrame(
        [(labels(b='q"uote', a="back\\slash"),), (labels(z="tab\there", é="ü"),), ([],)],
        f"labels {LABELS_TYPE}",
    )
    got = [r.t for r in df.select(L.labels_text("labels").alias("t")).collect()]
    assert got[0] == '{"a":"back\\\\slash","b":"q\\"uote"}'
    assert json.loads(got[1]) == {"z": "tab\there", "é": "ü"}
    assert got[2] == ""


def test_write_encoded_round_trips_every_row(spark, small):
    recs = Tables(spark, small).metric_records.select(*LAKE_COLUMNS)
    out = tempfile.mkdtemp(prefix="lake-encoded-")
    lake.write_encoded(recs, out, "zstd", 1024 * 1024)
    assert rows_of(lake.read_lake(spark, out)) == rows_of(recs)


def test_upsert_is_idempotent_and_keeps_other_rows(spark, small):
    recs = Tables(spark, small).metric_records.select(*LAKE_COLUMNS)
    base = R.compact_records(recs)
    out = tempfile.mkdtemp(prefix="lake-upsert-")
    lake.write_encoded(base, out)
    before = rows_of(lake.read_lake(spark, out))
    # Re-collect a subset with changed values: those points change, the rest stay.
    changed = base.where("metric_name = 'request_count'").withColumn("value", base.value + 1)
    lake.upsert_range(changed, out)
    once = rows_of(lake.read_lake(spark, out))
    lake.upsert_range(changed, out)
    twice = rows_of(lake.read_lake(spark, out))
    assert once == twice
    assert len(once) == len(before)
    assert once != before


def test_upsert_into_absent_lake_writes_rows_and_repeats_cleanly(spark, odd):
    recs = Tables(spark, odd).metric_records.select(*LAKE_COLUMNS)
    out = tempfile.mkdtemp(prefix="lake-fresh-") + "/lake"
    lake.upsert_range(recs, out)
    first = rows_of(lake.read_lake(spark, out))
    assert first == rows_of(recs)
    lake.upsert_range(recs, out)
    assert rows_of(lake.read_lake(spark, out)) == first


def test_scan_lake_reads_only_listed_existing_folders(spark, small):
    recs = Tables(spark, small).metric_records.select(*LAKE_COLUMNS)
    out = tempfile.mkdtemp(prefix="lake-scan-")
    lake.write_encoded(recs, out)
    got = lake.scan_lake(spark, out, "2026-03-10", "2026-03-12", ["checkout-gateway-v2", "no-such-proxy"])
    want = recs.where(
        "app = 'checkout-gateway-v2' AND make_date(int(year), int(month), int(day)) "
        "BETWEEN DATE'2026-03-10' AND DATE'2026-03-12'"
    )
    assert rows_of(got) == rows_of(want)
    assert lake.scan_lake(spark, out, "2020-01-01", "2020-01-02", ["x"]).count() == 0


def test_scan_date_folders_fails_without_any_folder(spark):
    out = tempfile.mkdtemp(prefix="lake-flat-")
    with pytest.raises(FileNotFoundError):
        lake.scan_date_folders(spark, out, ["2026-02-01"])


def test_lake_hour_gaps_lists_missing_hours(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(t0 + dt.timedelta(hours=h), "request_count", "a", "root/year=2026/month=03/day=01/app=a/metrics_000000_060000.parquet")
            for h in (0, 1, 4, 5)]
    df = spark.createDataFrame(rows, "timestamp timestamp, metric_name string, app string, file_path string")
    got = sorted(r.timestamp.hour for r in R.lake_hour_gaps(df).collect())
    assert got == [2, 3]
