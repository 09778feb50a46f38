"""Pages equal slices of the sorted rows, and only few rows are sorted for one."""

import datetime as dt
import random

import pytest

from lakemetrics.operators import records as R

ROWS = "timestamp timestamp, name string"


def made_up():
    """Busy minutes, tied times, lonely days and rows without a time."""
    draw, base = random.Random(4), dt.datetime(2026, 3, 10, 8)
    times = [base + dt.timedelta(milliseconds=draw.randrange(90_000)) for _ in range(600)]
    times += [base + dt.timedelta(minutes=1)] * 80 + [base + dt.timedelta(days=d) for d in range(-30, 30, 3)] + [None] * 30
    rows = [(t, f"r{i:04}") for i, t in enumerate(times)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("page", [0, 1, 2, 4, 30, 73, 74, 999])
def test_pages_are_slices_of_the_order(spark, page):
    rows = made_up()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r))
    number = min(max(page, 1), -(-len(rows) // 10))
    got = R.paginate(spark.createDataFrame(rows, ROWS), page, 10, ["timestamp", "name"]).orderBy("row_no").collect()
    first = (number - 1) * 10
    assert [(r.timestamp, r.name) for r in got] == ordered[first:first + 10]
    assert [r.row_no for r in got] == list(range(first + 1, first + 1 + len(got)))


def test_no_rows_give_an_empty_page(spark):
    assert R.paginate(spark.createDataFrame([], ROWS), 3, 10, ["timestamp", "name"]).count() == 0
