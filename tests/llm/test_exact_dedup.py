import hashlib
from collections import defaultdict

import pytest

from lakemetrics.llm.exact_dedup import drop_copies, find_copies
from llm.brute import DOCS, ODD


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("hot_share", [1000, 4])
def test_groups_match_plain_grouping(spark, keep, best, hot_share):
    rows = ODD + [(100 + i, "copied text", "en", "a", 11) for i in range(40)]
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    got = find_copies(spark.createDataFrame(rows, DOCS), keep=keep, hot_share=hot_share).collect()
    assert len(got) == len(rows)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    kept = defaultdict(int)
    for r in got:
        ids = by_hash[r.sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == best((i for i in ids if i is not None), default=None)
        kept[r.sha256] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert dict(kept) == dict.fromkeys(by_hash, 1)


def test_drop_copies_keeps_all_columns_even_clashing_ones(spark):
    df = spark.createDataFrame([(1, "x", 5, "p"), (2, "x", 6, "q"), (3, "y", 7, "r")], "doc_id long, text string, kept int, hash string")
    assert sorted(drop_copies(df).collect()) == [(1, "x", 5, "p"), (3, "y", 7, "r")]


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_unknown_keep_is_refused(spark):
    with pytest.raises(ValueError):
        find_copies(spark.createDataFrame(ODD, DOCS), keep="newest")
