import random

import pytest

from lakemetrics.llm.components import components
from lakemetrics.llm.ngram_join import drop_near_copies, near_copies
from llm.brute import DOCS, ODD, words


def plain_classes(rows, size=5, percent=75):
    """Compare all pairs."""
    def shingles(text):
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(text)]
        return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root = [root[i] if x == root[j] else x for x in root]
    least = {}
    for r, c in zip(rows, root):
        least[c] = min(filter(lambda x: x is not None, [least.get(c), r[0]]), default=None)
    return sorted([(r[0], len(s), least[c]) for r, s, c in zip(rows, sets, root)], key=repr)


def made_up_copies(seed, n_texts, copies, n_words=120):
    """Texts of made-up words, and copies of them with some words changed."""
    draw = random.Random(seed)
    rows = []
    for t in range(n_texts):
        base = [f"w{draw.randrange(3000)}" for _ in range(draw.randrange(5, n_words))]
        for _ in range(copies):
            w = list(base)
            for _ in range(draw.randrange(0, 5)):
                w[draw.randrange(len(w))] = f"x{draw.randrange(9999)}"
            rows.append((len(rows) * 7 % 1009, " ".join(w), "en", "a", 0))
    return rows


@pytest.mark.parametrize("rows", [ODD, made_up_copies(1, 12, 25), made_up_copies(2, 1, 300)], ids=["odd", "groups", "crowd"])
def test_classes_match_all_pairs(spark, rows):
    got = near_copies(spark.createDataFrame(rows, DOCS), group_sets=16).collect()
    assert sorted(map(tuple, got), key=repr) == plain_classes(rows)


def test_stored_documents_match_all_pairs(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    want = plain_classes([(r.doc_id, r.text) for r in docs.collect()])
    assert sorted(map(tuple, near_copies(docs).collect()), key=repr) == want


def test_dropping_leaves_the_smallest_of_each_class(spark):
    rows = made_up_copies(3, 5, 8)
    left = drop_near_copies(spark.createDataFrame(rows, DOCS))
    assert left.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert sorted(r.doc_id for r in left.collect()) == sorted({c for _, _, c in plain_classes(rows)})


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components(links).collect()}
    assert len({roots[i] for i in range(201)}) == 1 and roots[500] == roots[501] != roots[0]
