from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lakemetrics.llm.source_mix import mix, mix_counts, source_targets
from llm.brute import DOCS, ODD


def plain_targets(sizes, weights=(5, 2, 1), share=1.0, repeats=3):
    """Share the budget by weight; cap and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, target = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in target]
        left = budget - sum(target.values())
        over = [s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > repeats * sizes[s]]
        if not over:
            return target | {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        target |= {s: repeats * sizes[s] for s in over}


def test_targets_match_repeated_sharing(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 500, None: 70}, {"x": 5}, {"a": 1, "b": 1, "c": 1000, "d": 0, "é": 3}):
        got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        want = plain_targets(sizes)
        assert {r.source: round(r.target, 6) for r in got} == {s: round(t, 6) for s, t in want.items()}


def source_of(i):
    return "hot" if i % 3 else f"s{i % 4}"


def corpus(spark):
    rows = [(i, f"text {i}", "en", source_of(i), 10 + i % 5) for i in range(3000)]
    return spark.createDataFrame(rows, DOCS)


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    runs = [mix_counts(corpus(spark), F.col("n_chars")).collect() for _ in range(2)]
    assert sorted(runs[0]) == sorted(runs[1]) and len(runs[0]) == 3000
    taken = defaultdict(int)
    for r in runs[0]:
        assert 0 <= r.copies <= 3
        taken[source_of(r.doc_id), r.target] += r.copies * r.size
    assert all(abs(n - target) <= 14 for (_, target), n in taken.items())


def test_mixed_rows_follow_the_counts(spark):
    counts = {r.doc_id: r.copies for r in mix_counts(corpus(spark), F.col("n_chars")).collect() if r.copies}
    rows = mix(corpus(spark), F.col("n_chars"))
    assert rows.columns == corpus(spark).columns
    assert Counter(r.doc_id for r in rows.collect()) == counts


def test_odd_rows_and_no_rows(spark):
    odd = spark.createDataFrame(ODD, DOCS)
    size = F.coalesce(F.col("n_chars"), F.lit(0))
    assert mix_counts(odd, size).count() == len(ODD)
    assert mix(odd, size).count() > 0
    assert mix_counts(odd.where("false"), size).count() == 0
