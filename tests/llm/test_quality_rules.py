from pyspark.sql import functions as F

from lakemetrics.llm.quality_rules import CUTOFFS, binomial_tail, judged, measures, safe_cutoffs
from llm.brute import DOCS, ODD, measures as plain


def test_measures_match_plain_counts(spark, small):
    for docs in (spark.createDataFrame(ODD, DOCS), spark.read.parquet(f"{small}/documents.parquet")):
        rows = docs.select("text", measures(F.col("text")).alias("m")).collect()
        assert rows and all(r.m.asDict() == plain(r.text) for r in rows)


def test_binomial_tail_matches_direct_sum():
    assert abs(binomial_tail(1, 3, 0.25) - (0.75**3 + 3 * 0.25 * 0.75**2)) < 1e-12
    assert binomial_tail(5, 5, 0.1) == 1.0


def measured(spark, n_good, n_bad):
    """Made-up measures: good documents have no symbols, bad ones many."""
    rows = [(i, "en", (100, 500, 0 if i < n_good else 400, 0, 0, 5)) for i in range(n_good + n_bad)]
    m = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,n_lines:long>"
    return spark.createDataFrame([*rows, (-1, None, (5, 20, 0, 0, 0, 1))], f"doc_id long, stratum string, m {m}")


def test_safe_cutoff_rejects_bad_and_spares_good(spark):
    df = measured(spark, 3000, 50)
    cutoffs = safe_cutoffs(df, df.where("doc_id between 0 and 2999").select("doc_id"))
    assert cutoffs.first().symbol_share == CUTOFFS["symbol_share"][-1]
    kept = {r.doc_id: r.kept for r in judged(df, cutoffs).collect()}
    assert all(kept[i] == (i < 3000) for i in range(3050)) and not kept[-1]


def test_too_few_labels_reject_nothing(spark):
    df = measured(spark, 30, 5)
    cutoffs = safe_cutoffs(df, df.where("doc_id < 30").select("doc_id"))
    assert cutoffs.first().symbol_share is None
    assert judged(df, cutoffs).where("kept").count() == 35


def test_rare_strata_are_tested_together(spark):
    many, few = measured(spark, 3000, 0), measured(spark, 160, 5)
    rare = [few.withColumn("stratum", F.lit(s)).withColumn("doc_id", F.col("doc_id") + 10000 * i) for i, s in enumerate(("fr", "de", "es"), 1)]
    good = F.col("m.n_symbols") == 0
    for df in (rare[0].union(rare[1]).union(rare[2]), many.union(rare[0])):
        df = df.where("m.n_words > 5")
        cutoffs = safe_cutoffs(df, df.where(good).select("doc_id"))
        assert all(r.symbol_share == CUTOFFS["symbol_share"][-1] for r in cutoffs.collect())
        assert judged(df, cutoffs).where(F.col("kept") != good).count() == 0


def test_no_labels_and_empty_table(spark):
    df = measured(spark, 3, 0)
    cutoffs = safe_cutoffs(df, df.where("false").select("doc_id"))
    assert cutoffs.count() == 0 and judged(df, cutoffs).where("kept").count() == 3
    assert judged(df.where("false"), cutoffs).count() == 0
