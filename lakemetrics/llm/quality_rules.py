"""Quality rules with risk-controlled thresholds.

Each rule measures a document; large values are suspicious.  For every stratum
and rule, cutoffs are tried from lenient to strict on documents labelled good.  A
cutoff counts as safe while an exact binomial test shows that it rejects fewer
than ``risk`` of the good documents.  The first that fails ends the search
(fixed-sequence testing), and the error level is divided among all strata and
rules (Bonferroni), so with probability 1 - ``error`` every chosen cutoff keeps its
promise.

Strata with too few labels to prove any cutoff are tested together, and if they are too
few even so, together with all others.  Their promise holds for the good documents of
that pool as a whole, not for each of its strata."""

from __future__ import annotations

import math
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import filled, let, staged, words

WINDOW = 8

#: Rule name -> cutoffs from lenient to strict.
CUTOFFS = {
    "symbol_share": [1.0, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02],
    "dup_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05],
    "repeat_share": [0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05],
    "word_length": [30.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0],
}


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of eight that occur twice or more, by word hashes."""
    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(ws: Column) -> Column:
        ordered = F.sort_array(F.transform(ws, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            twice = F.filter(
                s, lambda x, k: x.h.eqNullSafe(F.get(s, k - 1).h) | x.h.eqNullSafe(F.get(s, k + 1).h)
            )
            return F.sort_array(F.transform(twice, lambda x: x.i))

        # Windows overlap: count each from where the last one ended.
        return F.aggregate(
            let(ordered, positions),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, i: F.struct(
                (i + WINDOW).alias("end"), (a.n + i + WINDOW - F.greatest(a.end, i)).alias("n")
            ),
            lambda a: a.n,
        )

    counted = let(
        windows, lambda ws: F.when(F.size(F.array_distinct(ws)) == F.size(ws), F.lit(0)).otherwise(covered(ws))
    )
    return F.when(F.size(hashes) < WINDOW, F.lit(0)).otherwise(counted)


def measures(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_lines (lines
    with a word) as one struct.

    Null text has no words.  Characters are code points."""
    lines = F.filter(F.split(filled(text), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(filled(text), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    return let(words(text), of)


def rule_values(m: str = "m") -> dict[str, Column]:
    """The rules of CUTOFFS over the struct that :func:`measures` gives."""
    n_words, chars = F.greatest(F.col(f"{m}.n_words"), F.lit(1)), F.greatest(F.col(f"{m}.word_chars"), F.lit(1))
    return {
        "symbol_share": F.col(f"{m}.n_symbols") / chars,
        "dup_line_share": F.col(f"{m}.n_dup_lines") / F.greatest(F.col(f"{m}.n_lines"), F.lit(1)),
        "repeat_share": F.col(f"{m}.n_repeat_words") / n_words,
        "word_length": chars / n_words,
    }


def base_failed(m: str = "m") -> Column:
    """Fewer than 20 words, or more than 30 % of them in repeated windows."""
    return (F.col(f"{m}.n_words") < 20) | (100 * F.col(f"{m}.n_repeat_words") > 30 * F.col(f"{m}.n_words"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X of n trials with probability p."""
    log_terms = (
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k + 1)
    )
    return min(1.0, sum(map(math.exp, log_terms)))


def safe_cutoffs(measured: DataFrame, good: DataFrame, id_col="doc_id", risk=0.02, error=0.05) -> DataFrame:
    """One row per stratum: stratum and, for each rule, its strictest safe cutoff
    (null: none is safe, as with too few labels in all strata, and the rule rejects nothing).

    ``measured`` has the identifier, stratum and struct m; ``good`` the identifiers of
    documents labelled good.  Strata must be few, such as languages: one row for each
    reaches the driver."""
    held_out = measured.join(good.select(id_col).distinct(), id_col, "left_semi").where(~base_failed())
    values = rule_values()
    rejected = [
        F.count_if(values[rule] > cut).alias(f"{rule}_{i}") for rule, cuts in CUTOFFS.items() for i, cut in enumerate(cuts)
    ]
    counts = held_out.groupBy("stratum").agg(F.count("*").alias("n"), *rejected).collect()
    level = error / ((len(counts) + 1) * len(CUTOFFS))

    def chosen(group: list) -> list[float | None]:
        n, safe = sum(r["n"] for r in group), []
        for rule, cuts in CUTOFFS.items():
            tests = (binomial_tail(sum(r[f"{rule}_{i}"] for r in group), n, risk) <= level for i in range(len(cuts)))
            passed = sum(1 for _ in takewhile(bool, tests))
            safe.append(cuts[passed - 1] if passed else None)
        return safe

    enough = lambda group: binomial_tail(0, sum(r["n"] for r in group), risk) <= level
    few = [r for r in counts if not enough([r])]
    pooled = chosen(few if enough(few) else counts)
    rows = [(r["stratum"], *(pooled if r in few else chosen([r]))) for r in counts]
    schema = "stratum string, " + ", ".join(f"{rule} double" for rule in CUTOFFS)
    return measured.sparkSession.createDataFrame(rows, schema)


def judged(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` plus base_failed and kept; strata without cutoffs have base rules only."""
    cuts = F.broadcast(cutoffs.select(F.col("stratum").alias("of"), F.struct(*CUTOFFS).alias("cuts")))
    over = [F.coalesce(v > F.col(f"cuts.{rule}"), F.lit(False)) for rule, v in rule_values().items()]
    rejected = over[0]
    for x in over[1:]:
        rejected = rejected | x
    return (
        measured.join(cuts, F.col("stratum").eqNullSafe(F.col("of")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
        .drop("of", "cuts")
    )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text", stratum_col="lang"
) -> DataFrame:
    """The input rows, all columns, that pass the rules; ``labels`` has the identifier
    and quality (1: good)."""
    measured = docs.select(
        F.col(id_col), F.col(stratum_col).alias("stratum"), measures(F.col(text_col)).alias("m")
    )
    good = labels.where("quality = 1").select(id_col)
    cutoffs = safe_cutoffs(staged(measured.join(good, id_col, "left_semi"), "labelled-measures"), good, id_col)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(stratum_col).alias("stratum"), measures(F.col(text_col)).alias("m")
    )
    return judged(rows, cutoffs).where("kept").select("row.*")
