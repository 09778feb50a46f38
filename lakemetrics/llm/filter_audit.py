"""What each of several filters removes, in every order in which they could run.

The filters already applied form a subset; subsets and the steps between them form a
lattice.  An order is a path through it, from no filter to all of them.  What a step
removes depends only on its two ends, so it is counted once and read by every order
that takes the step.  Counting the paths that reach a step and those that leave it says
how many orders take it, which weighs its removals for the filter's Shapley value.

Documents enter only as counts by the set of filters that they fail."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import filled, words

MEASURES = ("rows", "good", "toxic")


def lattice_steps(n: int) -> list[tuple[int, int, int]]:
    """Each step of the lattice over ``n`` filters: the subset before it (as bits), the
    filter that it adds, and how many orders take it."""
    everything = (1 << n) - 1
    reach, leave = {0: 1}, {everything: 1}
    for state in range(1, everything + 1):
        reach[state] = sum(reach[state ^ (1 << f)] for f in range(n) if state >> f & 1)
    for state in range(everything - 1, -1, -1):
        leave[state] = sum(leave[state | (1 << f)] for f in range(n) if not state >> f & 1)
    return [
        (state, f, reach[state] * leave[state | (1 << f)])
        for state in range(everything + 1) for f in range(n) if not state >> f & 1
    ]


def order_steps(names: str) -> list[tuple[str, int, int, int]]:
    """Every order of the filters, step by step: order, step from 1, subset before, filter."""
    rows = []
    for order in permutations(range(len(names))):
        state = 0
        for step, f in enumerate(order, 1):
            rows.append(("".join(names[i] for i in order), step, state, f))
            state |= 1 << f
    return rows


def audit(failures: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``failures`` has part, failed (bits: 1 for the first of ``names``, 2 for the second
    and so on), and the numbers rows, good and toxic.  ``names`` has one letter per
    filter; all orders are listed, so it should have few."""
    spark = failures.sparkSession
    counts = failures.groupBy("part", "failed").agg(*[F.sum(m).alias(m) for m in MEASURES])
    steps = F.explode(F.array(*[
        F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"), F.lit(w).alias("orders")) for s, f, w in lattice_steps(len(names))
    ]))
    at = counts.select("*", steps.alias("step")).select("*", "step.*")
    bit = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    fails = F.col("failed").bitwiseAND(bit) != 0
    present = F.col("failed").bitwiseAND(F.col("state")) == 0
    total = lambda which, what: F.sum(F.when(which, F.col(what)).otherwise(0)).alias
    edges = at.groupBy("part", "state", "filter", "orders").agg(
        total(present & ~fails, "rows")("kept"),
        total(present & fails, "rows")("removed"),
        total(~present & fails, "rows")("redundant"),
        total(F.col("failed") == bit, "rows")("unique_fails"),
        total(present & fails, "good")("good_lost"),
        total(present & fails, "toxic")("toxic_lost"),
    ).withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")))
    orders = spark.createDataFrame(order_steps(names), "filter_order string, step int, state int, filter int")
    return edges.join(F.broadcast(orders), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails: under 200 words (1), under half of
    its words distinct (2), over 2 % capitals (4), any of ``# $ % & * |`` (8)."""
    w = F.col("w")
    tests = [
        F.size(w) < 200,
        100 * F.size(F.array_distinct(w)) < 50 * F.size(w),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(t, 1 << i).otherwise(0) for i, t in enumerate(tests[1:], 1)), F.when(tests[0], 1).otherwise(0))


def document_failures(docs: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text", part_col="source") -> DataFrame:
    """The input of :func:`audit` for the filters A to E: rows with equal part and failed
    may occur several times.

    Filter E (16) rejects a text that another row with a smaller identifier has, in any
    part.  Null text is empty, a null part is the empty string.  A row without an
    identifier has no labels and never counts as smaller or larger than another.  An
    identifier is good or toxic if any of its labels says so.

    Equal texts fail the same of A to D, so copies are counted by text, part and
    identifier, and only those counts are brought together."""
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        filled(F.col(text_col)).alias("text"), words(F.col(text_col)).alias("w"),
    ).select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), text_failures(F.col("text")).alias("failed"))
    labelled = rows.join(marks, "id", "left").groupBy("digest", "part", "id").agg(
        F.first("failed").alias("failed"), F.count("*").alias("rows"),
        F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"),
    )
    counts = F.struct("id", *MEASURES)
    has_id = F.col("id").isNotNull()
    texts = labelled.groupBy("digest", "part").agg(
        F.first("failed").alias("failed"),
        F.min(F.when(has_id, counts)).alias("first"),
        *[F.coalesce(F.sum(F.when(has_id, F.col(m))), F.lit(0)).alias(m) for m in MEASURES],
        *[F.coalesce(F.sum(F.when(~has_id, F.col(m))), F.lit(0)).alias(f"{m}_unnamed") for m in MEASURES],
    ).withColumn("smallest", F.min("first.id").over(Window.partitionBy("digest")))
    leads = F.col("first.id").eqNullSafe(F.col("smallest"))
    stays = {m: F.coalesce(F.when(leads, F.col(f"first.{m}")), F.lit(0)) for m in MEASURES}
    groups = F.explode(F.array(
        F.struct(F.col("failed").alias("failed"), *[(stays[m] + F.col(f"{m}_unnamed")).alias(m) for m in MEASURES]),
        F.struct((F.col("failed") + 16).alias("failed"), *[(F.col(m) - stays[m]).alias(m) for m in MEASURES]),
    ))
    return texts.select("part", groups.alias("g")).select("part", "g.*")
