"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are shuffled into a queue.  A document's virtual finish
time is the size queued up to and including it, divided by the source's weight.
All queues are merged by finish time and cut where the budget is spent.  A source
that runs out queues again, up to ``repeats`` times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import staged

#: Parts of each source's queue, so that no task has to sum up a whole source.
LANES = 1024


def source_targets(sizes: DataFrame, weights=(5, 2, 1), share=1.0, repeats=3) -> DataFrame:
    """``sizes`` (source, source_size; one row each) plus weight and target.

    Weights repeat over the sources in code-point order, null last.  The budget is
    ``share`` of all sizes.  No target exceeds ``repeats`` times its source's size;
    what a capped source leaves goes to the others by weight.

    That is the same as cutting all capped queues at one finish time.  Going through
    the sources in the order in which they cap, each gives the time at which the
    budget would be spent if all before it were capped and no other; the latest of
    these times is the cut."""
    everything = Window.partitionBy(F.lit(0))
    by_cap = Window.partitionBy(F.lit(0)).orderBy("caps_at", F.asc_nulls_last("source"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1
    cap = F.lit(float(repeats)) * F.col("source_size")
    spent = F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    budget = F.lit(float(share)) * F.sum("source_size").over(everything)
    return (
        sizes.withColumn("weight", F.get(cycle, F.pmod(place, F.lit(len(weights)))))
        .withColumn("caps_at", cap / F.col("weight"))
        .withColumn("cut", (budget - spent) / open_weight)
        .withColumn("target", F.least(cap, F.col("weight") * F.max("cut").over(everything)))
        .select("source", "source_size", "weight", "target")
    )


def _queued(docs: DataFrame, size, id_col, text_col, source_col, weights, share, repeats, seed) -> DataFrame:
    """Every row with its source's target, where it starts in its queue, and how many
    of its copies start early enough to be taken."""
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source_col).alias("source"),
        size.cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("ticket"),
    ).select(
        "*",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue"),
        F.shiftright("ticket", 64 - LANES.bit_length() + 1).alias("lane"),
    )
    # At most LANES rows per source from here on.
    lanes = staged(rows.groupBy("queue", "source", "lane").agg(F.sum("size").alias("lane_size")), "mix-lanes")
    targets = source_targets(
        lanes.groupBy("source").agg(F.sum("lane_size").alias("source_size")), weights, share, repeats
    ).withColumn("queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    earlier = Window.partitionBy("queue").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        lanes.withColumn("lane_start", F.coalesce(F.sum("lane_size").over(earlier), F.lit(0)))
        .join(targets, "queue")
        .drop("source", "lane_size")
    )
    in_lane = Window.partitionBy("queue", "lane").orderBy("ticket").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("lane_start") + F.sum("size").over(in_lane) - F.col("size")
    middle = F.col("start") + F.col("size") / 2
    taken = [F.when(middle + k * F.col("source_size") <= F.col("target"), 1).otherwise(0) for k in range(repeats)]
    return (
        rows.join(starts, ["queue", "lane"])
        .withColumn("start", start)
        .withColumn("copies", sum(taken[1:], taken[0]))
    )


def mix_counts(
    docs: DataFrame, size, id_col="doc_id", text_col="text", source_col="source",
    weights=(5, 2, 1), share=1.0, repeats=3, seed=0,
) -> DataFrame:
    """One row per document: identifier, size, source_size, target (its source's) and
    copies, how often the mix takes the document.

    Documents are taken whole; the one at the cut is taken if at least half of it
    fits.  ``size`` is a column expression without nulls.  Null sources form a source
    of their own.  Equal rows share a place in the queue's order, so reruns agree."""
    return _queued(docs, size, id_col, text_col, source_col, weights, share, repeats, seed).select(
        F.col(f"row.{id_col}").alias(id_col), "size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame, size, id_col="doc_id", text_col="text", source_col="source",
    weights=(5, 2, 1), share=1.0, repeats=3, seed=0,
) -> DataFrame:
    """The mixed documents, all input columns, in order of virtual finish time; a
    document taken twice is there twice."""
    queued = _queued(docs, size, id_col, text_col, source_col, weights, share, repeats, seed)
    finish = (F.col("start") + F.col("size") + F.col("copy") * F.col("source_size")) / F.col("weight")
    return (
        queued.where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .withColumn("finish", finish)
        .orderBy("finish", "ticket")
        .select("row.*")
    )
