"""Exact duplicates by sorting documents on their content.

Rows are range-partitioned on the head of the text and a hash of all of it, then
sorted, which puts equal texts next to each other; neighbours are compared in
full.  Splitters hold a short head and a hash, so sampling them stays cheap when
texts are long.  Texts that hold more than one in ``hot_share`` of all rows are
counted with partial aggregates instead, and their rows are spread by
identifier, so no task receives all copies of one text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import filled


def _ranked(docs: DataFrame, id_col: str, text_col: str, keep: str, normalise, hot_share: int) -> DataFrame:
    """Columns row (the whole input row), id, sha256, keep_id, group_size, kept."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.max if keep == "largest" else F.min
    order = F.desc_nulls_last if keep == "largest" else F.asc_nulls_last
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), normalise(filled(F.col(text_col))).alias("text")
    ).withColumn("hash", F.xxhash64("text"))

    # At most hot_share texts can each hold more than one in hot_share of the rows.
    least = docs.count() // hot_share + 1
    hot = [r["hash"] for r in rows.groupBy("hash").count().where(F.col("count") > F.lit(max(least, 2))).collect()]
    is_hot = F.col("hash").isin(hot) if hot else F.lit(False)

    near = Window.partitionBy("head", "hash", "lane", "text")
    ranked = (
        rows.withColumn("head", F.substring("text", 1, 32))
        .withColumn("lane", F.when(is_hot, F.xxhash64("id")).otherwise(F.lit(0)))
        .repartitionByRange("head", "hash", "lane")
        .withColumn("place", F.row_number().over(near.orderBy(order("id"))))
        .withColumn("keep_id", best("id").over(near))
        .withColumn("group_size", F.count("*").over(near))
        .select("row", "id", F.sha2("text", 256).alias("sha256"), "place", "keep_id", "group_size")
    )
    if hot:
        counted = (
            rows.where(is_hot)
            .groupBy(F.sha2("text", 256).alias("sha256"))
            .agg(best("id").alias("hot_id"), F.count("*").alias("hot_size"))
        )
        ranked = ranked.join(F.broadcast(counted), "sha256", "left").select(
            "row", "id", "sha256", "place",
            F.when(F.col("hot_size").isNull(), F.col("keep_id")).otherwise(F.col("hot_id")).alias("keep_id"),
            F.coalesce("hot_size", "group_size").alias("group_size"),
        )
    return ranked.withColumn("kept", (F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id")))


def _same(text: Column) -> Column:
    return text


def find_copies(
    docs: DataFrame, id_col="doc_id", text_col="text", keep="smallest", normalise=_same, hot_share=1000
) -> DataFrame:
    """One row per input row: the identifier, keep_id (the identifier that stays of
    its group of equal texts), group_size, kept and sha256 of the normalised text.

    Null text counts as empty.  Of repeated rows with the identifier that stays,
    exactly one is kept.  A null identifier stays only where a group has no other.
    An empty table gives an empty result."""
    return _ranked(docs, id_col, text_col, keep, normalise, hot_share).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", "sha256"
    )


def drop_copies(
    docs: DataFrame, id_col="doc_id", text_col="text", keep="smallest", normalise=_same, hot_share=1000
) -> DataFrame:
    """The input rows, all columns, with one row left of each group of equal texts."""
    return _ranked(docs, id_col, text_col, keep, normalise, hot_share).where("kept").select("row.*")
