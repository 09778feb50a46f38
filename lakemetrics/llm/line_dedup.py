"""Boilerplate lines, by how many of a site's pages carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import filled


def boilerplate_lines(pages: DataFrame, site_col: str, text_col: str, ratio=0.01, min_pages=5) -> DataFrame:
    """One row per site: site and lines, the trimmed lines on more than ``ratio`` of its
    pages and on at least ``min_pages``.

    A page counts once for a line however often it repeats it.  Counts are combined
    before they are shuffled, so a busy site or a line found everywhere costs one row
    per task.  A site has at most (lines per page) / ``ratio`` such lines."""
    lines = F.array_distinct(F.transform(F.split(filled(F.col(text_col)), "\n"), lambda x: F.trim(x)))
    site = F.col(site_col).alias("site")
    totals = pages.groupBy(site).agg(F.count("*").alias("pages"))
    return (
        pages.select(site, F.explode(lines).alias("line"))
        .where("line <> ''")
        .groupBy("site", "line")
        .agg(F.count("*").alias("with_line"))
        .where(F.col("with_line") >= min_pages)
        .join(totals.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("with_line") > ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(pages: DataFrame, site_col: str, text_col: str, ratio=0.01, min_pages=5) -> DataFrame:
    """The input rows with boilerplate lines taken out of the text, plus n_dropped.

    Other lines, blank ones included, stay as they are and in order.  Null text stays
    null; pages without a site form a site of their own.  An input column named
    n_dropped is replaced."""
    found = boilerplate_lines(pages, site_col, text_col, ratio, min_pages).select(
        F.col("site").alias("of"), "lines"
    )
    all_lines = F.split(F.col(f"row.{text_col}"), "\n")
    kept = F.filter(all_lines, lambda x: ~F.array_contains(F.col("lines"), F.trim(x)))
    clean = F.when(F.col("lines").isNull(), F.col(f"row.{text_col}")).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(F.col("lines").isNull() | F.col(f"row.{text_col}").isNull(), F.lit(0)).otherwise(
        F.size(all_lines) - F.size(kept)
    )
    others = [F.col(f"row.`{c}`") for c in pages.columns if c not in (text_col, "n_dropped")]
    return (
        pages.select(F.struct("*").alias("row"))
        .join(found, F.col(f"row.{site_col}").eqNullSafe(F.col("of")), "left")
        .select(*others, clean.alias(text_col), dropped.cast("long").alias("n_dropped"))
    )
