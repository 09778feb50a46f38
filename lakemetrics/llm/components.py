"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import staged


def components(links: DataFrame) -> DataFrame:
    """Rows node, root: for each node with a link, one node that stands for everything
    reachable from it.  ``links`` has a and b (long, not null).

    Each round ranks the nodes anew by a hash, merges every node into the first of its
    neighbours, and drops links that have become loops.  A fixed share of the nodes goes
    in each round, also along chains, so n nodes take about log(n) rounds."""
    edges = staged(links.where("a <> b").distinct(), "links")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    roots = nodes.select("node", F.col("node").alias("root"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = F.xxhash64(F.lit(turn), "b")
        both = edges.select("a", "b").union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b"))
        into = staged(both.groupBy("a").agg(F.min_by("b", rank).alias("into")).withColumnRenamed("a", "of"), "merges")
        left, right = (into.withColumnsRenamed({"of": f"of_{x}", "into": f"to_{x}"}) for x in "ab")
        edges = staged(
            edges.join(left, F.col("a") == F.col("of_a"))
            .join(right, F.col("b") == F.col("of_b"))
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
        roots = staged(
            roots.join(into, F.col("root") == F.col("of"), "left").select("node", F.coalesce("into", "root").alias("root")),
            "roots",
        )
    return roots
