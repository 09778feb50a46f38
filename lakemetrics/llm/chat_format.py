"""Chat formatting of reply trees.

Messages form trees: each names the message that it answers.  Every path from a
root to a leaf is a possible conversation.  The best branches of each tree are
written out as one text each, turn after turn::

    <s>role
    text</s>

Inside roles and texts a backslash breaks up these marks, so a text that contains
them can neither end its turn nor open another, and reads back unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import filled, staged

OPEN, CLOSE = "<s>", "</s>"


def escape(text: Column) -> Column:
    text = F.replace(filled(text), F.lit("\\"), F.lit("\\\\"))
    for mark in (OPEN, CLOSE):
        text = F.replace(text, F.lit(mark), F.lit(f"<\\{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\s\S])", "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Rows leaf, node, up: every message on the path from each leaf to its root, with
    its distance from the leaf.

    ``messages`` has node (unique) and parent (null or unknown: a root).  Each round
    joins the paths found so far with jumps twice as long as before, so a thread
    of n messages takes log2(n) rounds."""
    links = messages.select("node", "parent")
    known = links.select(F.col("node").alias("parent"))
    answered = links.select(F.col("parent").alias("node"))
    jumps = staged(links.join(known, "parent", "left_semi").select("node", F.col("parent").alias("above")), "reply-jumps")
    paths = staged(
        links.join(answered, "node", "left_anti").select(F.col("node").alias("leaf"), "node", F.lit(0).alias("up")),
        "reply-paths",
    )
    reach = 1
    while not jumps.isEmpty():
        further = paths.join(jumps, "node").select("leaf", F.col("above").alias("node"), (F.col("up") + reach).alias("up"))
        paths = staged(paths.unionByName(further), "reply-paths")
        second = jumps.select(F.col("node").alias("above"), F.col("above").alias("top"))
        jumps = staged(jumps.join(second, "above").select("node", F.col("top").alias("above")), "reply-jumps")
        reach *= 2
    return paths


def format_trees(messages: DataFrame, best: int | None = 1, trained_roles=("assistant",)) -> DataFrame:
    """One row per chosen path: tree, leaf, score (the sum over its messages),
    formatted, and loss, the spans (start, end; code points, end exclusive) of the
    formatted text that a model learns to write.

    ``messages`` has tree, node, parent, score, role and text.  The ``best`` paths of
    each tree are taken by score, ties by leaf; None takes all.  Null scores count as
    0, null roles and texts as empty.  Messages in a cycle have no leaf and appear in
    no path."""
    paths = reply_paths(messages)
    on_path = Window.partitionBy("leaf").orderBy(F.desc("up"))
    head = F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    body = escape(F.col("text"))
    turns = (
        paths.join(messages.select("tree", "node", "score", "role", "text"), "node")
        .select("tree", "leaf", "up", "score", "role", head.alias("head"), body.alias("body"))
        .withColumn("piece", F.concat("head", "body", F.lit(CLOSE)))
        .withColumn("end", F.sum(F.length("piece")).over(on_path) - len(CLOSE))
    )
    span = F.when(
        F.col("role").isin(*trained_roles),
        F.struct((F.col("end") - F.length("body")).alias("start"), F.col("end").alias("end")),
    )
    formatted = (
        turns.groupBy("leaf")
        .agg(
            F.first("tree").alias("tree"),
            F.sum(F.coalesce("score", F.lit(0.0))).alias("score"),
            F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "piece"))).alias("pieces"),
            F.sort_array(F.collect_list(span)).alias("loss"),
        )
        .select("tree", "leaf", "score", F.array_join("pieces.piece", "").alias("formatted"), "loss")
    )
    if best is None:
        return formatted
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    return formatted.withColumn("rank", rank).where(F.col("rank") <= best).drop("rank")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    pieces = F.split(formatted, CLOSE)
    header = r"^<s>((?:[^\\\n]++|\\[\s\S])*+)\n"

    def turn(piece: Column) -> Column:
        role = F.regexp_extract(piece, header, 1)
        text = F.substr(piece, F.length(role) + len(OPEN) + 2)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(
        F.transform(loss, lambda s: unescape(F.substr(formatted, (s.start + 1).cast("int"), (s.end - s.start).cast("int")))), ""
    )
