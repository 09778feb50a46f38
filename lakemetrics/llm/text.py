"""Text expressions and staging shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemetrics.session import work_dir

#: Everything between words: space, tab, line feed, vertical tab, form feed, carriage return.
GAP = r"[\x20\x09-\x0D]+"


def filled(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order; empty for null or blank text."""
    return F.array_remove(F.split(filled(text), GAP), "")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    An expression named several times inside lambda functions would otherwise be
    computed again for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back, so
    that later steps reuse the rows and survive lost executors."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running(values: Column, both, kind="long") -> Column:
    """Each element combined by ``both`` with all before it, such as running sums or maxima.

    Combined in blocks, because adding to a long array copies it each time."""
    block = 256
    onto = lambda before, x: F.coalesce(both(before, x), x)

    def add_up(xs: Column) -> Column:
        none = F.array().cast(f"array<{kind}>")
        return F.aggregate(xs, none, lambda sums, x: F.array_append(sums, onto(F.get(sums, F.size(sums) - 1), x)))

    def all_blocks(xs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(xs), F.lit(1)), F.lit(block))
        return F.transform(starts, lambda i: add_up(F.slice(xs, i, F.lit(block))))

    def joined(sums: Column) -> Column:
        before = add_up(F.filter(F.transform(sums, lambda s: F.get(s, F.size(s) - 1)), lambda x: x.isNotNull()))
        return let(before, lambda b: F.flatten(
            F.transform(sums, lambda s, k: F.transform(s, lambda x: onto(F.get(b, k - 1), x)))
        ))

    return let(let(values, all_blocks), joined)


def running_sum(values: Column) -> Column:
    """Sums of an array of numbers up to and including each element."""
    return running(values, lambda a, b: a + b)


def matches(text: Column, pattern: str) -> Column:
    """Non-overlapping matches of a pattern, leftmost first, as an array of (start, end,
    found); code points, end exclusive."""
    pieces = F.transform(F.split(text, pattern), lambda x: F.length(x).cast("long"))

    def place(found: Column) -> Column:
        steps = F.zip_with(pieces, found, lambda p, m: p + F.coalesce(F.length(m), F.lit(0)))
        return let(running_sum(steps), lambda ends: F.transform(
            found, lambda m, i: F.struct((F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("found"))
        ))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
