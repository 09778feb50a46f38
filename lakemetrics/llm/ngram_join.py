"""Documents that share most of their word sequences, found with a token-group matrix.

A document is the set of its five-word shingles.  Two documents link when the
intersection of their sets is at least ``percent`` of the union; classes are what links
connect.  The result is exact, up to collisions of 64-bit hashes:

1. A linked document has at least ``percent`` of its shingles in common with others.
   Hashes are dealt out by range and counted; documents with too many shingles of
   their own are out.  That leaves a small part of a corpus.
2. The other sets are sorted by min-hashes, which puts similar ones next to each other,
   and cut into groups of bounded size.  Each group links its own members.
3. The matrix holds the union of shingles of each group.  A query looks up its rarest
   shingles, as many as guarantee a hit in any group with a partner.  A group
   opens only if its union holds enough of the query's shingles.  First one member of
   each class queries, which joins the classes that make up large crowds of near
   copies; then all sets do that still share enough shingles with other classes.

Work between two classes is done from the smaller one, so a crowd of near copies never
compares all pairs of its members."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .components import components
from .shingles import mix, sequences, word_hashes
from .text import filled, staged

#: Sets in a group, and shingles in a group or in a batch of documents, at most (a single larger set is a group of its own).
GROUP_SETS, GROUP_SHINGLES = 512, 1 << 20
#: Part of all hashes that the first count looks at; documents are out if even these hold too many shingles of their own.
LOOK_AT = 0.4


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    return np.unique(sequences(word_hashes((text or "").encode())[0], size).view(np.int64))


def _needed(n, percent: int):
    """Shingles that a set of n shares with any partner, at least."""
    return -(-n * percent // 100)


# Counting shingles -------------------------------------------------------------------

PACKED = "bucket int, batch long, rows binary, sizes binary, owners binary, counts binary, hashes binary"
COUNTED = "row long, n int, own int"


def _pack(rows: np.ndarray, owners: np.ndarray, sets: list[np.ndarray], buckets: int, share: float, batch: int):
    """One batch of sets as a row for each bucket of hashes, and one that describes it."""
    sizes = np.array([len(s) for s in sets], np.int32)
    hashes = np.concatenate(sets).view(np.uint64)
    of = np.repeat(np.arange(len(sets)), sizes)
    place = (hashes >> np.uint64(32)).astype(np.float64) / 2**32
    seen = place < share
    hashes, of, bucket = hashes[seen], of[seen], (place[seen] / share * buckets).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    out = [(-1 - batch % buckets, batch, rows.tobytes(), sizes.tobytes(), None, None, None)]
    for b in range(buckets):
        part = order[ends[b]:ends[b + 1]]
        if len(part):
            counts = np.bincount(of[part], minlength=len(sets)).astype(np.int32)
            low = hashes[part].astype(np.uint32)
            out.append((b, batch, None, None, owners.tobytes(), counts.tobytes(), low.tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), pa.int64()] + [pa.binary()] * 5)],
        names=["bucket", "batch", "rows", "sizes", "owners", "counts", "hashes"],
    )


def _count_bucket(table: pa.Table) -> pa.Table:
    """How many hashes of each set in this bucket no other owner has."""
    if table["bucket"][0].as_py() < 0:
        return table.select(["batch", "rows", "sizes", "counts"])
    read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
    owners, counts = read("owners", np.int64), read("counts", np.int32)
    hashes = np.concatenate(read("hashes", np.uint32))
    owner = np.concatenate([np.repeat(o, c) for o, c in zip(owners, counts)])
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.diff(hashes[order], prepend=-1 - int(hashes[order[0]])) != 0)
    by_hash = owner[order]
    alone = np.minimum.reduceat(by_hash, starts) == np.maximum.reduceat(by_hash, starts)
    own = np.empty(len(hashes), bool)
    own[order] = np.repeat(alone, np.diff(np.append(starts, len(hashes))))
    of, result, at = None, [], 0
    for c in counts:
        of = np.repeat(np.arange(len(c)), c)
        result.append(np.bincount(of, own[at:at + len(of)], len(c)).astype(np.int32).tobytes())
        at += len(of)
    none = pa.nulls(len(result), pa.binary())
    return pa.table({"batch": table["batch"], "rows": none, "sizes": none, "counts": pa.array(result, pa.binary())})


def _sum_batch(table: pa.Table) -> pa.Table:
    head = next(i for i, x in enumerate(table["rows"]) if x.is_valid)
    rows, sizes = (np.frombuffer(table[c][head].as_buffer(), k) for c, k in (("rows", np.int64), ("sizes", np.int32)))
    own = sum((np.frombuffer(x.as_buffer(), np.int32) for x in table["counts"] if x.is_valid), np.zeros(len(rows), np.int32))
    return pa.table({"row": rows, "n": sizes, "own": own})


def _own_shingles(rows: DataFrame, to_sets, share: float) -> DataFrame:
    """Row, n (size of its set) and own: how many of its shingles, of those in the first
    ``share`` of all hashes, belong to its owner alone.

    ``to_sets`` turns a record batch of ``rows`` into row numbers, owners and sets.
    Shingles travel packed, a few rows for each task."""
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches):
        first, turn = TaskContext.get().partitionId() << 24, 0
        held, total = [], 0
        for batch in batches:
            for one in zip(*to_sets(batch)):
                held.append(one)
                total += len(one[2])
                if total >= GROUP_SHINGLES or len(held) >= 1 << 16:
                    yield _pack(np.array([x[0] for x in held]), np.array([x[1] for x in held]), [x[2] for x in held], buckets, share, first + turn)
                    held, total, turn = [], 0, turn + 1
        if held:
            yield _pack(np.array([x[0] for x in held]), np.array([x[1] for x in held]), [x[2] for x in held], buckets, share, first + turn)

    counted = rows.mapInArrow(pack, PACKED).groupBy("bucket").applyInArrow(
        _count_bucket, "batch long, rows binary, sizes binary, counts binary"
    )
    return counted.groupBy("batch").applyInArrow(_sum_batch, COUNTED)


# Groups ------------------------------------------------------------------------------


class Group:
    """Sets that are searched together: an index from each shingle to its members."""

    def __init__(self, sets: list[np.ndarray]):
        flat, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(flat, kind="stable")
        self.sizes = np.array([len(s) for s in sets])
        self.members = of[order]
        self.union, starts = np.unique(flat[order], return_index=True)
        self.starts, self.ends = starts, np.append(starts[1:], len(flat))

    def partners(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Members linked with a set; the group opens only if its union holds enough."""
        at = np.minimum(np.searchsorted(self.union, query), len(self.union) - 1)
        at = at[self.union[at] == query]
        if len(at) < _needed(len(query), percent):
            return np.empty(0, int)
        first, many = self.starts[at], self.ends[at] - self.starts[at]
        steps = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        shared = np.bincount(self.members[np.repeat(first, many) + steps], minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= percent * (len(query) + self.sizes - shared))


def _lists(column: pa.Array) -> list[np.ndarray]:
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _grouped(sets: DataFrame, count: int, percent: int, group_sets: int) -> DataFrame:
    """``sets`` (set_id, sketch, shingles) in order of their sketches, plus group_id and
    local: the class inside the group.

    ``count`` is about how many there are: every task gets enough of them to fill groups."""

    def cut(batches):
        part, turn = TaskContext.get().partitionId() << 32, 0
        ids, sketches, held, total = [], [], [], 0

        def close():
            group, local = Group(held), list(range(len(held)))
            for i, s in enumerate(held):
                near = {local[j] for j in group.partners(s, percent)}
                if len(near) > 1:
                    local = [min(near) if x in near else x for x in local]
            return pa.RecordBatch.from_pydict({
                "group_id": np.full(len(held), part + turn), "set_id": np.array(ids),
                "sketch": np.array(sketches), "local": np.array(ids)[local], "shingles": pa.array(held, pa.list_(pa.int64())),
            })

        for batch in batches:
            for i, k, s in zip(batch["set_id"].to_numpy(), batch["sketch"].to_numpy(), _lists(batch["shingles"])):
                if held and (len(held) == group_sets or total + len(s) > GROUP_SHINGLES):
                    yield close()
                    ids, sketches, held, total, turn = [], [], [], 0, turn + 1
                ids.append(i)
                sketches.append(k)
                held.append(s)
                total += len(s)
        if held:
            yield close()

    ordered = sets.select("set_id", "sketch", "shingles").repartitionByRange("sketch").sortWithinPartitions("sketch", "set_id")
    return ordered.coalesce(count // (8 * group_sets) + 1).mapInArrow(
        cut, "group_id long, set_id long, sketch long, local long, shingles array<long>"
    )


def _links(sets: DataFrame, queries: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between classes, from queries to groups.

    ``sets`` has group_id, set_id, shingles, class and weight (of the class); ``queries``
    are some of its rows.  A query looks only for classes of more weight than its own."""
    standing = F.struct("weight", "class").alias("standing")
    matrix = staged(
        sets.select("group_id", standing, F.explode("shingles").alias("shingle"))
        .groupBy("shingle", "group_id")
        .agg(F.max("standing").alias("highest")),
        "token-groups",
    )
    spread = matrix.groupBy("shingle").agg(F.count("*").alias("n_groups"), F.max("highest").alias("top"))
    rare = Window.partitionBy("set_id").orderBy("found", "n_groups", "shingle")
    n = F.size("shingles")
    allowed = n - F.ceil(n * percent / 100) + 1
    # A shingle that no class of more weight has stands for no partner, but counts as looked up.
    looked_up = (
        queries.select("set_id", standing, allowed.alias("allowed"), F.explode("shingles").alias("shingle"))
        .join(spread, "shingle")
        .withColumn("found", F.col("top") > F.col("standing"))
        .withColumn("place", F.row_number().over(rare))
        .where("found and place <= allowed")
        .select("set_id", "shingle", "standing")
    )
    opened = looked_up.join(matrix, "shingle").where("highest > standing").select("set_id", "group_id").distinct()
    asked = opened.join(queries.select("set_id", "class", "weight", "shingles"), "set_id")
    cols = ["group_id", "asks", "class", "weight", "shingles"]
    both = sets.withColumn("asks", F.lit(0)).select(cols).unionByName(asked.withColumn("asks", F.lit(1)).select(cols))

    def search(batches):
        at, members, group = None, [], None
        for batch in batches:
            found = defaultdict(set)
            for g, asks, c, s in zip(*(batch[k].to_numpy() for k in ("group_id", "asks", "class")), _lists(batch["shingles"])):
                if g != at:
                    at, members, group = g, [], None
                if not asks:
                    members.append((c, s))
                else:
                    group = group or Group([m[1] for m in members])
                    found[c].update(members[j][0] for j in group.partners(s, percent))
            pairs = [(a, b) for a, near in found.items() for b in near if a != b]
            yield pa.RecordBatch.from_pydict({k: pa.array([p[i] for p in pairs], pa.int64()) for i, k in enumerate("ab")})

    return both.repartition("group_id").sortWithinPartitions("group_id", "asks").mapInArrow(search, "a long, b long")


def _weighed(sets: DataFrame, classes: DataFrame | None) -> DataFrame:
    """``sets`` with class (of their local class) and its weight, the number of its sets."""
    if classes is not None:
        joined = sets.join(classes, F.col("local") == F.col("node"), "left")
        sets = joined.withColumn("class", F.coalesce("root", "local")).drop("node", "root")
    else:
        sets = sets.withColumn("class", F.col("local"))
    weights = sets.groupBy("class").agg(F.count("*").alias("weight"))
    return sets.join(weights, "class")


# The join ----------------------------------------------------------------------------


def near_copies(
    docs: DataFrame, id_col="doc_id", text_col="text", size=5, percent=75, group_sets=GROUP_SETS
) -> DataFrame:
    """One row per input row: the identifier, n_shingles (size of its set) and
    component_id, the smallest identifier that links reach.

    Words are runs of characters other than ASCII white space; A-Z count as a-z.  A text
    of fewer than ``size`` words is one shingle.  Documents without words link with nothing.
    Null identifiers take part, but name a class only if it has no other; repeated
    rows get the same result."""
    rows = docs.select(
        F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text"), F.xxhash64(id_col, text_col).alias("row")
    )

    def read_texts(batch):
        rows = batch["row"].to_numpy()
        return rows, rows, (shingle_set(x.as_py(), size) for x in batch["text"])

    counted = staged(_own_shingles(rows.select("row", "text"), read_texts, LOOK_AT).distinct(), "shingle-counts")
    shared = counted.where((F.col("n") > 0) & (F.col("own") <= F.col("n") * (100 - percent) / 100))

    def to_sets(batches):
        for batch in batches:
            sets = [shingle_set(x.as_py(), size) for x in batch["text"]]
            ends = np.cumsum([0] + [len(s) for s in sets])
            flat = np.concatenate([np.empty(0, np.int64), *sets])
            spread = mix(flat.view(np.uint64))
            # Sums of mixed hashes name a set; the smallest mixed hash is its min-hash.
            names = [mix(spread[a:b].sum(keepdims=True)).view(np.int64)[0] for a, b in zip(ends[:-1], ends[1:])]
            least = [spread[a:b].min().view(np.int64) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"], "set_id": pa.array(names, pa.int64()), "sketch": pa.array(least, pa.int64()),
                "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
            })

    crowd = staged(
        rows.select("row", "text").join(shared.select("row"), "row", "left_semi")
        .mapInArrow(to_sets, "row long, set_id long, sketch long, shingles array<long>"),
        "shared-sets",
    )
    distinct = crowd.groupBy("set_id").agg(F.first("sketch").alias("sketch"), F.first("shingles").alias("shingles"))
    sets = staged(_grouped(distinct, crowd.count(), percent, group_sets), "set-groups")

    # One member of each class that has several looks for the rest of its crowd, among
    # other such classes.
    first = _weighed(sets, None).where("weight > 1")
    links = staged(_links(first, first.where("set_id = class"), percent), "crowd-links")
    classes = components(links)

    # Then every set that still has enough shingles in common with other classes.
    merged = staged(_weighed(sets, classes), "merged-sets")

    def read_sets(batch):
        return batch["set_id"].to_numpy(), batch["class"].to_numpy(), _lists(batch["shingles"])

    own = _own_shingles(merged.select("set_id", "class", "shingles"), read_sets, 1.0)
    open_ids = staged(
        own.where(F.col("own") <= F.col("n") * (100 - percent) / 100).select(F.col("row").alias("set_id")), "open-ids"
    )
    # Grouped anew with each class in one place, so that a crowd fills few groups.
    rest = merged.join(open_ids, "set_id", "left_semi")
    by_class = rest.withColumn("sketch", F.when(F.col("weight") > 1, F.col("class")).otherwise(F.col("sketch")))
    regrouped = _grouped(by_class, open_ids.count(), percent, group_sets).drop("sketch", "local")
    rest = staged(regrouped.join(merged.select("set_id", "class", "weight"), "set_id"), "open-sets")
    roots = components(links.unionByName(_links(rest, rest, percent)))

    named = sets.select("set_id", "local").join(roots, F.col("local") == F.col("node"), "left").select(
        "set_id", F.coalesce("root", "local").alias("class")
    )
    members = rows.select("id", "row").join(crowd.select("row", "set_id").distinct(), "row").join(named, "set_id")
    members = staged(members.select("id", "row", "class").distinct(), "class-members")
    smallest = members.groupBy("class").agg(F.min("id").alias("component_id"))
    found = members.join(smallest, "class").select("row", "component_id").distinct()
    return (
        rows.select("id", "row")
        .join(counted.select("row", F.col("n").cast("long").alias("n_shingles")), "row")
        .join(found, "row", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )


def drop_near_copies(docs: DataFrame, id_col="doc_id", text_col="text", size=5, percent=75) -> DataFrame:
    """The input rows, all columns, that carry the smallest identifier of their class."""
    stays = near_copies(docs, id_col, text_col, size, percent).where(F.col(id_col).eqNullSafe(F.col("component_id")))
    return docs.join(stays.select(F.col(id_col).alias("_stays")).distinct(), F.col(id_col).eqNullSafe(F.col("_stays")), "left_semi")
