"""The prefix tree of conversations: what they have in common from their first turn on.

A node stands for a distinct sequence of first turns; the root for the empty one.  A
turn's identity is a pair of 64-bit hashes of its role and text, so only short rows
are moved.

Conversations are range-partitioned by their turns.  Each shard numbers its turns, sorts
a matrix of these numbers (one row per conversation, padded with zeros) and compares
neighbouring rows: from the first column that differs on, a row starts new nodes.  A
node's conversations lie next to each other, so every measure is a sum over a stretch
of rows, taken for all nodes of a depth at once.

Only the nodes on a shard's first and last row can go on in another shard.  Their sums
are put together afterwards, corrected for what the first row of each shard shares with
the last row of the one before."""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import filled, staged, words

#: Columns of the padded matrix at a time, so that one long conversation doesn't widen all.
WIDTH = 16
#: Conversation ids in one piece of text, for nodes that end conversations in several shards.
PIECE = 500

PATH = "array<struct<a:long,b:long,words:long>>"
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    f"ends_sha256 string, key binary, parent_key binary, ends string, first_end long, edge {PATH}, last boolean"
)


def _prefix_keys(a: np.ndarray, b: np.ndarray) -> list[bytes]:
    """A digest of the first 0, 1, 2 and so on turns of a conversation."""
    digest, rows = blake2b(digest_size=16), np.stack([a, b], axis=1)
    keys = [digest.digest()]
    for row in rows:
        digest.update(row.tobytes())
        keys.append(digest.digest())
    return keys


class Shard:
    """The conversations of one range, sorted by their turns, then id."""

    def __init__(self, table: pa.Table):
        paths = table.column("path").combine_chunks()
        offsets, turns = paths.offsets.to_numpy(), paths.values
        self.a, self.b, tokens = (turns.field(k).to_numpy(zero_copy_only=False) for k in ("a", "b", "words"))
        ids = table.column("conv_id").to_numpy()
        by_id = np.lexsort((self.b, self.a))
        new = np.ones(len(by_id), bool)
        new[1:] = (np.diff(self.a[by_id]) != 0) | (np.diff(self.b[by_id]) != 0)
        self.numbers = np.empty(len(by_id), np.int64)
        self.numbers[by_id] = np.cumsum(new)
        self.starts, self.lengths = offsets[:-1].astype(np.int64), np.diff(offsets).astype(np.int64)
        order = self._order(ids)
        self.ids, self.starts, self.lengths = ids[order], self.starts[order], self.lengths[order]
        #: Tokens in all turns before each turn of the shard.
        self.before = np.concatenate([[0], np.cumsum(tokens)])
        self.tokens = tokens
        self.common = self._common()

    def _padded(self, rows: np.ndarray, at: int) -> np.ndarray:
        """WIDTH columns of the matrix, from column ``at`` on."""
        column = at + np.arange(WIDTH)
        inside = column < self.lengths[rows, None]
        where = np.where(inside, self.starts[rows, None] + column, 0)
        return np.where(inside, self.numbers[where], 0) if len(self.numbers) else np.zeros(inside.shape, np.int64)

    def _order(self, ids: np.ndarray) -> np.ndarray:
        order = np.argsort(ids, kind="stable")
        # Rows that are equal so far form a group, named by its first place.
        group, at = np.zeros(len(ids), np.int64), 0
        while True:
            size, longer = np.bincount(group), np.bincount(group, self.lengths[order] > at)
            tied = np.flatnonzero(((size > 1) & (longer > 0))[group])
            if not len(tied):
                return order
            matrix, groups = self._padded(order[tied], at), group[tied]
            by_turns = np.lexsort((*matrix.T[::-1], groups))
            order[tied], matrix = order[tied][by_turns], matrix[by_turns]
            first = np.ones(len(tied), bool)
            first[1:] = (np.diff(groups) != 0) | (np.diff(matrix, axis=0) != 0).any(axis=1)
            group[tied] = tied[first][np.cumsum(first) - 1]
            at += WIDTH

    def _common(self) -> np.ndarray:
        """First turns that each row shares with the row before; -1 for the first row,
        which doesn't even share the root."""
        common = np.zeros(len(self.ids), np.int64)
        common[0] = -1
        same, at = np.arange(1, len(common)), 0
        while len(same):
            row = self._padded(same, at)
            changed = np.logical_or.accumulate((row != self._padded(same - 1, at)) | (row == 0), axis=1)
            common[same] += WIDTH - changed.sum(axis=1)
            same, at = same[~changed[:, -1]], at + WIDTH
        return common

    def path(self, row: int) -> slice:
        return slice(self.starts[row], self.starts[row] + self.lengths[row])

    def nodes(self):
        """Batches of NODES: all nodes of one depth, then the next.

        Nodes on the first and last row have a key and the ids that end there as text;
        the others are complete, but for a parent that has a key itself."""
        last = len(self.ids) - 1
        keys = {row: _prefix_keys(self.a[self.path(row)], self.b[self.path(row)]) for row in (0, last)}
        leaf = np.append(self.common[1:] < self.lengths[:-1], True)
        shared = self.before[self.starts + np.maximum(self.common, 0)]
        rows = np.arange(last + 1)
        above_at, above_ids, above_keys = np.zeros(1, np.int64), [None], {}
        for depth in range(int(self.lengths.max()) + 1):
            rows = rows[self.lengths[rows] >= depth]
            common, longer = self.common[rows], self.lengths[rows] > depth
            first = np.flatnonzero(common < depth)
            add = lambda values: np.add.reduceat(values.astype(np.int64), first)
            saved = np.where(common >= depth, shared[rows] - self.before[self.starts[rows] + max(depth - 1, 0)], 0)
            smallest = np.minimum.reduceat(self.ids[rows], first)
            open_keys = {}
            if rows[-1] == last:
                open_keys[len(first) - 1] = keys[last][depth]
            if rows[0] == 0:
                open_keys[0] = keys[0][depth]
            parents = np.searchsorted(above_at, rows[first], side="right") - 1
            lists = np.split(self.ids[rows], first[1:]) if len(first) > 1 else [self.ids[rows]]
            ends = [ids[:n] for ids, n in zip(lists, add(~longer))]
            columns = {
                "conv_id": smallest,
                "parent_conv_id": [None if k in above_keys else above_ids[k] for k in parents],
                "n_convs": np.diff(np.append(first, len(rows))),
                "n_children": add(longer & (common <= depth)),
                "n_leaves": add(leaf[rows]),
                "saved_tokens": add(saved),
                "ends_sha256": [None if k in open_keys else sha256(_listed(x)).hexdigest() for k, x in enumerate(ends)],
                "key": [open_keys.get(k) for k in range(len(first))],
                "parent_key": [above_keys.get(k) for k in parents],
            }
            yield _batch(len(first), depth=np.full(len(first), depth), **columns)
            for k, key in open_keys.items():
                pieces = [ends[k][i:i + PIECE] for i in range(0, len(ends[k]), PIECE)]
                yield _batch(len(pieces), key=[key] * len(pieces), ends=[_listed(x).decode() for x in pieces], first_end=[x[0] for x in pieces])
            above_at, above_ids, above_keys = rows[first], smallest.tolist(), open_keys

    def edges(self) -> pa.RecordBatch:
        """The first and the last conversation."""
        rows = [0, len(self.ids) - 1]
        turns = [[{"a": a, "b": b, "words": w} for a, b, w in zip(*(x[self.path(r)].tolist() for x in (self.a, self.b, self.tokens)))] for r in rows]
        return _batch(2, conv_id=self.ids[rows], edge=turns, last=[False, True])


_PATH = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64()), ("words", pa.int64())]))
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), PATH: _PATH}
_COLUMNS = [c.split(" ", 1) for c in NODES.split(", ")]


def _batch(n: int, **columns) -> pa.RecordBatch:
    """A batch of NODES with null in all other columns."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], _TYPES[t]) if c in columns else pa.nulls(n, _TYPES[t]) for c, t in _COLUMNS], [c for c, _ in _COLUMNS]
    )


def _listed(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _shard_nodes(batches):
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if table:
        shard = Shard(table)
        yield from shard.nodes()
        yield shard.edges()


def _corrections(batches):
    """What a shard's first row shares with the last row before it was counted twice."""
    for batch in batches:
        for pair in batch.to_pylist():
            before, row = ([(t["a"], t["b"], t["words"]) for t in pair[k]] for k in ("before", "edge"))
            common = next((i for i, (x, y) in enumerate(zip(before, row)) if x != y), min(len(before), len(row)))
            a, b, tokens = (np.array([t[k] for t in row[:common]], np.int64) for k in range(3))
            depth, sums = np.arange(common + 1), np.concatenate([[0], np.cumsum(tokens)])
            yield _batch(
                common + 1, depth=depth, key=_prefix_keys(a, b), n_convs=np.zeros(common + 1, np.int64),
                n_children=-(depth < common).astype(np.int64),
                n_leaves=np.full(common + 1, -int(common == len(before))),
                saved_tokens=sums[common] - sums[np.maximum(depth - 1, 0)],
            )


def _digests(batches):
    """SHA-256 of each key's pieces, which arrive in order and may fill many batches."""
    key, digest = None, None
    for batch in batches:
        done = []
        for row_key, ends in zip(*(batch.column(c).to_pylist() for c in ("key", "ends"))):
            if row_key == key:
                digest.update(b"," + ends.encode())
                continue
            if digest:
                done.append((key, digest.hexdigest()))
            key, digest = row_key, sha256(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["key", "digest"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "digest"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id and path, its turns in order as hashes and word counts."""
    role, text = filled(F.col("role")), filled(F.col("text"))
    turn = F.struct(
        F.col("turn"), role.alias("role"), F.substring(text, 1, 32).alias("start"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.size(words(text)).cast("long").alias("words"),
    )
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).alias("turn")))
    path = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t.a.alias("a"), t.b.alias("b"), t.words.alias("words")))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("path"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = 1_000_000) -> DataFrame:
    """One row per node: conv_id (the smallest of its conversations), depth, parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (childless nodes below it, itself
    included), saved_tokens (words that its subtree's conversations would not repeat if
    each node's turn were stored once) and ends_sha256 (digest of the ids of conversations
    that end here, ascending, joined by commas).

    ``turns`` has conv_id (long), turn, role and text; other columns are ignored.
    ``conversations`` (conv_id) adds conversations without turns, which end at the root.
    Null roles and texts are empty, null turn numbers come first, and turns with one number
    are ordered by role, the first 32 characters of the text and a hash.  Turns without a
    conv_id belong to no conversation.  Without conversations there are no nodes.

    A task holds one shard, and at least one conversation's turn hashes.  The digest of a
    node's ids can only be computed in order, so one task reads them, as a stream."""
    paths = staged(conversation_paths(turns, conversations), "trie-paths")
    total = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = paths.repartitionByRange(total // turns_per_shard + 1, "path", "conv_id")
    parts = staged(shards.mapInArrow(_shard_nodes, NODES), "trie-nodes")

    # Two rows per shard, so the window is small.
    along = Window.orderBy("edge", "conv_id", "last")
    pairs = parts.where("edge IS NOT NULL").withColumn("before", F.lag("edge").over(along)).where("NOT last AND before IS NOT NULL")
    corrections = pairs.select("before", "edge").mapInArrow(_corrections, NODES)
    pieces = parts.where("ends IS NOT NULL").select("key", "first_end", "ends").repartition("key").sortWithinPartitions("key", "first_end")
    digests = pieces.select("key", "ends").mapInArrow(_digests, "key binary, digest string")
    merged = (
        parts.where("key IS NOT NULL AND depth IS NOT NULL").unionByName(corrections)
        .groupBy("key", "depth")
        .agg(F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), *[F.sum(c).alias(c) for c in COUNTS])
        .join(digests, "key", "left")
        .withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256)))
    )
    merged = staged(merged, "trie-open-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    closed = parts.where("key IS NULL AND depth IS NOT NULL").select("parent_key", *columns)
    nodes = closed.unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select("parent_key", *columns))
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    return nodes.join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(columns)
