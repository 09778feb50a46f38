import random
from collections import defaultdict
from hashlib import sha256

import pytest
from brute import words

from lakemetrics.llm import prefix_trie as T

TURNS = "conv_id long, turn long, role string, text string, extra string"


def brute(rows, ids=()):
    turns = defaultdict(list, {i: [] for i in ids if i is not None})
    for i, turn, role, text, _ in rows:
        if i is not None:
            turns[i].append((-1 if turn is None else turn, role or "", text or ""))
    members = defaultdict(list)
    for i, t in turns.items():
        path = tuple(x[1:] for x in sorted(t))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((i, len(path) == depth))
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(map(str, sorted(i for i, end in convs if end)))
        out.append((
            min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:len(n)] == n and len(m) > len(n) for m in below) for n in below),
            sum((len(members[n]) - 1) * len(words(n[-1][1])) for n in below if n),
            sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def check(spark, rows, ids=None, per_shard=1_000_000):
    given = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids is not None else None
    got = T.prefix_trie(spark.createDataFrame(rows, TURNS), given, per_shard).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows, ids or ())


def made_up(seed, n, texts):
    """Conversations that share many first turns; some are equal, some go on for long."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        length = draw.choice([1, 2, 3, 4, 5, 16, 17, 40]) if i % 10 == 0 else draw.randint(1, 5)
        for turn in range(length):
            text = "same old words" if i % 3 == 0 else " ".join(["word"] * draw.randint(0, texts))
            rows.append((i, turn, "user" if turn % 2 == 0 else "assistant", text, "x"))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("per_shard", [1_000_000, 40, 7])
def test_nodes_equal_brute_force_however_many_shards(spark, per_shard):
    check(spark, made_up(per_shard, 120, 2), per_shard=per_shard)


def test_odd_turns(spark):
    rows = [
        (1, None, "user", "b", None), (1, 0, "user", "a", None), (1, 0, "user", "a", None), (1, 0, None, None, None),
        (2, 5, None, None, None), (2, 5, "", "", None), (-3, 0, "user", "b", None), (None, 0, "user", "b", None),
        (4, 1, "user", "long " * 20000, None), (5, 1, "user", "long " * 20000, None),
    ]
    check(spark, rows, [1, 7, 8, None])
    check(spark, rows, [1, 7, 8], per_shard=2)


def test_conversations_without_turns_and_none_at_all(spark):
    check(spark, [], [3, 1])
    check(spark, [])


def test_ids_in_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(T, "PIECE", 3)
    check(spark, [(i, 0, "user", "hello there", None) for i in range(50)], per_shard=20)
