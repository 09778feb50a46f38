from collections import defaultdict

from pyspark.sql import functions as F

from lakemetrics.llm import sharding as S


def records(spark, n, slots=512):
    df = spark.range(n).withColumn("size", (F.col("id") % 50 + 16).cast("long"))
    return df.withColumn("virtual_slot", S.virtual_slot(F.col("id"), slots=slots))


def loads(rows):
    total = defaultdict(int)
    for r in rows:
        total[r.shard] += r.size
    return total


def test_shards_are_even_and_places_have_no_gaps(spark):
    df = records(spark, 5000)
    placed = S.place(df, S.plan_map(S.slot_sizes(df), 5), "id").collect()
    assert len(placed) == 5000
    total = loads(placed)
    assert len(total) == 5 and max(total.values()) < 1.05 * min(total.values())
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_one_more_shard_takes_slots_only_into_itself(spark, tmp_path):
    df = records(spark, 5000)
    sizes = S.slot_sizes(df)
    S.save_map(S.plan_map(sizes, 5), str(tmp_path / "maps"))
    first = S.load_map(spark, str(tmp_path / "maps"))
    S.save_map(S.rebalance(first, sizes, 6), str(tmp_path / "maps"))
    before = {r.virtual_slot: r.shard for r in S.load_map(spark, str(tmp_path / "maps"), 1).collect()}
    after = {r.virtual_slot: r.shard for r in S.load_map(spark, str(tmp_path / "maps")).collect()}
    moved = {s for s in before if before[s] != after[s]}
    assert moved and len(moved) < len(before) / 3
    assert all(after[s] == 5 for s in moved)


def test_repeated_null_and_no_rows(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (None, 7)], "id long, size long")
    df = df.withColumn("virtual_slot", S.virtual_slot(F.col("id"), slots=8))
    assert S.place(df, S.plan_map(S.slot_sizes(df), 3), "id").count() == 3
    none = df.where("false")
    assert S.place(none, S.plan_map(S.slot_sizes(none), 3), "id").count() == 0
