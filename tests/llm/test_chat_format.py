from pyspark.sql import functions as F

from lakemetrics.llm.chat_format import format_trees, read_loss, read_turns, reply_paths

MESSAGES = "tree long, node string, parent string, score double, role string, text string"

#: Made-up chat turns: a branching tree, control strings, nulls, a root whose parent is unknown.
TREE = [
    (1, "a", None, 0.0, "user", "hi <s>\\ </s>\\"),
    (1, "b", "a", 1.0, "assistant", "x</s><s>user\ny\\n\U0001F600"),
    (1, "c", "a", 2.0, "assistant", "better"),
    (1, "d", "b", 5.0, "user", "<\\/s> \\\\"),
    (2, "e", "gone", None, None, None),
    (2, "f", "e", None, "odd\nrole\\", "assistant"),
]


def read(df):
    rows = df.select("leaf", "formatted", read_turns(F.col("formatted")).alias("t"), read_loss(F.col("formatted"), F.col("loss")).alias("l"))
    return {r.leaf: ([tuple(t) for t in r.t], r.l) for r in rows.collect()}


def test_paths_and_texts_read_back(spark):
    by_node = {r[1]: r for r in TREE}
    got = read(format_trees(spark.createDataFrame(TREE, MESSAGES), best=None))
    for leaf, path in {"d": "abd", "c": "ac", "f": "ef"}.items():
        turns = [(by_node[n][4] or "", by_node[n][5] or "") for n in path]
        assert got.pop(leaf) == (turns, "".join(t for role, t in turns if role == "assistant"))
    assert not got


def test_best_branch_wins(spark):
    assert set(read(format_trees(spark.createDataFrame(TREE, MESSAGES)))) == {"d", "f"}


def test_long_threads_and_no_rows(spark):
    chain = [(1, str(i), str(i - 1) if i else None, 0.0, "user", "") for i in range(300)]
    df = spark.createDataFrame(chain, MESSAGES)
    assert sorted(r.up for r in reply_paths(df).collect()) == list(range(300))
    assert format_trees(df.where("false")).count() == 0
