import random

from brute import DOCS, ODD

from lakemetrics.llm import toxicity as T

#: Made-up words for the tests: common ones, and ones that only toxic texts have.
SYLLABLES = ["an", "the", "or", "in", "re", "st", "ou", "ha", "ion", "er", "le", "ti"]
BAD = ["blorgh", "fuzwick", "snarkup"]


def made_up(seed, n):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(5, 120))]
        toxic = int(draw.random() < 0.3)
        for _ in range(toxic * draw.randint(1, 4)):
            words.insert(draw.randrange(len(words)), draw.choice(BAD))
        rows.append((" ".join(words), toxic))
    return rows


def learn(spark, rows):
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    return T.learn(table.drop("toxic"), table.drop("text"))


def test_toxic_words_in_new_texts_are_found(spark):
    model = learn(spark, made_up(1, 900))
    new = made_up(2, 400)
    rows = spark.createDataFrame(new, "text string, toxic int").select("toxic", T.toxicity(spark, model, T.F.col("text")).alias("score")).collect()
    right = sum((r.score >= 0.3) == bool(r.toxic) for r in rows)
    assert right >= 0.97 * len(rows)
    long = " ".join(t for t, toxic in new if not toxic)
    assert model.score([long + " blorgh " + long])[0] > model.score([long])[0]


def test_odd_texts_and_labels(spark):
    model = learn(spark, [*made_up(3, 60), (None, 1), ("", 0), ("no label", None), ("😀 one", 0)])
    docs = spark.createDataFrame(ODD, DOCS)
    scores = docs.select("doc_id", T.toxicity(spark, model, docs["text"]).alias("score")).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if r.doc_id in (3, 4, 5)}) == 1
    assert docs.where("false").select(T.toxicity(spark, model, docs["text"])).count() == 0


def test_the_sample_is_bounded_and_repeated_identifiers_count_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(T, "ToxicityModel", lambda texts, labels, odds: seen.append((texts, labels, odds)))
    docs = spark.range(4000).selectExpr("id % 3000 AS doc_id", "CONCAT('text ', id) AS text")
    labels = spark.range(3000).selectExpr("id AS doc_id", "INT(id % 10 = 0) AS toxic")
    T.learn(docs, labels.union(labels), most=500)
    (texts, marks, odds), = seen
    assert len(set(texts)) == len(texts) and sum(marks) == 300 and 400 < len(marks) - 300 < 600 and round(odds, 3) == 0.111


def test_without_labels_every_score_is_even(spark):
    model = learn(spark, [])
    assert model.score(["some text", ""]).tolist() == [0.5, 0.5]
