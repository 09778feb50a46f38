import re

import pytest
from pyspark.sql import functions as F

from lakemetrics.llm import pii
from llm.brute import DOCS, ODD

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Made up for the tests; no real person's data.
TEXTS = [
    "\U0001F600 mail a.b@c.de, x@y z@q.r-s+t@u.v and 1.2.3.4.5.6.7.8 300.1.1.1 0255.001.1.1",
    "4111 1111 1111 1111 then 4111-1111-1111-1112, 4111111111111111 41111111111111111111",
    "+1 (555) 010-9999 +49.30.1234567-89 ++12 +1 2 +1234567890123456",
    'token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b" or call (555) 010-9999 or me(at)host.org',
    "10.0.0.1 " * 700, "7" * 3000, "a" * 5000 + "@", "@.@.@", "",
]


def luhn(d):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            d = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True, "phone": 8 <= len(d) <= 15, "card": 16 <= len(d) <= 19 and luhn(d),
                "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
            }[kind]
            if ok:
                out.append((kind, m.start(), m.end()))
    return out


@pytest.fixture(scope="module")
def model(spark):
    return pii.CandidateModel(spark)


def test_certain_formats_match_the_plain_patterns(spark, small, model):
    made = spark.createDataFrame([*ODD, *((50 + i, t, "en", "a", 0) for i, t in enumerate(TEXTS))], DOCS)
    for docs in (made, spark.read.parquet(f"{small}/documents.parquet").select(*made.columns)):
        rows = pii.find_private(docs.withColumn("doc_id", F.struct("doc_id", "text")), model).collect()
        assert rows
        for r in rows:
            assert [tuple(s) for s in r.spans if s.kind in PLAIN] == plain_spans(r.doc_id.text)


def test_candidates_are_told_apart_on_fresh_examples(spark, model):
    fresh = pii.examples(spark, 40).where("id > 24")
    for kind in pii.POSSIBLE:
        rows = fresh.where(F.col("kind") == kind).select("label", model.score(F.array(*pii.features(F.col("context"), F.col("span")))).alias("s")).collect()
        taken = [r.label for r in rows if r.s >= model.thresholds[kind] - 1e-9]
        assert sum(taken) >= 0.95 * len(taken) and sum(taken) >= 0.8 * sum(r.label for r in rows)


def test_neighbouring_numbers_are_told_apart(spark, model):
    # Made up for the test; no real person's numbers.
    texts = [
        "10.0.0.1 555-123-4567", "call (555) 010-9999 (555) 010-9998", "phone: " + " ".join(f"555-010-99{i}" for i in range(10, 20)),
        "call 555 010 9999 555 010 9998", "the table 12 34 56 78 90 12 34 56 end", "years 1999 2000 2001 2002 2003", "on 2024-01-02 10.30 and",
    ]
    want = [["555-123-4567"], ["(555) 010-9999", "(555) 010-9998"], [f"555-010-99{i}" for i in range(10, 20)], ["555 010 9999", "555 010 9998"], [], [], []]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "number"] for r in pii.find_private(docs, model).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_redaction_removes_what_was_found(spark, model):
    docs = spark.createDataFrame([(1, TEXTS[3], "en", "a", 0), (2, None, "en", "a", 0)], DOCS)
    found = docs.join(pii.find_private(docs, model), "doc_id")
    got = {r.doc_id: r.t for r in found.select("doc_id", pii.redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert got == {1: 'token = "<secret>" or call <number> or <address>', 2: None}


def test_empty_table(spark, model):
    assert pii.find_private(spark.createDataFrame([], DOCS), model).count() == 0


def test_lines_of_a_long_text_give_what_they_give_alone(spark, model):
    # Made-up log lines.
    lines = [f"2026-03-{i % 28 + 1:02} host-{i % 97} 10.{i % 250}.7.{i % 201} user {i * 7919} call 555-{i % 900 + 100}-{i % 9000 + 1000} [at] ü\n" for i in range(600)]
    alone = pii.find_private(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), model).collect()
    starts = [sum(map(len, lines[:i])) for i in range(len(lines))]
    want = sorted((s.start + starts[r.doc_id], s.end + starts[r.doc_id], s.kind) for r in alone for s in r.spans)
    long = pii.find_private(spark.createDataFrame([(1, "".join(lines))], "doc_id long, text string"), model).first()
    assert sorted((s.start, s.end, s.kind) for s in long.spans) == want and len(want) > 1000
