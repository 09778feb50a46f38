import re
from itertools import permutations

from brute import DOCS, LONG, ODD, words

from lakemetrics.llm import filter_audit as A

LABELS = "doc_id long, quality int, toxic int"
#: Made up for the test: copies across sources, short, repetitive, shouting and symbol-heavy texts.
VARIED = " ".join(f"w{i}" for i in range(250))
EXTRA = [
    (20, VARIED, "en", "a", 0), (21, VARIED, "en", "b", 0), (22, VARIED, "en", "a", 0), (19, VARIED, "en", "b", 0),
    (19, VARIED, "en", "a", 0), (23, VARIED + " 5 %", "en", "a", 0), (24, VARIED.upper(), "en", None, 0),
    (25, "same words " * 150, "en", "", 0), (26, "SAME # " * 150, "en", "b", 0), (None, VARIED, "en", "a", 0),
]
MARKS = [(1, 1, 0), (2, 0, 1), (20, 1, 1), (21, 1, None), (21, 0, 1), (25, None, None), (26, 1, 1), (None, 1, 1), (99, 1, 1)]


def brute(docs, labels):
    """Applies every order to the documents themselves."""
    rows = []
    for i, text, _, source, _ in docs:
        text, w = text or "", words(text)
        fails = {
            "A": len(w) < 200,
            "B": 100 * len(set(w)) < 50 * len(w),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in docs),
        }
        mine = [(q, t) for j, q, t in labels if j is not None and j == i]
        rows.append((source or "", {f for f in fails if fails[f]}, any(q == 1 for q, _ in mine), any(t == 1 for _, t in mine)))
    out = {}
    for part in {r[0] for r in rows}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                failing = [r for r in rows if r[0] == part and f in r[1]]
                shapley[f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(r[1] == {f} for r in failing),
                    sum(r[2] for r in gone), sum(r[3] for r in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_as_if_run_by_itself(spark):
    docs = ODD + EXTRA
    failures = A.document_failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame(MARKS, LABELS))
    got = A.audit(failures, "ABCDE").collect()
    assert len(got) == 120 * 5 * len({d[3] or "" for d in docs})
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in got} == brute(docs, MARKS)


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    assert A.audit(A.document_failures(none, spark.createDataFrame([], LABELS)), "ABCDE").count() == 0


def test_steps_weigh_all_orders():
    steps = A.lattice_steps(4)
    assert len(steps) == 4 * 8
    assert all(sum(w for _, f, w in steps if f == k) == 24 for k in range(4))
