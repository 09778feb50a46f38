from lakemetrics.llm.line_dedup import drop_boilerplate
from llm.brute import DOCS, ODD


def test_drops_lines_common_on_their_own_site_only(spark):
    rows = [(i, f"page {i}\n menu \n\nmenu", "en", "a", 0) for i in range(10)]
    rows += [(100 + i, f"page {i}\nmenu" if i == 0 else f"other {i}", "en", None, 0) for i in range(10)]
    got = {r.doc_id: r for r in drop_boilerplate(spark.createDataFrame(rows, DOCS), "source", "text", ratio=0.3, min_pages=3).collect()}
    assert len(got) == 20
    assert all(got[i].text == f"page {i}\n" and got[i].n_dropped == 2 for i in range(10))
    assert got[100].text == "page 0\nmenu" and got[100].n_dropped == 0


def test_odd_rows(spark):
    df = spark.createDataFrame([r + (1,) for r in ODD], DOCS + ", n_dropped int")
    got = drop_boilerplate(df, "source", "text", ratio=0.9, min_pages=2).collect()
    assert len(got) == len(ODD) and [r.text for r in got if r.doc_id == 3] == [None]
    assert drop_boilerplate(df.where("false"), "source", "text").count() == 0
