"""SQL written by users can look up labels by name."""

from helpers import LABELS_TYPE, labels, rows_of
from lakemetrics.functions import labels as L
from lakemetrics.plans import record_jobs as RJ


def test_sql_groups_by_a_label(spark, small):
    got = RJ.sql_over_metrics(
        spark, small,
        "SELECT label_value(labels, 'environment') AS environment, count(*) AS n FROM metrics_data "
        "WHERE api_proxy_of(labels) = api_proxy GROUP BY 1",
    )
    rows = RJ.filter_last_days(spark, small, 7).where(L.resolve_api_proxy("labels") == RJ.F.col("api_proxy"))
    assert got.count() > 1
    assert rows_of(got) == rows_of(rows.groupBy(L.label_value("labels", "environment").alias("environment")).count())


def test_missing_and_empty_labels(spark):
    L.register_functions(spark)
    df = spark.createDataFrame([(1, labels(app="a")), (2, labels(app="a", apiproxy="")), (3, []), (4, None)], f"id int, labels {LABELS_TYPE}")
    df.createOrReplaceTempView("label_sets")
    got = spark.sql("SELECT id, label_value(labels, 'app') AS app, api_proxy_of(labels) AS proxy FROM label_sets")
    assert rows_of(got) == [(1, "a", "a"), (2, "a", ""), (3, None, ""), (4, None, "")]
