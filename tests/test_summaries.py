"""Hourly summaries answer like the samples themselves, however these arrive; metric
definitions apply the label tests of their queries."""

import datetime as dt

from pyspark.sql import functions as F
from lakemetrics.operators import metrics as M

SAMPLES = "metric string, labels array<struct<key:string,value:string>>, ts timestamp, value double"


def test_label_tests_of_a_query():
    query = 'sum(rate(m{app="%s", env="prod",zone!="a}",path=~"/v[12].*", q="say \\"hi\\""}[1h])) by (app)'
    assert M.label_tests(query, "app") == (
        ("env", "=", "prod"), ("path", "=~", "/v[12].*"), ("q", "=", 'say "hi"'), ("zone", "!=", "a}"),
    )
    assert M.label_tests("sum(m) by (app)", "app") == ()
