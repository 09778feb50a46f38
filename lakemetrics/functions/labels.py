"""Column expressions over label lists.

Labels are stored as ``array<struct<key, value>>`` whose entry order is not
fixed.  Sorting the entries by key gives one canonical value per label set; Spark
compares strings by their UTF-8 bytes, so the order is byte order.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sorted_labels(labels="labels") -> Column:
    """Key-sorted label entries: the canonical form of a label set."""
    return F.array_sort(_col(labels))


def label_value(labels, key: str) -> Column:
    """Value of one label, null when the key is absent ('' stays '')."""
    entry = F.filter(_col(labels), lambda e: e["key"] == F.lit(key))
    return F.get(entry, 0)["value"]


def resolve_api_proxy(labels="labels") -> Column:
    """Label ``apiproxy`` when present (even empty), else ``app``, else ''."""
    return F.coalesce(label_value(labels, "apiproxy"), label_value(labels, "app"), F.lit(""))


def labels_text(labels="labels") -> Column:
    """Compact JSON object of the key-sorted labels, or '' for an empty set."""
    lab = sorted_labels(labels)
    return F.when(F.size(lab) > 0, F.to_json(F.map_from_entries(lab))).otherwise(F.lit(""))


def keep_labels(labels, keys) -> Column:
    """Only the entries whose key is listed, sorted by key."""
    wanted = F.array(*[F.lit(k) for k in keys]) if keys else F.array().cast("array<string>")
    return F.array_sort(F.filter(_col(labels), lambda e: F.array_contains(wanted, e["key"])))


def register_functions(spark: SparkSession) -> None:
    """Make ``label_value(labels, name)`` and ``api_proxy_of(labels)`` known to the
    session's SQL, so that users can select and group by a label.  Spark puts their
    definitions in place of the calls."""
    labels = "labels ARRAY<STRUCT<key: STRING, value: STRING>>"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION label_value({labels}, name STRING) RETURNS STRING "
        "RETURN get(filter(labels, e -> e.key = name), 0).value"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION api_proxy_of({labels}) RETURNS STRING "
        "RETURN coalesce(label_value(labels, 'apiproxy'), label_value(labels, 'app'), '')"
    )
