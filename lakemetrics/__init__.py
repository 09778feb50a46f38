"""Spark-native analytics over labelled API traffic metrics.

Raw counter and gauge samples, saved metric-server answers and a Parquet lake of
stored records are all plain DataFrames.  Every operator takes DataFrames and
returns DataFrames; job functions in :mod:`lakemetrics.plans` wire them to tables
and to the lake.
"""

__all__ = ["schema", "session"]
