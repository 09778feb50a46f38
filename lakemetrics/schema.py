"""Schemas shared by the operators, the lake writers and the lake readers."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LABEL = StructType([StructField("key", StringType()), StructField("value", StringType())])
LABELS = ArrayType(LABEL)

# Columns stored inside each lake file.
RECORD = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("metric_name", StringType()),
        StructField("value", DoubleType()),
        StructField("api_proxy", StringType()),
        StructField("labels", LABELS),
        StructField("date", StringType()),
    ]
)

# Folder keys of the partitioned lake, always read as text.
PARTITION_COLUMNS = ["year", "month", "day", "app"]

LAKE = StructType(
    RECORD.fields + [StructField(c, StringType()) for c in PARTITION_COLUMNS]
)

RECORD_COLUMNS = [f.name for f in RECORD.fields]
LAKE_COLUMNS = [f.name for f in LAKE.fields]
