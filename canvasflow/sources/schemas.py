"""Declared schemas.  The raw log is four nullable strings; nothing is inferred."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_COLUMNS = ["timestamp", "user_id", "pixel_color", "coordinate"]

RAW_PLACEMENT_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

TYPED_PLACEMENT_SCHEMA = StructType([
    StructField("ts", TimestampType(), True),
    StructField("user_id", StringType(), True),
    StructField("pixel_color", StringType(), True),
    StructField("coordinate", StringType(), True),
    StructField("x", IntegerType(), True),
    StructField("y", IntegerType(), True),
    StructField("date", DateType(), True),
])
