"""Topic bookkeeping: offset ranges per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per (topic, partition): first and last offset, records and null values."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"))

