"""Hand-kept reference files (seeds), read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.schemas import LOOKUP


def read_item_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The id-to-name seed from a CSV file with a header row.

    Types come from the declared schema, not from inference; white space
    inside names is kept as written, since the name checks look for it.
    """
    return (
        spark.read.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(LOOKUP)
        .csv(path)
    )
