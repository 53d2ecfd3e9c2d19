"""Reading the pipeline's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.schemas import TABLE_SCHEMAS


# A table of documents can be one large row group. A vectored read takes native memory of that
# size besides the heap, and the reading thread keeps it; a plain read goes through small buffers.
READ_OPTIONS = {"poll_payloads": {"parquet.hadoop.vectored.io.enabled": "false"}}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    The explicit schema keeps types stable whatever the writer inferred, and
    lets Parquet prune columns and push filters into the scan.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.options(**READ_OPTIONS.get(name, {})).parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.folder, name)
        return self._read[name]
