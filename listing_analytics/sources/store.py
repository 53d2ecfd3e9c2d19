"""Stored tables: the listing history and the mart, as Parquet folders.

Both are partitioned by UTC snapshot date, with rows sorted by snapshot and
item inside each file, so a filter on time prunes whole days and skips row
groups within a day. A refreshed day is replaced on its own with dynamic
partition overwrite; other days are never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_analytics.schemas import LISTING, LISTING_COLUMNS, MART_COLUMNS

DATE_COL = "snapshot_date"
PARTITIONS = [DATE_COL]

# Lineage kept beside the listing columns: the document and poll that
# supplied an ingested row (NULL for rows of a seeded history).
LINEAGE = [("payload_id", "bigint"), ("fetched_at", "timestamp")]

_DATE_FIELD = T.StructField(DATE_COL, T.DateType())

LISTING_STORE = T.StructType(
    [LISTING[c] for c in LISTING_COLUMNS]
    + [T.StructField("payload_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
    + [_DATE_FIELD]
)

MART_STORE = T.StructType(
    [
        T.StructField("item_id", T.IntegerType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("snapshot_timestamp", T.TimestampType()),
        T.StructField("min_price_gold", T.DecimalType(19, 4)),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("listing_count", T.LongType()),
        T.StructField("price_stddev", T.DoubleType()),
        T.StructField("price_cv", T.DoubleType()),
        _DATE_FIELD,
    ]
)

# How documents are written. One row can hold a hundred thousand listings, and by default a
# writer looks at its size only after 100 rows, so that a whole file would wait in memory.
DOCUMENT_FILES = {
    "parquet.block.size": 16 << 20,
    "parquet.block.size.row.check.min": 1,
    "parquet.page.size.row.check.min": 1,
}

LISTING_STORE_COLUMNS = [*LISTING_COLUMNS, *[c for c, _ in LINEAGE]]


def with_date(df: DataFrame) -> DataFrame:
    """Add the date partition column of ``snapshot_timestamp``."""
    return df.withColumn(DATE_COL, F.to_date("snapshot_timestamp"))


def _write(df: DataFrame, path: str, mode: str, spread: bool = False, replaced: str = "dynamic") -> None:
    # ``spread``: a bulk load is range-partitioned on (snapshot, item) so each
    # task writes a contiguous run of snapshots and a very large snapshot is
    # split by item range. Small writes (one batch, a few refreshed days)
    # are written as they are, one file per task and day.
    out = with_date(df)
    if spread:
        out = out.repartitionByRange("snapshot_timestamp", "item_id")
    (
        out.sortWithinPartitions(DATE_COL, "snapshot_timestamp", "item_id")
        .write.mode(mode)
        .option("partitionOverwriteMode", replaced)
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def create_listing_store(history: DataFrame, path: str) -> None:
    """Write an existing listing history as a new store at ``path``."""
    lineage = [F.lit(None).cast(t).alias(c) for c, t in LINEAGE]
    _write(history.select(*LISTING_COLUMNS, *lineage), path, "errorifexists", spread=True)


def ensure_listing_store(spark: SparkSession, path: str) -> None:
    """Make an empty store at ``path`` unless there is one."""
    spark.createDataFrame([], T.StructType(LISTING_STORE.fields[:-1])).write.mode("ignore").parquet(path)


def append_listings(rows: DataFrame, path: str) -> None:
    """Append rows to the listing store; new files only, old rows untouched."""
    _write(rows.select(*LISTING_STORE_COLUMNS), path, "append")


def append_missing(rows: DataFrame, path: str) -> None:
    """Append those of ``rows`` that the table at ``path`` does not hold yet."""
    rows.limit(0).write.mode("ignore").parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    rows.subtract(stored).write.mode("append").parquet(path)


def overwrite_listing_days(rows: DataFrame, path: str) -> None:
    """Replace the days present in ``rows`` with exactly ``rows``."""
    _write(rows.select(*LISTING_STORE_COLUMNS), path, "overwrite")


def partition_path(path: str, snapshot_date) -> str:
    """Folder of one day's partition below a stored table."""
    return f"{path}/{DATE_COL}={snapshot_date}"


def clear_days(spark: SparkSession, path: str, days: DataFrame, schema: T.StructType) -> None:
    """Replace the given days' partitions with empty ones.

    A partitioned overwrite leaves alone a day it has no rows for, so a day
    whose rows all went away is overwritten here with an empty file.
    ``days`` holds the few days one refresh emptied; their values are
    gathered on the driver to name the folders.
    """
    data_fields = [f for f in schema.fields if f.name not in PARTITIONS]
    empty = spark.createDataFrame([], T.StructType(data_fields))
    for row in days.select(DATE_COL).distinct().collect():
        empty.write.mode("overwrite").parquet(partition_path(path, row[DATE_COL]))


def read_store(spark: SparkSession, path: str, schema: T.StructType = LISTING_STORE) -> DataFrame:
    """All rows of a stored table, partition column included.

    The declared schema is used, so an empty store reads as no rows.
    """
    return spark.read.schema(schema).parquet(path)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """The listing store with the listing table's columns."""
    return read_store(spark, path).select(*LISTING_COLUMNS)


def write_mart(mart: DataFrame, path: str, columns: Sequence[str] = MART_COLUMNS) -> None:
    """Write the whole mart as a table (a new folder, or every day replaced)."""
    _write(mart.select(*columns), path, "overwrite", replaced="static")


def overwrite_mart_days(mart: DataFrame, path: str) -> None:
    """Replace the days present in ``mart`` with exactly its rows; other days
    stay as they are (dynamic partition overwrite)."""
    _write(mart.select(*MART_COLUMNS), path, "overwrite")


def read_mart_store(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, MART_STORE)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    return read_mart_store(spark, path).select(*MART_COLUMNS)
