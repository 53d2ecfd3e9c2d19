"""Merging of the small files that hourly runs leave in a stored table.

The table is one of the catalogue, partitioned by snapshot date. A day with several
small files is written again, to a folder of its own, as files of about the target size,
and then its partition is pointed there. That is one step for the catalogue: a query
planned before reads the old files to its end, the next one reads the new files, and
both see every row once. Old files are left for whoever cleans up the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics import session as sess
from listing_analytics.sources.store import DATE_COL

TARGET_BYTES = 128 << 20
#: Merged files compress better than estimated, so some days take a second pass; none should need more.
PASSES = 4


def register_days(spark: SparkSession, name: str, path: str) -> None:
    """Make the partitioned Parquet files at ``path`` the catalogue's table ``name``."""
    fields = spark.read.parquet(path).schema.fields
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({DATE_COL}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def day_files(spark: SparkSession, name: str) -> DataFrame:
    """Every data file of table ``name``: its day, path, bytes and rows. Reads no column."""
    file = F.col("_metadata")
    return (
        spark.table(name)
        .groupBy(DATE_COL, file.file_path.alias("path"), file.file_size.alias("bytes"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def merge_plan(files: DataFrame, target_bytes: int) -> DataFrame:
    """For each file of a day to merge: where its rows start in the day, in bytes, and the day's share of new files.

    A day is merged when two or more of its files are smaller than half the target.
    It gets as many files as its bytes fill, each of one to two targets.
    """
    in_day = Window.partitionBy(DATE_COL)
    before = in_day.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("bytes").over(in_day)
    days = files.select(
        "*",
        F.count_if(F.col("bytes") < target_bytes / 2).over(in_day).alias("small"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"),
        total.alias("day_bytes"),
        F.greatest(F.floor(total / target_bytes), F.lit(1)).cast("int").alias("new_files"),
    ).where("small >= 2")
    per_day = days.groupBy(DATE_COL).agg(F.max("new_files").alias("n"))
    earlier = Window.orderBy(DATE_COL).rowsBetween(Window.unboundedPreceding, -1)
    first = per_day.select(DATE_COL, F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("int").alias("first_file"))
    return days.join(first, DATE_COL)


def compact_days(spark: SparkSession, name: str, target_bytes: int = TARGET_BYTES) -> None:
    """Merge the small files of every day of table ``name``. Days in order stay as they are."""
    for _ in range(PASSES):
        # One row per file: kept here, since both the plan and the rewrite need it.
        plan = merge_plan(day_files(spark, name), target_bytes)
        listed = sess.new_work_dir(spark, "merge-plan")
        plan.write.parquet(listed)
        plan = spark.read.schema(plan.schema).parquet(listed)
        count = plan.agg(F.max(F.col("first_file") + F.col("new_files"))).first()[0]
        if count is None:
            return
        rows = spark.table(name)
        place = rows.select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))
        # A row's place in its day, in bytes, decides its file: rows of one snapshot stay together.
        at = F.col("start") + F.col("row") * F.col("bytes") / F.col("n_rows")
        file = F.least(F.floor(at * F.col("new_files") / F.col("day_bytes")), F.col("new_files") - 1)
        merged = place.join(plan.drop(DATE_COL, "small"), "path").withColumn("file", (F.col("first_file") + file).cast("int"))
        folder = sess.new_work_dir(spark, "merged-days")
        (
            merged.repartitionById(count, "file")
            .select(*rows.columns)
            .sortWithinPartitions(DATE_COL, "snapshot_timestamp", "item_id")
            .write.partitionBy(DATE_COL)
            .parquet(folder)
        )
        for row in plan.select(DATE_COL).distinct().collect():
            day = row[DATE_COL]
            spark.sql(f"ALTER TABLE {name} PARTITION ({DATE_COL} = DATE'{day}') SET LOCATION '{folder}/{DATE_COL}={day}'")


def compaction_report(spark: SparkSession, name: str, before: DataFrame) -> DataFrame:
    """Files and contents of every day of table ``name``; ``before`` holds its ``day_files`` from before the merge."""
    after = day_files(spark, name).groupBy(DATE_COL).agg(F.count("path").alias("files_after"), F.sum("bytes").alias("bytes_after"))
    rows = spark.table(name).groupBy(DATE_COL).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *(F.sum(F.col(c).cast("decimal(28,0)")).cast("decimal(38,0)").alias(a) for c, a in (("quantity", "quantity_sum"), ("unit_price", "price_sum"))),
    )
    was = before.groupBy(DATE_COL).agg(F.count("path").alias("files_before"))
    return rows.join(after, DATE_COL).join(was, DATE_COL).select(
        F.col(DATE_COL).alias("day"), "files_before", "files_after", "bytes_after", "n_rows", "quantity_sum", "price_sum"
    )
