"""Exact deduplication of documents that differ in white space at most.

Documents are grouped by a 128-bit hash of their text without white space, and
by that text itself, so the bytes are compared inside each hash group and a
collision splits the group. Of each group the longest original text stays, then
the smallest doc_id. Both aggregates combine copies in every scan task, so a
group that holds a third of all rows sends one row per task.

Defined results: a null text counts as empty, and all empty texts are one group.
Rows without a doc_id are grouped like others and stay only where no copy as
long has a doc_id. Rows repeating a doc_id and its text count each in
``group_size`` and share one verdict; ``drop_copies`` leaves one of them. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.storage import read

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def squeezed(text: Column) -> Column:
    """``text`` without white space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _preference(text: Column, doc_id: Column) -> Column:
    """Orders copies: the smallest is the one to keep."""
    return F.struct(-F.length(F.coalesce(text, F.lit(""))), doc_id.isNull(), doc_id.alias("doc_id"))


def find_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For each row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are read twice and shuffled once, for the comparison; the verdicts
    come back to the rows by digests alone.
    """
    texts = docs.select(
        "doc_id", squeezed(F.col("text")).alias("content"), _preference(F.col("text"), F.col("doc_id")).alias("preference")
    ).withColumns({"hash": content_hash(F.col("content")), "text_sha256": F.sha2("content", 256)})
    groups = (
        texts.groupBy("hash", "content", "text_sha256")
        .agg(F.count("*").alias("group_size"), F.min("preference").alias("best"))
        .where("group_size > 1")
        .select("hash", "text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"))
    )
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return (
        texts.drop("content", "preference")
        .join(groups, ["hash", "text_sha256"], "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``docs`` with one row of each group of copies, all columns unchanged."""
    rows = docs.select(
        F.struct("*").alias("document"),
        squeezed(F.col("text")).alias("content"),
        _preference(F.col("text"), F.col("doc_id")).alias("preference"),
    )
    return (
        rows.groupBy(content_hash(F.col("content")), "content")
        .agg(F.min_by("document", "preference").alias("document"))
        .select("document.*")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of exact deduplication on every document of the folder."""
    return find_copies(read(spark, folder, "documents"))
