"""Landed poll responses as text files.

A response is a text; when it was polled, when it landed and its Last-Modified header
are not part of it. They are kept beside it, in the names of the folders around its file::

    fetched_at=<time>/landed_at=<time>/last_modified=<header>/payload_id=<id>/<file>

Two formats are read. A JSON document holds the array of a response's listings. A line
file holds one listing per line; its parts can be read by several tasks at once, so a
poll of any size can land as one file. Such a poll has no folder for payload_id.

Broken text never raises an error. It is marked, so that the ingest can reject the whole
poll it belongs to; fields that the schemas don't name are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from listing_analytics.functions import timefmt
from listing_analytics.schemas import AUCTION, PAYLOAD

CORRUPT = "corrupt_text"
BESIDE = [PAYLOAD["fetched_at"], PAYLOAD["landed_at"], PAYLOAD["last_modified"]]
RESPONSE = T.StructType([PAYLOAD["auctions"], T.StructField(CORRUPT, T.StringType()), *BESIDE, PAYLOAD["payload_id"]])
LISTING_OF_LINE = T.StructType([*AUCTION.fields, T.StructField(CORRUPT, T.StringType())])
LINE = T.StructType([T.StructField("value", T.StringType()), *BESIDE])


def read_responses(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """JSON responses below ``path`` as documents, with ``broken`` set where the text isn't what the schema asks for.

    ``reader`` is ``spark.read`` or ``spark.readStream``; both give the same rows.
    A broken document keeps none of its listings, not even the legible ones.
    """
    docs = (
        reader.schema(RESPONSE)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
    )
    broken = F.col(CORRUPT).isNotNull()
    listings = F.when(~broken, F.col("auctions")).alias("auctions")
    return docs.select(*(c for c in PAYLOAD.fieldNames() if c != "auctions"), listings, broken.alias("broken"))


def read_listing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Listings of line files below ``path``, one row per line, as ``payloads.exploded`` gives them, with ``broken``.

    Long files are split over tasks. ``pos`` is the place of a line: where its part of
    the file starts, then its order there. A poll is one document, numbered by its time.
    """
    lines = spark.read.schema(LINE).text(path)
    parsed = F.from_json("value", LISTING_OF_LINE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    rows = lines.select(
        *(f.name for f in BESIDE),
        F.struct(F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("line")).alias("pos"),
        F.trim("value").alias("value"),
        parsed.alias("a"),
    )
    # The parser also takes an array, or text after the object's end.
    whole = F.col("value").startswith("{") & F.col("value").endswith("}") & F.col(f"a.{CORRUPT}").isNull()
    return rows.select(
        F.unix_micros("fetched_at").alias("payload_id"),
        "fetched_at",
        "landed_at",
        "last_modified",
        "pos",
        F.col("a.id").alias("auction_id"),
        F.col("a.item.id").alias("item_id"),
        F.col("a.quantity").alias("quantity"),
        F.col("a.unit_price").alias("unit_price"),
        F.col("a.time_left").alias("time_left"),
        F.col("a.item.id").isNull().alias("item_missing"),
        (~whole).alias("broken"),
    )


def line_documents(lines: DataFrame) -> DataFrame:
    """One row per poll of ``read_listing_lines``, as ``payloads.documents`` gives them, without the first listing."""
    docs = lines.groupBy("payload_id", "fetched_at", "landed_at", "last_modified").agg(
        F.count(F.lit(1)).alias("n_listings"), F.max("broken").alias("broken")
    )
    return docs.withColumns(
        {
            "header_status": timefmt.header_status("last_modified"),
            "snapshot_timestamp": timefmt.snapshot_time("last_modified", "fetched_at"),
        }
    )
