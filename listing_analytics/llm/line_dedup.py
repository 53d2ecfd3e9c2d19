"""Removal of lines that recur across documents.

Lines are exploded, normalised (white space at both ends stripped, A-Z
lower-cased) and hashed to 128 bits. Keys of at least ``min_chars`` code points
found in at least ``min_docs`` documents lose their lines everywhere except in
the document with the largest doc_id that holds them. The other lines return to
their text in their old order.

Defined results: a null or empty text is one empty line. Rows without a doc_id
count for no key and lose no line. Rows that share a doc_id count as one
document and are each cleaned. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.storage import read, stored

MIN_CHARS = 40
MIN_DOCS = 5
RESULT = "text string, n_lines long, n_dropped long"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The hash of a line's key, or None where the key is too short to count.

    ``bytes`` methods treat exactly the six ASCII white-space characters as
    space and change the case of ASCII letters alone.
    """
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct long line: doc_id, hash."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, hashes = [], []
                part = batch.slice(at, 500)
                texts = part.column(1).cast(pa.binary())
                for doc_id, text in zip(part.column(0).to_pylist(), texts, strict=True):
                    found = {line_key(x, min_chars) for x in text.as_py().split(b"\n")} - {None}
                    ids += [doc_id] * len(found)
                    hashes += found
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.binary())], ["doc_id", "hash"])

    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(explode, "doc_id long, hash binary")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """doc_id, the cleaned text, n_lines before and n_dropped for each row of ``docs``."""
    lines = stored(_long_lines(docs, min_chars), "document-lines")
    repeated = (
        lines.groupBy("hash")
        .agg(F.countDistinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        .where(F.col("n_docs") >= min_docs)
    )
    drops = (
        lines.join(repeated, "hash")
        .where("doc_id < last_doc")
        .groupBy("doc_id")
        .agg(F.collect_set("hash").alias("drops"))
    )

    @F.pandas_udf(RESULT)
    def clean(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, drops, strict=True):
            if text is None:
                rows.append((None, None, None))
                continue
            lines, drop = text.encode().split(b"\n"), set(drop)
            left = [x for x in lines if line_key(x, min_chars) not in drop]
            rows.append((b"\n".join(left).decode(), len(lines), len(lines) - len(left)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    text = F.coalesce("text", F.lit(""))
    hit = F.col("drops").isNotNull()
    untouched = F.struct(
        text.alias("text"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_dropped"),
    )
    return (
        docs.select(F.col("doc_id"), "text")
        .join(drops, "doc_id", "left")
        # Texts that lose nothing stay out of Python.
        .withColumn("cleaned", clean(F.when(hit, text), "drops"))
        .select("doc_id", F.when(hit, F.col("cleaned")).otherwise(untouched).alias("result"))
        .select("doc_id", "result.*")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What line deduplication leaves of every document of the folder."""
    cleaned = drop_repeated_lines(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
