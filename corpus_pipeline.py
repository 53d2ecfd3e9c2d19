"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept, and its result is
written as Parquet before the next one reads it. All stages but the last return
the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.llm.exact_dedup import drop_copies
from listing_analytics.llm.language_id import keep_known_languages
from listing_analytics.llm.mixing import mix_sources, temperature_weights
from listing_analytics.llm.near_dedup import drop_near_copies
from listing_analytics.llm.packing import TOKENIZER_FILE, pack_documents
from listing_analytics.llm.storage import read, stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read like none of the corpus's languages."""
    return keep_known_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents equal but for white space."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents that share most of their wording."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that small sources gain weight."""
    return mix_sources(docs, temperature_weights(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), with_ids=True)


STAGES = [
    ("known_languages", known_languages),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("mixed", mixed),
    ("packed", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
