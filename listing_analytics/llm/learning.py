"""Bounded training samples for models that are fitted on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents per class in a sample, and the characters taken of each at most.
SAMPLE_DOCS = 1000
SAMPLE_CHARS = 10_000
#: One document in so many is never learned from, by the CRC-32 of its id.
FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure a model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(docs: DataFrame, label: str, n: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> pd.DataFrame:
    """About ``n`` different texts for each value of ``label``, or all where there are fewer.

    A document is drawn when a hash of its id falls under the share that its label
    needs, so nothing is gathered but the sample: some ``n * chars`` characters
    per label, for labels with up to some hundred values. Of a text longer than
    ``chars`` a window is taken, at a place that a hash of the id decides.
    """
    rows = docs.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull() & F.col("text").isNotNull())
    rows = rows.select(F.col(label).alias("label"), F.xxhash64("doc_id").alias("draw"), window(chars))
    drawn = draw(rows, n).distinct().toPandas()
    return drawn.sort_values(["label", "draw", "text"], ignore_index=True)


def window(chars: int) -> Column:
    """``text``, or so many characters of a longer one from a place that a hash of the id decides."""
    places = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("window")), places).cast("int") + 1
    return F.substring("text", start, F.lit(chars)).alias("text")


def draw(rows: DataFrame, n: int) -> DataFrame:
    """About ``n`` of ``rows`` for each ``label``: those whose hash ``draw`` falls under the share that it needs."""
    shares = {value: n / count for value, count in rows.groupBy("label").count().collect()}
    if not shares:
        return rows.limit(0)
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("label")]
    return rows.where(F.shiftrightunsigned("draw", 11) / F.lit(2.0**53) < share)


def labelled_elsewhere(docs: DataFrame, labels: DataFrame, n: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> pd.DataFrame:
    """``labelled_sample`` for ``labels`` (doc_id, label) that lie in a table of their own, one for each document.

    Documents are drawn by their labels alone, so no text moves but those of the
    sample. Labels of missing or empty documents make it smaller.
    """
    rows = labels.where(~held_out(F.col("doc_id"))).select("label", "doc_id", F.xxhash64("doc_id").alias("draw"))
    # Some n rows for each label.
    drawn = docs.where("text is not null").select("doc_id", window(chars)).join(F.broadcast(draw(rows, n)), "doc_id")
    return drawn.select("label", "draw", "text").distinct().toPandas().sort_values(["label", "draw", "text"], ignore_index=True)
