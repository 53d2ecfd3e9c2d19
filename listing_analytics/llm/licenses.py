"""Licence notices in documents, found by diagonal voting.

Notices are templates of known wording. Every word pair of every document is
hashed and joined to the places of equal pairs in the templates. A match votes
for its diagonal, the document's word less the template's: the words of a true
notice share one. Votes are counted by diagonal, diagonals a few words apart are
merged, which bridges a word left out or put in, and a span counts when enough different
pairs of the template stand near the places that its start gives them. A short phrase needs every pair on one diagonal, so
its words stand consecutively.

Defined results: null texts are empty and have no word. Equal rows are judged
each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.llm.storage import read
from listing_analytics.llm.words import ALPHANUMERIC, chunks, gram_hashes, word_hashes

#: Short phrases that count at every place where they stand, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Wording of common notices, in part; small changes are allowed.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "this is free and unencumbered software released into the public domain": "public-domain",
}
GRAM = 2
#: Diagonals this near to the last one belong to the same span.
MERGE_WORDS = 2
#: Words by which a pair may stand off the span's start, as a share of the notice's pairs.
DRIFT = 0.5
#: Least share of a notice's pairs that must be found.
COVERAGE = 0.75


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of each template: its hash and place, the template's label and number of pairs.

    A row with a null template stands for documents themselves and matches the
    hash 0, which marks them.
    """
    rows = [(0, None, None, None, None, None)]
    for exact, templates in ((True, phrases), (False, notices)):
        for text, label in templates.items():
            words, _ = word_hashes(pa.array([text]), ALPHANUMERIC)
            grams = gram_hashes(words, GRAM).view(np.int64).tolist()
            rows += [(gram, text, label, exact, at, len(grams)) for at, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "hash long, template string, label string, exact boolean, at long, pairs long")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every document a row with hash 0 and its number of words, and a row for every word pair."""
    for part in chunks(batches, "text"):
        words, before = word_hashes(part.column("text"), ALPHANUMERIC)
        counts, rows = np.diff(before), part.column("row").to_numpy()
        grams = gram_hashes(words, GRAM)
        text = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(words)) - before[text]
        inside = np.flatnonzero(text[:-1] == text[1:]) if len(words) > 1 else np.zeros(0, int)
        ids = pa.concat_arrays([part.column("doc_id"), pa.nulls(len(inside), pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([rows, rows[text[inside]]])),
                ids,
                pa.array(np.concatenate([counts, place[inside]])),
                pa.array(np.concatenate([np.zeros(len(counts), np.uint64), grams[inside]]).view(np.int64)),
            ],
            ["row", "doc_id", "place", "hash"],
        )


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """For each row of ``docs``: doc_id, n_words and ``spans``.

    A span has the template's ``label``, whether it is ``exact``, the ``start``
    word and the ``coverage``, the share of the template's pairs found.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    # The templates are constants, a few hundred rows.
    votes = rows.mapInArrow(_pairs, "row long, doc_id long, place long, hash long").join(
        F.broadcast(template_pairs(docs.sparkSession, phrases, notices)), "hash"
    )
    template = ["row", "template", "label", "exact", "pairs"]
    by_diagonal = votes.groupBy(*template, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("places"), F.max("doc_id").alias("doc_id"), F.max("place").alias("place")
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MERGE_WORDS, F.lit(True)) | F.col("exact")
    # The diagonal with most votes is where the notice starts.
    in_span = Window.partitionBy("row", "template", "span")
    start = F.min_by("diagonal", F.struct(-F.size("places"), "diagonal")).over(in_span)
    near = F.coalesce(F.abs(F.col("diagonal") - F.col("start")) <= F.col("pairs") * DRIFT, F.lit(True))
    # A span is verified by the different places of the template found in order: repeats of
    # one word pair are one place, and words far from where the notice has them don't count.
    spans = (
        by_diagonal.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .withColumn("start", start)
        .select("*", F.explode_outer(F.when(near, F.col("places"))).alias("at"))
        .groupBy(*template, "span")
        .agg(
            F.size(F.collect_set("at")).alias("found"),
            F.max("start").alias("start"),
            F.max("doc_id").alias("doc_id"),
            F.max("place").alias("place"),
        )
        .withColumn("coverage", F.col("found") / F.col("pairs"))
    )
    is_doc = F.col("template").isNull()
    found = F.when(
        ~is_doc & (F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(COVERAGE)),
        F.struct("label", "exact", "start", "coverage"),
    )
    return spans.groupBy("row").agg(
        F.max(F.when(is_doc, F.col("doc_id"))).alias("doc_id"),
        F.max(F.when(is_doc, F.col("place"))).alias("n_words"),
        F.collect_list(found).alias("spans"),
    ).drop("row")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document of the folder, as counts, places and labels."""
    base = F.filter("spans", lambda x: x["exact"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")

    starts = F.transform(base, lambda x: x["start"])
    return find_notices(read(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda x: x["coverage"])), F.lit(0.0)).alias("score"),
    )
