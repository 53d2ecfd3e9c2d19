"""Exact top-k search by inner product, accumulating term by term.

Vectors are sparse rows of integer weights, one term per component. Candidates
lie in blocks of bounded size, each an index with the postings of every term. A
query row adds, for each of its terms, the weighted postings to an array with a
score for every candidate of the block. The k best of the block are taken by
partition, and the blocks' results are merged by rank. All queries meet all
candidates, so nothing is approximated.

Defined results: vectors that are null or hold null or non-finite components
take no part. Rows that repeat a vec_id count once, with the greatest of their
vectors. Missing components of shorter vectors are zero. Ties go to the smaller
vec_id. With fewer candidates than k, all are returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.llm.storage import read

TOP = 20
SCALE = 64
QUERY_STEP = 20
CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 4_096
#: A term with postings for more than this share of a block is kept as a full column.
DENSE_SHARE = 0.1


def integer_weights(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) for each component x; null for unusable vectors."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pd.Series) -> np.ndarray:
    out = np.zeros((len(rows), max(map(len, rows))), np.int64)
    for line, row in zip(out, rows, strict=True):
        line[: len(row)] = row
    return out


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates of one block for every query; ``ids`` ascend."""
    terms = min(queries.shape[1], candidates.shape[1])
    greatest = int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0)) * terms
    kind = np.int32 if greatest < 2**31 else np.int64
    queries, candidates = queries.astype(kind), candidates.astype(kind)
    postings = []
    for column in candidates.T[:terms]:
        at = np.flatnonzero(column)
        postings.append((slice(None), column.copy()) if len(at) > DENSE_SHARE * len(ids) else (at, column[at]))
    found = []
    for query_id, query in zip(query_ids, queries, strict=True):
        scores = np.zeros(len(ids), kind)
        for term in np.flatnonzero(query[:terms]):
            at, weights = postings[term]
            scores[at] += query[term] * weights
        others = np.flatnonzero(ids != query_id)
        own = scores[others]
        if len(own) > k:
            least = np.partition(own, len(own) - k)[len(own) - k]
            above, equal = np.flatnonzero(own > least), np.flatnonzero(own == least)
            best = np.concatenate([above, equal[: k - len(above)]])
        else:
            best = np.arange(len(own))
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[others[best]], "score": own[best].astype(np.int64)}))
    return pd.concat(found)


def search(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """query_id, rank, vec_id, score: for each query the ``k`` vectors of greatest inner product.

    Both tables have vec_id and ``weights``, an array of integers. A query is not
    its own result.
    """

    def blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = rows.where("vec_id is not null and weights is not null").groupBy("vec_id").agg(F.max("weights").alias("weights"))
        n = max(1, -(-rows.count() // size))
        return rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")), n

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    (left, n_left), (right, n_right) = blocks(queries, QUERY_BLOCK), blocks(vectors, CANDIDATE_BLOCK)
    left = left.withColumnRenamed("block", "query_block").withColumn("block", every(n_right))
    right = right.withColumn("query_block", every(n_left))

    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        candidates = candidates.sort_values("vec_id")
        return best_of_block(
            queries["vec_id"].to_numpy(), _matrix(queries["weights"]), candidates["vec_id"].to_numpy(), _matrix(candidates["weights"]), k
        )

    keys = ["block", "query_block"]
    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors of the folder."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").cast("long"), integer_weights(F.col("embedding")).alias("weights"))
    return search(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
