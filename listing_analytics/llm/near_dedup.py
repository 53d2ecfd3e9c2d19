"""Near-duplicate documents by SetSketch, banding and exact verification.

A document is its set of distinct runs of five words. Two documents are linked
when their sets have a Jaccard similarity of at least 0.75; linked documents,
directly or over others, are one component, and its smallest doc_id stays.

1. Each set becomes a SetSketch: 128 registers, each the minimum of exponentially
   distributed hashes of all elements, rounded down to a power of 1.001 and
   truncated to 16 bits. Registers of alike sets are likely equal.
2. Documents with equal sets are one node from here on, however many they are.
3. Four registers are a band. Nodes that agree in one of 32 bands are in a bucket;
   a pair at the threshold misses all buckets once in about 200,000 times.
4. In each bucket all nodes are compared to the most central one, not to each other. First
   the joint likelihood of both sketches drops what cannot reach the threshold,
   then the full sets decide.
5. Components are formed. Nodes whose bucket still holds several components are
   compared across these, if they share one of their rarest shingles, which all
   linked sets do. So no link within a bucket is lost.

Defined results: a text of one to four words is one run. Null texts and texts
without a word have an empty set and are linked with nothing. Rows without a
doc_id take no part and have no component. Rows repeating a doc_id are judged by
their own texts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.llm.storage import read, stored
from listing_analytics.llm.words import chunks, gram_hashes, mix, word_hashes

SHINGLE_WORDS = 5
#: Least similarity, in hundredths.
SIMILARITY = 75
REGISTERS = 128
BAND_REGISTERS = 4
#: SetSketch's base and rate: registers are powers of the base, the rate is that of the exponentials.
SKETCH_BASE = 1.001
SKETCH_RATE = 20.0
#: A pair is dropped unread when its sketches are e**12 times likelier below the threshold.
LIKELIHOOD_MARGIN = 12.0
FACTORS = (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.StringArray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, before = word_hashes(texts)
    grams = gram_hashes(words, size)
    sets = []
    for start, end in zip(before[:-1], before[1:], strict=True):
        if 0 < end - start < size:
            sets.append(gram_hashes(words[start:end], int(end - start)))
        else:
            sets.append(np.unique(grams[start : max(start, end - size + 1)]))
    return sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each non-empty set, as rows of 16-bit numbers."""
    elements = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(x) for x in sets[:-1]])
    least, hashed = np.empty((REGISTERS, len(sets)), np.uint32), np.empty_like(elements)
    for factor, row in zip(FACTORS, least, strict=True):
        np.multiply(elements, factor, out=hashed)
        np.minimum.reduceat(hashed, starts, out=row)
    exponential = -np.log1p(-(least.T + 0.5) / 2.0**32) / SKETCH_RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SKETCH_BASE)), 0, 65535).astype("<u2")


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text"):
        sets = shingle_sets(part.column("text"))
        full = [x for x in sets if len(x)]
        rows = iter(sketches(full)) if full else iter([])
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                part.column("text_hash"),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets], pa.binary()),
                pa.array([next(rows).tobytes() if len(x) else None for x in sets], pa.binary()),
            ],
            ["doc_id", "text_hash", "n_shingles", "node", "sketch"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, "text"):
        sets = shingle_sets(part.column("text"))
        nodes = pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary())
        arrays = pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([nodes, arrays], ["node", "shingles"])


def may_link(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sketches ``a`` and ``b`` of sets with known sizes leave ``similarity`` possible.

    The numbers of registers that are greater in a, greater in b and equal have a
    joint likelihood for every similarity; the best one from the threshold up is
    held against the best one below.
    """
    greater, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    most = np.minimum(n_a / n_b, n_b / n_a)[:, None]

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (SKETCH_BASE - 1) / SKETCH_BASE) / np.log(SKETCH_BASE)

    def best(grid: np.ndarray) -> np.ndarray:
        j = np.minimum(grid[None, :], most)
        p, q = np.maximum(chance(u - (1 - u) * j), 1e-9), np.maximum(chance((1 - u) - u * j), 1e-9)
        equal = np.maximum(1 - p - q, 1e-9)
        return (greater * np.log(p) + less * np.log(q) + (REGISTERS - greater - less) * np.log(equal)).max(axis=1)

    high, low = np.linspace(similarity, 1, 26), np.linspace(0, similarity, 76)
    return (most[:, 0] >= similarity - 1e-9) & (best(high) >= best(low) - LIKELIHOOD_MARGIN)


def _linked_pairs(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, similarity: int) -> DataFrame:
    """Those of the distinct node pairs (a, b) that are linked, by their full sets."""

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        rows = [np.frombuffer(b"".join(x), "<u2").reshape(-1, REGISTERS) for x in (a, b)]
        return pd.Series(may_link(*rows, n_a.to_numpy(), n_b.to_numpy(), similarity / 100))

    def side(name: str) -> DataFrame:
        return nodes.select(*(F.col(x).alias(f"{x}_{name}") for x in ("node", "doc_id", "n_shingles", "sketch")))

    likely = stored(
        pairs.join(side("a"), "node_a")
        .join(side("b"), "node_b")
        .where(possible("sketch_a", "sketch_b", "n_shingles_a", "n_shingles_b"))
        .drop("sketch_a", "sketch_b"),
        "likely-pairs",
    )
    ends = [likely.select(F.col(f"doc_id_{x}").alias("doc_id"), F.col(f"node_{x}").alias("node")) for x in "ab"]
    return _verified(likely.select("node_a", "node_b"), _sets_of(docs, ends[0].union(ends[1])), similarity)


def _sets_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, shingles: the full sets of ``nodes``, each read from the document doc_id."""
    sets = (
        docs.join(nodes.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("text")
        .mapInArrow(_full_sets, "node binary, shingles array<long>")
        .join(nodes.select("node").distinct(), "node", "left_semi")
        .dropDuplicates(["node"])
    )
    return stored(sets, "full-sets")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The node pairs whose full sets reach ``similarity``."""
    for x in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(f"node_{x}"), F.col("shingles").alias(f"shingles_{x}")), f"node_{x}")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    enough = 100 * common >= similarity * (F.size("shingles_a") + F.size("shingles_b") - common)
    return pairs.where(enough).select("node_a", "node_b")


def _rare_sharers(sets: DataFrame, components: DataFrame, similarity: int) -> DataFrame:
    """Pairs of nodes in different components that may still be linked.

    A set can lack at most a quarter of its shingles in a linked one. So of the
    rarest quarter of its shingles, and one more, each of the two has one in
    common with the other. Common passages are not rare, so documents that share
    no more than those do not meet.
    """
    shingles = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("nodes")).where("nodes > 1")
    mine = Window.partitionBy("node")
    alone = F.col("n") - F.count("*").over(mine)
    place = alone + F.row_number().over(mine.orderBy("nodes", "shingle"))
    most = F.col("n") - F.ceil(F.col("n") * similarity / 100) + 1
    rare = (
        shingles.join(shared, "shingle")
        .withColumns({"place": place, "most": most})
        .where("place <= most")
        .join(components, "node")
        .select("shingle", "node", "n", "component", "place")
    )
    columns = ("node", "n", "component", "place")
    left, right = (rare.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in columns)) for x in "ab")
    # The rarest shingle they share comes early enough in both to leave room for all they must share.
    needed = F.ceil((F.col("n_a") + F.col("n_b")) * similarity / (100 + similarity))
    room = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 1
    apart = (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b"))
    return left.join(right, "shingle").where(apart & (room >= needed)).select("node_a", "node_b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """node, component: the least node reachable over the pairs (node_a, node_b).

    Every round points each node's greater neighbours, then the node and its
    lesser ones, to the least of them. Chains shorten by half or more, and a node
    with many neighbours is only ever grouped by an aggregate.
    """
    edges = links.select(F.greatest("node_a", "node_b").alias("u"), F.least("node_a", "node_b").alias("v"))
    edges, before = stored(edges.distinct(), "links"), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        far = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = far.groupBy("u").agg(F.min("v").alias("m"))
        near = far.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(near.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _buckets(banded: DataFrame) -> DataFrame:
    """band, key, node, centre: the buckets with two nodes or more, each with its most central node.

    Edited copies of one text resemble the text more than each other. The text
    has the registers that most copies have, so it is in the largest buckets.
    """
    sizes = banded.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    sized = stored(banded.join(sizes, ["band", "key"]), "sized-buckets")
    central = sized.groupBy("node").agg(F.sum("size").alias("central"))
    ranked = sized.join(central, "node")
    centres = ranked.groupBy("band", "key").agg(F.max(F.struct("central", "node")).alias("best"))
    return sized.join(centres, ["band", "key"]).select("band", "key", "node", F.col("best.node").alias("centre"))


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def find_near_copies(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """For each row of ``docs``: doc_id, n_shingles, component_id, kept and text_hash."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, text_hash long, n_shingles long, node binary, sketch binary"
    rows = stored(docs.withColumn("text_hash", _text_hash(F.col("text"))).mapInArrow(_sketched, schema), "sketches")
    nodes = (
        rows.where("doc_id is not null and node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    nodes = stored(nodes, "nodes")
    width = 2 * BAND_REGISTERS
    bands = F.array(*(F.substring("sketch", 1 + width * i, width) for i in range(REGISTERS // BAND_REGISTERS)))
    buckets = stored(_buckets(nodes.select("node", F.posexplode(bands).alias("band", "key"))), "buckets")
    to_centre = (
        buckets.where("node <> centre").select(F.least("centre", "node").alias("node_a"), F.greatest("centre", "node").alias("node_b")).distinct()
    )
    links = stored(_linked_pairs(to_centre, nodes, docs, similarity), "linked-pairs")
    groups = connected(links)

    # A bucket that is all one component, as nearly all are, has nothing left to compare.
    placed = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_buckets = (
        placed.groupBy("band", "key")
        .agg(F.min("component").alias("one"), F.max("component").alias("other"), F.count("*").alias("n"))
        .where("one < other and n > 2")
        .select("band", "key")
    )
    unsettled = placed.join(open_buckets, ["band", "key"], "left_semi").select("node", "component").distinct()
    unsettled = stored(unsettled.join(nodes.select("node", "doc_id"), "node"), "unsettled-nodes")
    sets = _sets_of(docs, unsettled)
    late = stored(_verified(_rare_sharers(sets, unsettled, similarity), sets, similarity), "late-pairs")
    if not late.isEmpty():
        groups = connected(links.union(late))

    members = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = members.join(least, "component").select("node", "component_id")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        rows.drop("sketch")
        .join(of_node, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            F.col("doc_id").eqNullSafe(component_id).alias("kept"),
            "text_hash",
        )
    )


def drop_near_copies(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` without the documents whose component keeps another; all columns unchanged."""
    dropped = find_near_copies(docs, similarity).where("not kept").select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("document"), "doc_id", _text_hash(F.col("text")).alias("text_hash"))
    return rows.join(dropped, ["doc_id", "text_hash"], "left_anti").select("document.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents of the folder."""
    return find_near_copies(read(spark, folder, "documents")).drop("text_hash")
