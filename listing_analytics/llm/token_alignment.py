"""Alignment of the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE file, B a sentencepiece model. Both spell a text as the
same bytes, so each token is an interval, and tokens are aligned by coalescing intervals:
all tokens of both are sorted by start, the running maximum of their ends is taken, and a
group closes where a start reaches it. Within a group, every pair of tokens that overlap
is linked.

How many documents hold a link between two ids tells how far they stand for the same.
Texts are worked through in blocks. Each block asks once for the number of documents of
every pair in it, however often it occurs there, so common pairs cost little, and the
answers return to the block.

Defined results: null and empty texts have no tokens, and neither have texts that one of
the tokenizers can't spell exactly, such as ones that hold sentencepiece's own mark for a
space. Rows that repeat a document count each. An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.llm.storage import read, stored
from listing_analytics.llm.tokens import tokenizer
from listing_analytics.llm.words import chunks
from listing_analytics.session import read_arrays_by_row

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Ids of B are below this, so a pair is one number.
B_IDS = 1 << 20
ENDINGS = (",", "|", ";")

ALIGNED = (
    "block long, doc_ids array<long>, n_a array<int>, n_b array<int>, n_groups array<int>, groups_sha256 array<string>, "
    "pairs array<long>, documents array<int>, link_counts array<int>, links array<int>, times array<int>"
)


@functools.lru_cache(maxsize=1)
def _pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A sentencepiece model and the bytes that each of its ids stands for."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelt = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        spelt.append(bytes([int(piece[3:-1], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode())
    return processor, spelt


@functools.lru_cache(maxsize=4)
def _names(size: int) -> np.ndarray:
    """Every id in decimal digits, before each of ENDINGS."""
    return np.array([f"{i}{end}" for end in ENDINGS for i in range(size)], object)


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two rows of tokens, given by their sizes, that cover the same bytes.

    Returns the group of each A token and each B token, and the A and B token of each link.
    """
    n_a = len(a_sizes)
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    starts, ends = np.concatenate([a_ends - a_sizes, b_ends - b_sizes]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(opens) - 1
    # The B tokens that overlap an A token follow each other, all in its group.
    first = np.searchsorted(b_ends, starts[:n_a], "right")
    counts = np.searchsorted(starts[n_a:], a_ends, "left") - first
    a_links = np.repeat(np.arange(n_a), counts)
    within = np.arange(len(a_links)) - np.repeat(np.cumsum(counts) - counts, counts)
    return groups[:n_a], groups[n_a:], a_links, first[a_links] + within


def _group_texts(a_ids, b_ids, a_groups, b_groups, texts) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2``; ``texts`` holds the text of each token of A, then of B."""
    sides = np.repeat([0, 1], [len(a_ids), len(b_ids)])
    key = np.concatenate([a_groups, b_groups]) * 2 + sides
    order = np.argsort(key, kind="stable")
    key, ids = key[order], np.concatenate([a_ids, b_ids])[order]
    ending = np.full(len(key), 2)
    ending[:-1] = np.where(key[1:] == key[:-1], 0, np.where(key[1:] // 2 == key[:-1] // 2, 1, 2))
    size = 1 << int(ids.max()).bit_length()
    words = _names(size)[ending * size + ids].tolist()
    bounds = np.cumsum(np.bincount(texts))
    return ["".join(words[a:b])[:-1] for a, b in zip([0, *bounds[:-1]], bounds, strict=True)]


def _align(doc_ids: pa.Array, texts: list[str], a_tokenizer, b_model) -> dict:
    """One row of ALIGNED but for its block."""
    processor, b_bytes = b_model
    found_a, found_b, held = [], [], []
    for i, (text, b) in enumerate(zip(texts, processor.encode(texts, num_threads=1), strict=True)):
        spelt = f" {text}".encode()
        if not text or b"".join([b_bytes[x] for x in b]) != spelt:
            continue
        a = a_tokenizer.ids(f" {text}", special=False)
        if b"".join([a_tokenizer.token_bytes[x] for x in a]) == spelt:
            found_a.append(a)
            found_b.append(b)
            held.append(i)
    n = len(texts)
    row = {"doc_ids": doc_ids, **{k: np.zeros(n, np.int32) for k in ("n_a", "n_b", "n_groups", "link_counts")}}
    hashes = [""] * n
    pairs, documents, links, times = np.zeros((4, 0), np.int64)
    if held:
        row["n_a"][held], row["n_b"][held] = [len(x) for x in found_a], [len(x) for x in found_b]
        a_ids, b_ids = np.concatenate(found_a), np.concatenate(found_b)
        a_texts, b_texts = (np.repeat(np.arange(len(held)), row[k][held]) for k in ("n_a", "n_b"))
        a_sizes = np.array([len(a_tokenizer.token_bytes[x]) for x in a_ids.tolist()])
        b_sizes = np.array([len(b_bytes[x]) for x in b_ids.tolist()])
        a_groups, b_groups, a_links, b_links = coalesce(a_sizes, b_sizes)
        firsts = np.unique(a_groups, return_index=True)[1]
        row["n_groups"][held] = np.bincount(a_texts[firsts], minlength=len(held))
        named = _group_texts(a_ids, b_ids, a_groups, b_groups, np.concatenate([a_texts, b_texts]))
        for i, name in zip(held, named, strict=True):
            hashes[i] = hashlib.sha256(name.encode()).hexdigest()
        pairs, which = np.unique(a_ids[a_links] * B_IDS + b_ids[b_links], return_inverse=True)
        keys, times = np.unique(a_texts[a_links] * len(pairs) + which, return_counts=True)
        in_text, links = np.divmod(keys, len(pairs))
        row["link_counts"][held] = np.bincount(in_text, minlength=len(held))
        documents = np.bincount(links, minlength=len(pairs))
    return row | {"groups_sha256": hashes, "pairs": pairs, "documents": documents, "links": links, "times": times}


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Blocks of texts with the tokens, groups and links of each, as ALIGNED.

    ``links`` are places in ``pairs``, a different one for each of the ``link_counts``
    links of a text, which occur ``times`` often there. ``documents`` counts the texts
    of the block that hold a pair. The files are read on the driver.
    """
    contents = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = docs.sparkSession.sparkContext.broadcast(contents)
    types = {x.split()[0]: x.split()[1] for x in ALIGNED.split(", ")}
    arrow = {"array<long>": pa.int64(), "array<int>": pa.int32(), "array<string>": pa.string()}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_tokenizer, b_model = tokenizer(files.value[0]), _pieces(files.value[1])
        block = TaskContext.get().partitionId() << 32
        for part in chunks(batches, "text"):
            row = _align(part.column("doc_id"), part.column("text").to_pylist(), a_tokenizer, b_model)
            columns = [pa.array([block])]
            for name in list(types)[1:]:
                values = pa.array(row[name]).cast(arrow[types[name]])
                columns.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
            yield pa.RecordBatch.from_arrays(columns, list(types))
            block += 1

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(align, ALIGNED)


def pair_documents(aligned: DataFrame) -> DataFrame:
    """Every linked pair of ids: pair, the number of ``documents`` that hold it, and whether no pair of its A id has more (``best``)."""
    pairs = aligned.select(F.explode(F.arrays_zip("pairs", "documents")).alias("x")).groupBy(F.col("x.pairs").alias("pair"))
    counts = pairs.agg(F.sum("x.documents").alias("documents"))
    of_a = Window.partitionBy(F.floor(F.col("pair") / B_IDS))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(of_a))


def link_counts(aligned: DataFrame) -> DataFrame:
    """For every text of ``aligned``, a stored table: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    n_best counts the links whose pair is in as many documents as any of its A id;
    count_sum adds up these numbers of documents over all links.
    """
    asked = aligned.select("block", F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(pair_documents(aligned), "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("place", "documents", "best"))).alias("answers")
    )
    answers = answers.select("block", F.col("answers.documents").alias("pair_documents"), F.col("answers.best").alias("best"))
    kept = ["doc_ids", "n_a", "n_b", "n_groups", "groups_sha256", "link_counts", "links", "times"]
    fields = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values for name in batch.schema.names}
                bounds = np.concatenate([[0], np.cumsum(row["link_counts"].to_numpy())])
                links, times = row["links"].to_numpy(), row["times"].to_numpy().astype(np.int64)
                sums = [times]
                if row["best"] is not None:
                    sums += [times * row[k].to_numpy(zero_copy_only=False)[links] for k in ("best", "pair_documents")]
                else:
                    sums += [times, times]
                totals = [np.concatenate([[0], np.cumsum(x)]) for x in sums]
                columns = [row["doc_ids"], *(row[k].cast(pa.int64()) for k in ("n_a", "n_b", "n_groups"))]
                columns += [pa.array(t[bounds[1:]] - t[bounds[:-1]]) for t in totals]
                yield pa.RecordBatch.from_arrays([*columns, row["groups_sha256"]], fields)

    # A block without any link gets no answer.
    joined = aligned.select("block", *kept).join(answers, "block", "left").drop("block")
    schema = ", ".join(f"{x} {'string' if x == 'groups_sha256' else 'long'}" for x in fields)
    return joined.mapInArrow(count, schema)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of every document of the folder."""
    read_arrays_by_row(spark)
    files = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in (BYTE_LEVEL_FILE, PIECE_FILE))
    return link_counts(stored(align_tokens(read(spark, folder, "documents"), *files), "aligned-tokens"))
