"""Packing tokenised documents into as few training sequences as possible.

A document is its token ids and a closing separator. Only documents longer than
a sequence are cut, into full sequences and a first piece with the rest. The
histogram of piece lengths, which has at most ``capacity`` bars however large the
corpus, is packed by a configuration linear program: a configuration is a set
of lengths that fit one sequence, and the program asks for the fewest
configurations that cover the histogram. Multiplicative weights solve it. Each
length has a price; a knapsack dynamic program finds the dearest configurations
at these prices; they take a part of what is left, in whole copies, which rounds
the solution on the way; lengths left behind grow dearer. What no whole copy of a
configuration covers in the end is placed by best fit, longest first. Spark then ranks the
pieces of each length and looks up the place of every rank.

Defined results: a null text is an empty document and holds the separator alone.
Rows that repeat a document are packed each. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.llm.storage import read, stored
from listing_analytics.llm.tokens import tokenizer as tokenizer_of

CAPACITY = 2048
SEPARATOR = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces of one length are ranked in so many groups, so that a very common length
#: is no single task's work.
RANK_GROUPS = 256
#: Price rounds of the linear program, the share of the rest that a round may take, and how fast prices move.
ROUNDS = 400
#: Rounds without a piece placed, while prices move on, before the program ends.
PATIENCE = 20
TAKE = 0.5
RATE = 0.05


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document with ``n`` tokens."""
    first = n if n <= capacity else n % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, n, capacity)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 and ids of every piece of ``docs``.

    ``tokenizer`` is the path of a tokenizer file on the driver, which hands it to the tasks.
    """
    with open(tokenizer, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_of(vocabulary.value)
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, text in zip(part.column(0), part.column(1), strict=True):
                    ids = np.array([*encoder.ids(text.as_py() or ""), SEPARATOR], "<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                        data = ids[start : start + length].tobytes()
                        rows.append((doc_id.as_py(), piece, start, length, zlib.crc32(data), data))
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def _knapsack(prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each room, the length to take first for the greatest total price; 0 where nothing fits."""
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        totals = best[room - 1 :: -1][:room] + prices[1 : room + 1]
        k = int(totals.argmax())
        # A length without price is not on offer.
        best[room], first[room] = (totals[k], k + 1) if prices[k + 1] > 0 else (best[room - 1], 0)
        if first[room] == 0 and best[room] > 0:
            first[room] = -1  # the best for one token less
    return first


def _configuration(first: np.ndarray, room: int) -> list[int]:
    lengths = []
    while room > 0 and first[room]:
        if first[room] < 0:
            room -= 1
            continue
        lengths.append(int(first[room]))
        room -= lengths[-1]
    return lengths


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Place every piece in ``left``, longest first, where the least room stays."""
    by_room: dict[int, list[Counter]] = {}
    rooms, bins = 0, []  # rooms: bit r is set while a sequence has room r
    for length in range(len(left) - 1, 0, -1):
        for _ in range(left[length]):
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                content = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, content = capacity, Counter()
                bins.append(content)
            content[length] += 1
            if room > length:
                by_room.setdefault(room - length, []).append(content)
                rooms |= 1 << (room - length)
    return [(content, 1) for content in bins]


def solve(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[Counter, int]]:
    """Configurations and their numbers of copies that cover ``histogram`` exactly.

    ``histogram[l]`` is the number of pieces with length ``l``. The work depends
    on the number of lengths, not on the number of pieces.
    """
    left = histogram.astype(np.int64).copy()
    size, lengths = np.arange(capacity + 1), np.arange(capacity + 1)
    solution = [(Counter({capacity: 1}), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    weights = np.ones(capacity + 1)
    start, idle = np.maximum(left, 1), 0
    for _ in range(ROUNDS):
        before = left.sum()
        # A token's fair price is one of the sequence's; weights shift it.
        first = _knapsack(np.where(left > 0, size * weights, 0), capacity)
        allowed = np.ceil(left * TAKE).astype(np.int64)
        for length in lengths[::-1]:
            while allowed[length] > 0:
                content = Counter([int(length), *_configuration(first, capacity - int(length))])
                copies = min(int(allowed[x]) // n for x, n in content.items())
                if copies == 0:
                    break
                solution.append((content, copies))
                for x, n in content.items():
                    allowed[x] -= n * copies
                    left[x] -= n * copies
        idle = idle + 1 if left.sum() == before else 0
        if idle == PATIENCE or not left.any():
            break
        behind = left / start
        weights *= np.exp(RATE * (behind - behind[left > 0].mean() if left.any() else 0))
    return solution + _best_fit(left, capacity)


def _places(solution: list[tuple[Counter, int]]) -> dict[str, np.ndarray]:
    """Where ranks go: a row for each length of each configuration, by length and first rank."""
    ranks: Counter = Counter()
    rows, sequence = [], 0
    for content, copies in solution:
        offset = 0
        for length, n in sorted(content.items()):
            rows.append((length, ranks[length], sequence, n, offset))
            ranks[length] += n * copies
            offset += length * n
        sequence += copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "per_sequence", "offset"), table.T, strict=True))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each.

    ``pieces`` is read three times and must be a stored table.
    """
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_GROUPS)))
    # At most capacity * RANK_GROUPS rows, however many pieces there are.
    counts = np.zeros((capacity + 1, RANK_GROUPS), np.int64)
    for length, group, n in grouped.groupBy("length", "rank_group").count().collect():
        counts[length, group] = n
    known = {"places": _places(solve(counts.sum(axis=1), capacity)), "before": counts.cumsum(axis=1) - counts}
    plan = pieces.sparkSession.sparkContext.broadcast(known)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, before = plan.value["places"], plan.value["before"]
        for batch in batches:
            length = batch["length"].to_numpy()
            rank = before[length, batch.pop("rank_group").to_numpy()] + batch.pop("rank").to_numpy() - 1
            row = np.empty(len(batch), np.int64)
            for x in np.unique(length):
                low, high = np.searchsorted(at["length"], [x, x + 1])
                mine = length == x
                row[mine] = low + np.searchsorted(at["rank"][low:high], rank[mine], "right") - 1
            nth, within = np.divmod(rank - at["rank"][row], at["per_sequence"][row])
            yield batch.assign(sequence_id=at["sequence"][row] + nth, offset=at["offset"][row] + within * length)

    ranked = grouped.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece"))
    )
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    columns = [*pieces.columns, "rank_group", "rank"]
    return ranked.select(columns).mapInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Every piece of ``docs`` with its place and its ids (unsigned, 4 bytes each), or its place alone."""
    pieces = token_pieces(docs, tokenizer, capacity)
    return pack(stored(pieces if with_ids else pieces.drop("ids"), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents of the folder in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read(spark, folder, "documents"), tokenizer, with_ids=False)
