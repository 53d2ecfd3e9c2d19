"""Hashing the words of many texts at once, on the bytes of an Arrow column."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in chunks of about this many bytes, which bounds the arrays
#: a task holds; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20
#: Odd, and neither neighbour divisible by 8, so powers take long to repeat.
BASE = np.uint64(0x9E3779B97F4A7C13)
LOWER = np.arange(256, dtype=np.uint64)
LOWER[ord("A") : ord("Z") + 1] += 32
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i <= n."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    one = np.ones(1, np.uint64)
    return tuple(np.concatenate([one, np.cumprod(np.full(n, x, np.uint64))]) for x in (BASE, inverse))


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts hold about ``size`` bytes."""
    for batch in batches:
        offsets = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column without nulls, and where each text starts, with the end."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if len(offsets) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each text.

    Words are the longest runs of bytes marked in ``in_word`` within one text.
    """
    inside = in_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = inside[first]
    ends[first[1:] - 1] = inside[first[1:] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = CHUNK_BYTES) -> np.ndarray:
    """A 64-bit hash of each span, the same wherever its bytes stand; A-Z count as a-z.

    Spans are sorted and don't overlap. Bytes are summed in blocks, each weighted by
    a power of its place, so that memory doesn't grow with the longest text.
    """
    up, down = _powers(block)
    at_start, at_end, shift = np.zeros((3, len(starts)), np.uint64)
    total, scale, unscale = np.zeros(1, np.uint64), up[:1], down[:1]
    for begin in range(0, len(data), block):
        part = data[begin : begin + block]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((LOWER[part] + np.uint64(1)) * up[: len(part)], out=sums[1:])
        here = slice(*np.searchsorted(starts, [begin, begin + len(part)]))
        at_start[here] = total + scale * sums[starts[here] - begin]
        shift[here] = unscale * down[starts[here] - begin]
        here = slice(*np.searchsorted(ends, [begin, begin + len(part)], "right"))
        at_end[here] = total + scale * sums[ends[here] - begin]
        total, scale, unscale = total + scale * sums[-1:], scale * up[-1:], unscale * down[-1:]
    return mix((at_end - at_start) * shift)


def word_hashes(texts: pa.StringArray, in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts``, and the number of words before each text."""
    data, offsets = text_bytes(texts)
    starts, ends, before = word_spans(data, offsets, in_word)
    return span_hashes(data, starts, ends), before


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, by its first word; runs cross texts."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * BASE + words[i : i + n]
    return mix(total)


#: Digits, letters and every byte of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
