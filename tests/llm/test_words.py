from __future__ import annotations

import numpy as np
import pyarrow as pa

from listing_analytics.llm import words
from tests.llm.rows import odd_texts


def test_hashes_do_not_depend_on_the_block_size():
    data, offsets = words.text_bytes(pa.array([x or "" for x in odd_texts()]))
    starts, ends, _ = words.word_spans(data, offsets, words.NOT_SPACE)
    whole = words.span_hashes(data, starts, ends, len(data))
    for block in (1_000, 4_099, len(data) - 1):
        assert np.array_equal(words.span_hashes(data, starts, ends, block), whole)
    distinct = {bytes(data[a:b]).lower() for a, b in zip(starts, ends, strict=True)}
    assert len(distinct) == len(np.unique(whole))
