from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from listing_analytics.llm import packing
from listing_analytics.llm.packing import TOKENIZER_FILE, pack_documents, packed_documents, solve
from tests.llm.rows import documents, empty

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)


@pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no folder with the tokenizer")
def test_pieces_round_trip_and_fill_sequences_without_gaps(spark):
    docs = documents(spark)
    tokenizer = Tokenizer.from_file(FILE)
    want = defaultdict(list)
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        want[r.doc_id].append(ids.tobytes())
    got, places = defaultdict(dict), defaultdict(list)
    for r in pack_documents(docs, FILE, with_ids=True).collect():
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        got[r.doc_id].setdefault((r.piece, r.start), []).append(bytes(r.ids))
        places[r.sequence_id].append((r.offset, r.length))
    for doc_id, texts in want.items():
        pieces = got[doc_id]
        assert [b"".join(pieces[k][i] for k in sorted(pieces)) for i in range(len(texts))] == texts
    for spans in places.values():
        ends = np.cumsum([length for _, length in sorted(spans)]).tolist()
        assert [at for at, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack_documents(empty(spark), FILE).count() == 0


@pytest.mark.parametrize("n", [0, 1, 30, 700, 40_000, 400_000])
def test_solution_covers_the_histogram_with_few_sequences(n):
    rng = np.random.default_rng(n)
    lengths = np.minimum(rng.lognormal(6.5, 1, n).astype(int) + 1, 2048)
    histogram = np.bincount(lengths, minlength=2049)
    covered = np.zeros_like(histogram)
    for content, copies in solve(histogram):
        assert sum(k * m for k, m in content.items()) <= 2048
        for length, m in content.items():
            covered[length] += m * copies
    assert (covered == histogram).all()
    bound = -(-int(lengths.sum()) // 2048)
    assert sum(copies for _, copies in solve(histogram)) <= bound * 1.005 + 1


@pytest.mark.parametrize(("n", "most"), [(700, 200), (40_000, 4000), (400_000, 20_000)])
def test_the_program_leaves_few_pieces_to_best_fit(monkeypatch, n, most):
    left = []
    monkeypatch.setattr(packing, "_best_fit", lambda rest, capacity: left.append(int(rest.sum())) or [])
    lengths = np.minimum(np.random.default_rng(n).lognormal(6.5, 1, n).astype(int) + 1, 2048)
    solve(np.bincount(lengths, minlength=2049))
    assert left[0] <= most


@pytest.mark.parametrize("lengths", [[1000, 1000, 48, 1048, 1000], [5, 5, 5, 3, 3, 3, 2, 2], [2048, 1], [7, 6, 5, 4, 3, 2, 1]])
def test_few_pieces_are_packed_as_well_as_by_trying_everything(lengths):
    capacity = 2048 if max(lengths) > 10 else 10

    def fewest(rest: tuple, rooms: tuple) -> int:
        if not rest:
            return len(rooms)
        options = [fewest(rest[1:], tuple(sorted((*rooms[:i], r - rest[0], *rooms[i + 1 :])))) for i, r in enumerate(rooms) if r >= rest[0]]
        return min([fewest(rest[1:], tuple(sorted((*rooms, capacity - rest[0])))), *options])

    assert sum(n for _, n in solve(np.bincount(lengths, minlength=capacity + 1), capacity)) == fewest(tuple(lengths), ())


@pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no folder with the tokenizer")
def test_long_white_space_and_the_folder_query(spark, tmp_path):
    texts = [" " * 2_000_000 + "a", None, "Two words."]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = packed_documents(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        ids = np.array([*Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = [r for r in rows if r.doc_id == i]
        assert [(r.piece, r.ids_crc32) for r in mine] == [(k, zlib.crc32(ids[r.start : r.start + r.length].tobytes())) for k, r in enumerate(mine)]
        assert sum(r.length for r in mine) == len(ids)
