from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np

from listing_analytics.llm.near_dedup import connected, drop_near_copies, find_near_copies
from tests.llm.rows import documents, empty, sentence

UPPER = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    """Doc ids with set size and the smallest id of their component, by comparing all pairs."""
    sets = [(doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, (_, a)), (j, (_, b)) in combinations(enumerate(sets), 2):
        if a and b and 100 * len(a & b) >= 75 * len(a | b):
            root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(sets):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((doc_id, len(s), least[find(i)]) for i, (doc_id, s) in enumerate(sets))


def edited(rng, text, n):
    words = text.split()
    for at in rng.sample(range(len(words)), n):
        words[at] = "changed" + str(rng.random())
    return " ".join(words)


def test_components_equal_all_pairs(spark):
    rng = random.Random(5)
    bases = [sentence(rng, 150) for _ in range(12)]
    # Chains of edits join documents that are no longer alike themselves.
    chain = [bases[0]]
    for _ in range(8):
        chain.append(edited(rng, chain[-1], 3))
    texts = chain + [edited(rng, b, n) for b in bases for n in (0, 1, 2, 4, 5, 6)]
    docs = documents(spark, texts)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = find_near_copies(docs).where("doc_id is not null").select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_exact_threshold_links(spark):
    words = [f"w{i}" for i in range(200)]
    # 7 shingles of which 6 are shared: 6 of 8 is the threshold itself.
    texts = [" ".join(words[:11]), " ".join(words[1:12]), " ".join(words[100:110]), " ".join(words[101:111])]
    got = {r.doc_id: r.component_id for r in find_near_copies(documents(spark, texts)).collect() if r.doc_id is not None}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3}


def test_odd_rows_and_dropping(spark):
    docs = documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = find_near_copies(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None) == expected(rows)
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in expected(rows)} | {None}
    assert find_near_copies(empty(spark)).count() == 0


def test_components_of_long_chains(spark):
    order = np.random.default_rng(1).permutation(60).tolist()
    names = [bytes([x]) for x in order]
    links = spark.createDataFrame(list(zip(names[:-1], names[1:], strict=True)), "node_a binary, node_b binary")
    got = connected(links).collect()
    assert len(got) == 60 and {bytes(r.component) for r in got} == {b"\x00"}
