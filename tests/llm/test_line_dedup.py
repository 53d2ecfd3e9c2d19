from __future__ import annotations

from collections import defaultdict

from listing_analytics.llm.line_dedup import drop_repeated_lines
from tests.llm.rows import documents, empty

UPPER = {c: c + 32 for c in range(65, 91)}


def test_lines_equal_brute_force(spark):
    long, wide = "A line with Ümlaut that is at least forty long", "ä" * 39
    texts = [f"own {i}\n{long}\n" + ("\t" + long.upper().replace("Ü", "Ü") + " ") * (i % 2) + f"\n{wide}" for i in range(7)]
    texts += [f"{'b' * 40}\nx"] * 4 + [None, "", long.replace("Ü", "ü"), f"{long}\n{long}"]
    docs = documents(spark, texts)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    for doc_id, text in rows:
        for line in text.split("\n"):
            if doc_id is not None and len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    want = []
    for doc_id, text in rows:
        lines = text.split("\n")
        left = [x for x in lines if doc_id is None or len(holders[key(x)]) < 5 or doc_id == max(holders[key(x)])]
        want.append((doc_id, "\n".join(left), len(lines), len(lines) - len(left)))
    got = [tuple(r) for r in drop_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(x[3] for x in want) >= 7


def test_odd_and_empty_tables(spark):
    docs = documents(spark)
    got = drop_repeated_lines(docs)
    assert {(r.doc_id, r.text) for r in got.collect()} == {(r.doc_id, r.text or "") for r in docs.collect()}
    assert drop_repeated_lines(empty(spark)).count() == 0
