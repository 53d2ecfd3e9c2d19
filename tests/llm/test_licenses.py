from __future__ import annotations

import random
import re

from listing_analytics.llm.licenses import COVERAGE, DRIFT, MERGE_WORDS, NOTICES, PHRASES, find_notices, license_notices
from tests.llm.rows import documents, empty

UPPER = {c: c + 32 for c in range(65, 91)}


def test_phrases_equal_brute_force(spark):
    texts = [
        "Licensed CC-BY, cc by cc by. All rights\nRESERVED!", "cc", "by cc", "all rights all rights reserved reserved",
        "The GNU General  Public License; general public licenses", None, "", "éall rights reserved", "cc by " * 500,
        "ends with cc", "by itself",
    ]
    docs = documents(spark, texts)
    want = []
    for r in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r.text or "").translate(UPPER))
        found = [
            (label, i) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        ]
        want.append((r.doc_id, len(words), sorted(found)))
    got = [(r.doc_id, r.n_words, sorted((s.label, s.start) for s in r.spans if s.exact)) for r in find_notices(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_notices_bridge_small_changes(spark):
    text = "x y z Redistribution and use in source and also binary forms, with or without modification, are permitted. w"
    rows = {r.doc_id: r.spans for r in find_notices(documents(spark, [text, "redistribution and use", "the mit license"])).collect()}
    assert [(s.label, s.start) for s in rows[0]] == [("bsd", 4)] or [(s.label, s.start) for s in rows[0]] == [("bsd", 3)]
    assert 0.75 <= rows[0][0].coverage < 1 and rows[1] == rows[2] == []


def test_odd_rows(spark):
    assert find_notices(documents(spark)).count() == documents(spark).count()
    assert find_notices(empty(spark)).count() == 0


def plain_notices(text: str) -> list[tuple]:
    """(label, coverage) of every notice, by comparing all word pairs with all places of all templates."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(UPPER))
    found = []
    for notice, label in NOTICES.items():
        want, diagonals = notice.split(), {}
        for at in range(len(want) - 1):
            for i in range(len(words) - 1):
                if words[i : i + 2] == want[at : at + 2]:
                    diagonals.setdefault(i - at, set()).add(at)
        spans: list[list[int]] = []
        for d in sorted(diagonals):
            if spans and d - spans[-1][-1] <= MERGE_WORDS:
                spans[-1].append(d)
            else:
                spans.append([d])
        for span in spans:
            start = min(span, key=lambda d: (-len(diagonals[d]), d))
            places = set().union(*(diagonals[d] for d in span if abs(d - start) <= (len(want) - 1) * DRIFT))
            if len(places) >= COVERAGE * (len(want) - 1):
                found.append((label, len(places) / (len(want) - 1)))
    return found


def test_folder_query_equals_brute_force(spark, tmp_path):
    rng = random.Random(8)
    texts = ["CC BY, CC BY, CC BY.", "licensed under CC BY-NC", "by nc cc by under cc licensed under", "under the mit license released", None, ""]
    for notice in list(NOTICES) * 4:
        words = notice.split()
        for _ in range(rng.randint(0, 4)):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 1)] = rng.choices(["and", "the", "license", "cc by"], k=rng.randint(0, 2))
        texts.append("some text " + " ".join(words) + " more " + " ".join(rng.sample(notice.split(), 5)))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in license_notices(spark, str(tmp_path)).collect()}
    assert rows[0].labels == "cc-by" and rows[0].n_base == 3
    for i, text in enumerate(texts):
        notices = plain_notices(text or "")
        labels = {x for x in rows[i].base_labels.split(",") if x} | {x for x, _ in notices}
        assert rows[i].labels == ",".join(sorted(labels)), text
        assert abs(rows[i].score - max([c for _, c in notices] + [float(rows[i].n_base > 0)])) < 1e-12
