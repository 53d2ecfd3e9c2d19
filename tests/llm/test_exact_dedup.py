from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from listing_analytics.llm.exact_dedup import drop_copies, find_copies
from tests.llm.rows import documents, empty


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for doc_id, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep = min(groups[bare])[3]
        out.append((doc_id, keep, len(groups[bare]), doc_id == keep, hashlib.sha256(bare.encode()).hexdigest()))
    return sorted(out, key=str)


def test_verdicts_equal_brute_force_even_when_hashes_collide(spark):
    docs = documents(spark)
    want = expected([(r.doc_id, r.text) for r in docs.collect()])
    assert sorted(map(tuple, find_copies(docs).collect()), key=str) == want
    weak = find_copies(docs, lambda text: F.length(text) % 3)
    assert sorted(map(tuple, weak.collect()), key=str) == want


def test_drop_copies_keeps_one_row_of_each_group_with_all_columns(spark):
    docs = documents(spark)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    want = {x[1] for x in expected([(r.doc_id, r.text) for r in docs.collect()])}
    assert sorted(map(str, [r.doc_id for r in kept.collect()])) == sorted(map(str, want))
    assert drop_copies(empty(spark)).count() == find_copies(empty(spark)).count() == 0
