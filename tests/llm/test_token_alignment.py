from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from listing_analytics.llm.storage import stored
from listing_analytics.llm.token_alignment import BYTE_LEVEL_FILE, PIECE_FILE, align_tokens, link_counts
from listing_analytics.llm.tokens import ByteLevelTokenizer
from tests.llm.rows import documents, empty, odd_texts, sentence

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, x) for x in (BYTE_LEVEL_FILE, PIECE_FILE)]
pytestmark = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="TOKENIZER_DIR names no folder with the tokenizers")


def plain_tokens(text: str):
    """(start, end, id) of the tokens of both tokenizers, or nothing."""
    a_tokenizer = Tokenizer.from_file(FILES[0])
    a_tokenizer.encode_special_tokens = True
    spelling = ByteLevelTokenizer(open(FILES[0], "rb").read()).token_bytes
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    rows = []
    a = [(i, spelling[i]) for i in a_tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in b_tokenizer.encode(text):
        piece = b_tokenizer.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if b_tokenizer.is_byte(i) else piece.replace("▁", " ").encode()))
    for tokens in (a, b):
        if not text or b"".join(x for _, x in tokens) != (" " + text).encode():
            return [], []
        at, spans = 0, []
        for i, x in tokens:
            spans.append((at, at + len(x), i))
            at += len(x)
        rows.append(spans)
    return rows


def test_alignment_equals_all_pairs(spark):
    texts = [t if t is None or len(t) < 300 else t[:300] for t in odd_texts()]
    texts += ["a▁b", "<s> <0x0A> \n", "  two spaces", "日本語のテキスト 🎉🎉", "café", "x" * 70, "the the the", "the dog", "the dogs"]
    docs = documents(spark, texts)
    want, links_of, seen = [], [], Counter()
    for r in docs.collect():
        a, b = plain_tokens(r.text or "")
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = [[[i for s, e, i in x if low <= s and e <= high] for x in (a, b)] for low, high in zip([0, *cuts], cuts, strict=False)]
        name = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        seen.update(set(links))
        links_of.append(links)
        want.append([r.doc_id, len(a), len(b), len(cuts), len(links), hashlib.sha256(name.encode()).hexdigest() if a else ""])
    best = defaultdict(int)
    for (i, _), n in seen.items():
        best[i] = max(best[i], n)
    want = [(*w[:5], sum(seen[x] == best[x[0]] for x in links), sum(seen[x] for x in links), w[5]) for w, links in zip(want, links_of, strict=True)]
    for parts in (1, 5):
        found = link_counts(stored(align_tokens(docs.repartition(parts), *FILES), "aligned-tokens"))
        assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_no_documents_and_long_texts(spark):
    assert link_counts(stored(align_tokens(empty(spark), *FILES), "aligned-tokens")).count() == 0
    import random

    texts = [" " * 1_100_000 + "a", sentence(random.Random(1), 200_000), None]
    rows = link_counts(stored(align_tokens(documents(spark, texts), *FILES), "aligned-tokens")).orderBy("doc_id").collect()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].n_a > 1_000_000 and by_id[1].n_groups > 200_000 and by_id[2].n_a == 0


@pytest.mark.parametrize("text", ["<|endoftext|> stays", " " * 1_100_000 + "b", "it's 12 o'clock\r\n\n ok"])
@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_the_tokenizers_library(text, special):
    plain = Tokenizer.from_file(FILES[0])
    plain.encode_special_tokens = not special
    assert ByteLevelTokenizer(open(FILES[0], "rb").read()).ids(text, special) == plain.encode(text, add_special_tokens=False).ids
