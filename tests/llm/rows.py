"""Small corpora that tests build. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, hash string, node string"


def sentence(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Nulls, empty and very long texts, ties, control characters and wide letters."""
    rng = random.Random(3)
    base = sentence(rng, 60)
    return [
        None, "", " \t\n", "one", "One", "two words", "two  words", "\x1f\x85\xa0", "ÄÖ ß İ 東京 😀",
        base, base, base.replace(" ", "\n"), base + " tail", "new head " + base, base.upper(),
        sentence(rng, 30_000), "x" * 100_000, "a\n\n\nb\n", "<|endoftext|> stays text",
    ]


def documents(spark, texts: list[str | None] | None = None):
    """Documents with odd rows: a null id, a repeated row, and extra columns with names used inside the operators."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, text, "en", f"s{i % 3}", "h", "n") for i, text in enumerate(texts)]
    rows += [(None, "no id at all", None, None, None, None), (3, texts[3] if len(texts) > 3 else "", "en", "s0", "h", "n")]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
