"""Token ids of byte-level BPE vocabularies."""

from __future__ import annotations

import functools
import json

import tiktoken
from tokenizers import Tokenizer

#: How the ByteLevel pre-tokenizer splits texts.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokenizer:
    """The ids of a tokenizer file in JSON, found by the faster of two libraries that can.

    tiktoken splits texts as the ByteLevel pre-tokenizer does, without a normalizer;
    files with other settings, and texts with runs of white space too long for it, are
    left to the tokenizers library.
    """

    def __init__(self, vocabulary: bytes):
        self.vocabulary = vocabulary
        spec = json.loads(vocabulary)
        split = spec.get("pre_tokenizer") or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        # The file spells bytes as printable characters: the printable ones of
        # Latin-1 stand for themselves, the others for the code points from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.token_bytes = {i: token for token, i in ranks.items()} | {i: text.encode() for text, i in special.items()}
        self.fast = None
        if plain and not spec.get("normalizer"):
            self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @functools.cached_property
    def slow(self) -> Tokenizer:
        return Tokenizer.from_buffer(self.vocabulary)

    def ids(self, text: str, special: bool = True) -> list[int]:
        """The ids of ``text``; ``special`` says whether the names of special tokens in it stand for these."""
        if self.fast:
            try:
                return self.fast.encode(text, allowed_special="all" if special else set(), disallowed_special=())
            except ValueError:  # the pattern needs more stack than there is
                pass
        self.slow.encode_special_tokens = not special
        return self.slow.encode(text, add_special_tokens=False).ids


@functools.lru_cache(maxsize=2)
def tokenizer(vocabulary: bytes) -> ByteLevelTokenizer:
    """A tokenizer that the tasks of one worker share."""
    return ByteLevelTokenizer(vocabulary)
