"""URLs are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from listing_analytics.llm.url_filter import ORDER, RULES, SYMBOLS, filter_urls

ODD = [
    None, "", "no-scheme.net/x", "http://", "HTTP://WWW.Example.NET/en/A?x=http://b.org/fr/", "ftp://example.net?q=/en/", "http://net/",
    "http://xnet/", "http://a.net#/", "http://Ä.org/fr/ü", "http://a.org/FR/", "http://b.example.com/de/\nx", "://example.com/de/", "http://a.org/fr",
]


def made_up(n: int) -> list[str]:
    rng = random.Random(4)
    words = {"good": ["school", "library", "museum"], "bad": ["casino", "jackpot", "poker"]}
    rows = []
    for i in range(n):
        kind = rng.choice(["good", "bad"])
        host = "".join(rng.choices(words[kind], k=2)) + str(rng.randrange(100))
        rows.append(f"http://{host}" + (rng.choice([".example.org/fr/", ".com/x/"]) if kind == "good" else rng.choice([".net/", ".com/x/"])) + str(i))
    return rows


def plain_parts(url: str | None) -> tuple[str, str]:
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
    return ("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), path) if found else ("", "")


def plain_rule(host: str, path: str):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def plain_leads(urls: list[tuple]) -> list[float]:
    """Witten-Bell models by plain recursion over counted n-grams."""

    def symbols(host, path):
        text = re.sub("[0-9]", "0", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host + path))
        return [0] * (ORDER - 1) + [SYMBOLS.find(c) + 1 for c in text] + [0]

    counts = {"allow": Counter(), "block": Counter()}
    for host, path, rule in urls:
        if rule:
            s = symbols(host, path)
            for i in range(ORDER - 1, len(s)):
                counts[rule.verdict].update(tuple(s[i - k : i + 1]) for k in range(ORDER))

    def chance(n, gram):
        if not gram:
            return 1 / 32
        after = [n[(*gram[:-1], c)] for c in range(32)]
        total, different = sum(after), sum(x > 0 for x in after)
        below = chance(n, gram[1:])
        return (n[gram] + different * below) / (total + different) if total else below

    leads = []
    for host, path, _ in urls:
        s = symbols(host, path)
        places = [tuple(s[i - ORDER + 1 : i + 1]) for i in range(ORDER - 1, len(s))]
        leads.append(sum(math.log(chance(counts["allow"], g) / chance(counts["block"], g)) for g in places) / len(places))
    return leads


def test_rules_and_scores_equal_plain_models(spark):
    texts = ODD + made_up(200) + ["http://x.net/a"] * 3
    rows = filter_urls(spark.createDataFrame(list(enumerate(texts)), "page_id long, url string")).orderBy("page_id").collect()
    urls = [(*plain_parts(u), plain_rule(*plain_parts(u))) for u in texts]
    assert [(r.host, r.path, r.rule) for r in rows] == [(h, p, rule and rule.host + rule.path) for h, p, rule in urls]
    leads = plain_leads(urls)
    shift = leads[0] - rows[0].score
    for r, lead, (_, _, rule) in zip(rows, leads, urls, strict=True):
        assert r.score == pytest.approx(lead - shift, abs=1e-9)
        assert r.verdict == (rule.verdict if rule else "block" if r.score < 0 else "allow")


def test_models_tell_unruled_hosts_apart(spark):
    rows = filter_urls(spark.createDataFrame(list(enumerate(made_up(600))), "page_id long, url string")).where("rule is null").collect()
    right = [(r.verdict == "block") == bool(re.search("casino|jackpot|poker", r.host)) for r in rows]
    assert len(right) > 200 and sum(right) / len(right) > 0.95


def test_few_urls(spark):
    schema = "page_id long, url string, host string, gram string"
    assert filter_urls(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "http://a.net/", None, None), (None, "http://a.com/" + "x" * 100_000, "h", "g")]
    assert {(r.page_id, r.verdict) for r in filter_urls(spark.createDataFrame(rows, schema)).collect()} == {(1, "block"), (None, "allow")}
