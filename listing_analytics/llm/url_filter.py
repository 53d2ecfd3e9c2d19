"""URL filtering by hand-written rules, and by character models where no rule fits.

Rules name a host, with all its subdomains, and the beginning of a path; the longest
that fits decides. URLs that rules accept or reject teach two Markov models of
characters. Their order varies: the chance of a character comes from up to three
characters before it, and leans on shorter contexts where the longer one was seen
little (Witten-Bell smoothing). A URL without a rule is judged by the mean
log-likelihood difference of its characters, against a limit calibrated on the URLs
with one.

All of it is built-in column expressions. URLs are spelt with 32 symbols, so the models
are one table of 32**4 numbers however many URLs taught them, and scoring needs no join.

Defined results: a null URL, or one without ``://``, has an empty host and path and no
rule, and is judged by the models as an empty text. Rows that repeat a URL teach each.
Unless rules accept some URLs and reject others, those without a rule are allowed. An
empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.llm.storage import read, stored

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
]

#: Symbol n is the n-th of these characters; 0 is any other, and stands before the first and after the last.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0/.-_"
SIZE = 32
ORDER = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty where it has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: list[Rule] = RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` (its text) and ``verdict``, or null.

    ``rules`` is a short hand-written list, which becomes part of the expression.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def grams(host: Column, path: Column) -> Column:
    """Every character of a URL, and a closing one, with the three before it: as numbers below 32**4."""
    text = F.translate(F.concat(host, path), UPPER + "123456789", LOWER + "000000000")
    symbols = F.transform(F.split(F.concat(text, F.lit("\n")), ""), lambda c: F.instr(F.lit(SYMBOLS), c))

    def gram(all_symbols: Column, i: Column) -> Column:
        return sum(F.coalesce(F.get(all_symbols, i - k), F.lit(0)) * SIZE**k for k in range(ORDER))

    # The outer array makes the symbols a variable, so that they are found once for each URL.
    return F.get(F.transform(F.array(symbols), lambda x: F.transform(x, lambda _, i: gram(x, i))), 0)


def character_models(urls: DataFrame) -> DataFrame:
    """For each gram in ``urls`` (host, path, label), the log-likelihood of its last symbol when accepted less that when rejected.

    All URLs with a label are counted, and grams of the others are listed too, so
    every lookup finds a row. There are at most 32**4 rows.
    """
    kinds = (ALLOW, BLOCK)
    seen = urls.select("label", F.explode(grams(F.col("host"), F.col("path"))).alias("gram"))
    seen = seen.groupBy("gram").agg(*(F.count_if(F.col("label") == k).alias(k) for k in kinds))
    seen = stored(seen, "url-grams")
    chances = None
    for order in range(1, ORDER + 1):
        level = seen.groupBy((F.col("gram") % SIZE**order).alias("gram")).agg(*(F.sum(k).alias(k) for k in kinds))
        context = Window.partitionBy(F.floor(F.col("gram") / SIZE))
        columns = [F.col("gram")]
        if chances is not None:
            level = level.withColumn("shorter", F.col("gram") % SIZE ** (order - 1)).join(chances, "shorter")
        for k in kinds:
            below = F.lit(1 / SIZE) if chances is None else F.col(f"{k}_chance")
            total, different = F.sum(k).over(context), F.count_if(F.col(k) > 0).over(context)
            columns.append(F.when(total == 0, below).otherwise((F.col(k) + different * below) / (total + different)).alias(f"{k}_next"))
        chances = level.select(*columns).select(
            F.col("gram").alias("shorter"), *(F.col(f"{k}_next").alias(f"{k}_chance") for k in kinds)
        )
    return chances.select(F.col("shorter").alias("gram"), (F.ln(f"{ALLOW}_chance") - F.ln(f"{BLOCK}_chance")).alias("lead"))


def filter_urls(pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """For each row of ``pages`` (page_id, url): page_id, host, path, rule, verdict and score.

    The score is the mean lead of acceptance for each character, less the limit
    between the URLs that rules accept and those that they reject. It is null where
    there are no URLs of both kinds.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "found.rule", F.col("found.verdict").alias("label")
    )
    models = stored(character_models(urls), "url-models")
    rows = urls.withColumn("row", F.monotonically_increasing_id())
    symbols = rows.select("*", F.explode(grams(F.col("host"), F.col("path"))).alias("gram"))
    # The models have a row for each of at most 32**4 grams.
    scored = symbols.join(F.broadcast(models), "gram").groupBy("row", "page_id", "host", "path", "rule", "label").agg(F.avg("lead").alias("lead"))
    scored = stored(scored.drop("row"), "scored-urls")
    limit = scored.agg(*_kinds()).select(_limit()).scalar()
    score = F.col("lead") - limit
    verdict = F.coalesce("label", F.when(F.col("score") < 0, BLOCK).otherwise(ALLOW))
    return scored.withColumn("score", score).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def _kinds() -> list[Column]:
    """Mean and spread of the lead of accepted and of rejected URLs."""
    leads = {k: F.when(F.col("label") == k, F.col("lead")) for k in (ALLOW, BLOCK)}
    return [f(x).alias(f"{k}_{name}") for k, x in leads.items() for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]


def _limit() -> Column:
    """The lead that lies equally many spreads from both means."""
    allow, block = (F.col(f"{k}_spread") + 1e-9 for k in (ALLOW, BLOCK))
    return (F.col(f"{ALLOW}_mean") * block + F.col(f"{BLOCK}_mean") * allow) / (allow + block)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page of the folder."""
    return filter_urls(read(spark, folder, "pages").select("page_id", "url"))
