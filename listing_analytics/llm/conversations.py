"""Repair of broken conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Turns are kept (K, free), given the role that the place asks
for (R, 2), deleted (D, 3) or put in with an empty text (I, 2). Blank turns and
turns that repeat an earlier role and text must go; keeping a turn that breaks off
costs 1. Of the cheapest repairs, the one whose letters sort first is taken.

Between two turns a repair is in one of four states, so Hirschberg's method fits:
the costs of reaching the middle of a conversation in each state from the front meet
the costs of getting from there to the end, the best crossing fixes the state in the
middle, and both halves are solved by themselves in the same way. The first cuts are
made between blocks of bounded length, which Spark solves apart from each other, so a
conversation may be of any length. Texts stay out of this: only a hash and a few flags
of each turn are ordered and solved, and the texts join the kept turns at the end.

Defined results: a null role or text counts as one space, turns without a number come
first, and turns with one number are ordered by role and text hash. Rows without a
conv_id form one conversation. An empty table gives no conversation.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_analytics.llm.storage import stored

#: Turns in a block, as a power of two.
BLOCK_BITS = 12
KEY = ["conv_id", "turn", "role", "text_hash"]
SPACE = r" \x09-\x0D"

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
AFTER_NEXT = (2, 2, 3, 2)
PASSAGES = T.StructType().add("costs", T.ArrayType(T.LongType())).add("ranks", T.ArrayType(T.IntegerType())).add("illegal", "long")
CROSSINGS = T.StructType().add("states", T.ArrayType(T.IntegerType())).add("cost", "long")
SOLVED = T.StructType().add("audit", "string").add("steps", T.ArrayType(T.StructType().add("at", "integer").add("role", "string")))
#: Inserted turns that complete a conversation from each state.
CLOSING = ("", "II", "I", "")
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 2, 3, 2, 1
NEVER = 1 << 60


def turn_code(role: Column, fault: Column) -> Column:
    """One letter for all that a repair needs to know: role initial, in upper case when the text breaks off, or x for turns that must go."""
    initial = F.substring(role, 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(known)).otherwise(known)


@functools.cache
def _steps(code: str) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, letters) of every way past one turn."""
    steps = [(s, s, DELETE_COST, "D") for s in STATES]
    if code == "x":
        return steps
    extra = TRUNCATED_COST if code.isupper() else 0
    for before in STATES:
        state = before
        for inserts in range(3):
            cost, letters = inserts * INSERT_COST + extra, "I" * inserts
            if NEXT_ROLE[state][0] == code.lower():
                steps.append((before, AFTER_NEXT[state], cost + KEEP_COST, letters + "K"))
            elif code.lower() == "s" and state == 0:
                steps.append((before, 1, cost + KEEP_COST, letters + "K"))
            steps.append((before, AFTER_NEXT[state], cost + REROLE_COST, letters + "R"))
            state = AFTER_NEXT[state]
    return steps


def forward(codes: str, start: int) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Least cost of passing ``codes`` from ``start`` into each state, and how the letters of these repairs sort.

    Letters end with the last turn's, so none of two repairs begins with the other,
    and comparing what came before and then the last step compares them whole.
    """
    costs, ranks = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for code in codes:
        best: list[tuple] = [(NEVER, 0, "")] * 4
        for before, after, cost, letters in _steps(code):
            if costs[before] < NEVER:
                best[after] = min(best[after], (costs[before] + cost, ranks[before], letters))
        order = sorted(STATES, key=lambda s: best[s][1:])
        costs, ranks = [x[0] for x in best], [order.index(s) for s in STATES]
    return tuple(costs), tuple(ranks)


def backward(codes: str, end: int) -> list[int]:
    """Least cost of passing ``codes`` from each state into ``end``."""
    costs = [NEVER] * 4
    costs[end] = 0
    for code in reversed(codes):
        best = [NEVER] * 4
        for before, after, cost, _ in _steps(code):
            best[before] = min(best[before], costs[after] + cost)
        costs = best
    return costs


@functools.lru_cache(maxsize=1 << 16)
def edits(codes: str, start: int, end: int) -> str:
    """Letters of the cheapest repair that passes ``codes`` from state ``start`` to ``end``."""
    if len(codes) == 1:
        return min((cost, letters) for before, after, cost, letters in _steps(codes) if (before, after) == (start, end))[1]
    middle = len(codes) // 2
    costs, ranks = forward(codes[:middle], start)
    rest = backward(codes[middle:], end)
    crossing = min(STATES, key=lambda s: (costs[s] + rest[s], ranks[s]))
    return edits(codes[:middle], start, crossing) + edits(codes[middle:], crossing, end)


def crossings(costs: list[list[int]], ranks: list[list[int]]) -> tuple[list[int], int]:
    """The state between all blocks of one conversation, from the first to the last, and the whole cost.

    For each block, ``costs`` and ``ranks`` hold the results of ``forward`` from the four states, one after another.
    """
    rest = [[len(x) * INSERT_COST for x in CLOSING]]
    for block in reversed(costs):
        rest.append([min(block[4 * s + t] + rest[-1][t] for t in STATES) for s in STATES])
    rest.reverse()
    states = [0]
    for k, (block, order) in enumerate(zip(costs, ranks, strict=True)):
        at = 4 * states[-1]
        states.append(min(STATES, key=lambda t: (block[at + t] + rest[k + 1][t], order[at + t])))
    return states, rest[0][0]


def _turns(conversations: DataFrame) -> DataFrame:
    """Every row with its key; the role and text of the row itself, nulls as one space."""
    text = F.coalesce("text", F.lit(" "))
    # Two hashes of 64 bits: equal texts are told by them alone.
    text_hash = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    return conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        text_hash.alias("text_hash"),
        text.alias("text"),
    )


def joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A join on ``keys`` in which nulls are equal, with ``found`` set where ``right`` has a row."""
    there = right.withColumnsRenamed({k: f"right_{k}" for k in keys}).withColumn("found", F.lit(True))
    same = functools.reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"right_{k}")) for k in keys))
    return left.join(there, same, how).drop(*(f"right_{k}" for k in keys))


def judged_turns(conversations: DataFrame) -> DataFrame:
    """One row per different turn: KEY, its number of ``copies``, and the ``fault`` of the first.

    Further copies are duplicates of the first, whatever its fault is.
    """
    last = F.regexp_extract("text", rf"([^{SPACE}])[{SPACE}]*$", 1)
    own = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    turns = _turns(conversations).select(*KEY, own.alias("own")).groupBy(*KEY).agg(
        F.count("*").alias("copies"), F.first("own").alias("own")
    )
    # The first row with a role and text, found without gathering the others.
    first = (
        turns.groupBy("conv_id", "role", "text_hash")
        .agg(F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("least"))
        .select("conv_id", F.col("least.turn").alias("turn"), "role", "text_hash")
    )
    fault = F.when(F.col("own") == "blank", "blank").when(F.col("found").isNull(), "duplicate").otherwise(F.col("own"))
    return joined(turns, first, KEY, "left").select(*KEY, "copies", fault.alias("fault"))


def _blocks(turns: DataFrame) -> DataFrame:
    """Judged turns in blocks: conv_id, block, ``codes`` with a letter per turn, and the turns in order."""
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_hash")]
    # Within and between sorted ranges, these ids rise.
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    code = turn_code(F.col("role"), F.col("fault")).alias("code")
    initial = turn_code(F.col("role"), F.lit("")).alias("initial")
    row = F.struct("place", "turn", "role", "text_hash", "copies", code, initial)
    blocks = placed.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return blocks.select(
        "conv_id",
        "block",
        "turns",
        F.array_join("turns.code", "").alias("codes"),
        F.array_join("turns.initial", "").alias("initials"),
    )


@F.pandas_udf(PASSAGES)
def _passages(codes: pd.Series, initials: pd.Series) -> pd.DataFrame:
    ways = functools.lru_cache(maxsize=1 << 14)(lambda x: [forward(x, s) for s in STATES])
    rows = []
    for block, roles in zip(codes, initials, strict=True):
        found = ways(block)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles[:-1], roles[1:], strict=True))
        rows.append(([c for costs, _ in found for c in costs], [r for _, ranks in found for r in ranks], illegal))
    return pd.DataFrame(rows, columns=["costs", "ranks", "illegal"])


@F.pandas_udf(CROSSINGS)
def _crossings(costs: pd.Series, ranks: pd.Series) -> pd.DataFrame:
    rows = [crossings([list(x) for x in c], [list(x) for x in r]) for c, r in zip(costs, ranks, strict=True)]
    return pd.DataFrame(rows, columns=["states", "cost"])


@F.pandas_udf(SOLVED)
def _solve(codes: pd.Series, start: pd.Series, end: pd.Series, copies: pd.Series, last: pd.Series) -> pd.DataFrame:
    """The letters of each block, and its turns after repair: the place of each, null when put in, and its new role."""
    rows = []
    for block, state, target, counts, closes in zip(codes, start, end, copies, last, strict=True):
        audit, steps, at = [], [], 0
        for letter in edits(block, int(state), int(target)) + (CLOSING[int(target)] if closes else ""):
            audit.append(letter)
            if letter != "D":
                kept_system = letter == "K" and block[at].lower() == "s"
                steps.append((None if letter == "I" else at, None if letter == "K" else NEXT_ROLE[state]))
                state = 1 if kept_system else AFTER_NEXT[state]
            if letter != "I":
                # Further copies of a turn always go.
                audit.append("D" * (int(counts[at]) - 1))
                at += 1
        rows.append(("".join(audit), [{"at": a, "role": r} for a, r in steps]))
    return pd.DataFrame(rows, columns=["audit", "steps"])


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audits and repaired turns of all ``conversations`` (conv_id, turn, role, text).

    The first table has a row per conversation: conv_id, gaps (turn numbers missing
    between the least and the greatest), blank, duplicate, truncated, illegal (pairs of
    neighbours that never follow each other), cost and audit (the letters). The second
    has a row per turn after repair: conv_id, its place as ``block`` and ``line``, role and text.
    """
    turns = stored(judged_turns(conversations), "judged-turns")
    blocks = stored(_blocks(turns).select("*", _passages("codes", "initials").alias("passages")), "turn-blocks")
    summary = F.struct(
        "block", "passages", F.substring("initials", 1, 1).alias("first"), F.substring("initials", -1, 1).alias("last")
    )
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(summary)).alias("blocks"))
    whole = whole.select("conv_id", "blocks", _crossings("blocks.passages.costs", "blocks.passages.ranks").alias("way"))
    # Pairs of neighbours in two blocks.
    between = F.zip_with(
        F.slice("blocks.last", F.lit(1), F.size("blocks") - 1), F.slice("blocks.first", F.lit(2), F.size("blocks") - 1), lambda a, b: F.concat(a, b)
    )
    illegal = F.aggregate("blocks.passages.illegal", F.lit(0).cast("long"), lambda x, y: x + y) + F.size(
        F.filter(between, lambda x: ~x.isin("su", "ua", "au"))
    )
    ways = whole.select("conv_id", F.posexplode("blocks.block").alias("k", "block"), F.col("way.states").alias("states")).select(
        "conv_id", "block", F.get("states", "k").alias("start"), F.get("states", F.col("k") + 1).alias("end"), (F.col("k") + 2 == F.size("states")).alias("closes")
    )
    solved = stored(
        joined(blocks, ways, ["conv_id", "block"]).select(
            "conv_id", "block", "turns", _solve("codes", "start", "end", "turns.copies", "closes").alias("solved")
        ),
        "solved-blocks",
    )
    audits = solved.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("block", "solved.audit"))).getField("audit"), "").alias("audit")
    )

    def n(fault: str) -> Column:
        return F.sum(F.when(F.col("fault") == fault, 1).otherwise(0))

    more = F.col("copies") - 1
    counts = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0)).alias("blank"),
        (n("duplicate") + F.sum(F.when(F.coalesce("fault", F.lit("")) != "blank", more).otherwise(0))).alias("duplicate"),
        n("truncated").alias("truncated"),
        F.sum(more).alias("repeats"),  # a copy next to its like is never a lawful pair
    )
    costs = whole.select("conv_id", illegal.alias("illegal"), F.col("way.cost").alias("cost"))
    report = joined(joined(counts, costs, ["conv_id"]).drop("found"), audits, ["conv_id"]).select(
        "conv_id",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        (F.col("illegal") + F.col("repeats")).alias("illegal"),
        (F.col("cost") + DELETE_COST * F.col("repeats")).alias("cost"),
        "audit",
    )

    lines = solved.select("conv_id", "block", "turns", F.posexplode("solved.steps").alias("line", "step")).select(
        "conv_id", "block", "line", F.get("turns", "step.at").alias("source"), F.col("step.role").alias("new_role")
    )
    lines = lines.select("conv_id", "block", "line", "new_role", "source.turn", "source.role", "source.text_hash")
    texts = _turns(conversations).groupBy(*KEY).agg(F.first("text").alias("text"))
    repaired = joined(lines, texts, KEY, "left").select(
        "conv_id", "block", "line", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each conversation's turns as ``role:text`` lines.

    Turns stream through the hash in order, so no conversation is ever held whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text")), strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], pa.int64()), pa.array([x for _, x in done], pa.string())], ["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block", "line")
    return lines.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")
