"""Repairs are compared with a search over whole letter strings. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from listing_analytics.llm import conversations as ops

NEXT = {"": ["system", "user"], "s": ["user"], "u": ["assistant"], "a": ["user"]}


def plain_repair(rows: list[tuple]) -> dict:
    """The cheapest repair by keeping the best whole result for every state; rows are in order."""
    seen, faults, best = set(), [], {"": (0, "", ())}
    for role, text in rows:
        letters = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not letters else "duplicate" if (role, text) in seen else "" if letters[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)

    def put_in(states: dict) -> dict:
        for _ in range(3):
            for state, (cost, audit, lines) in list(states.items()):
                role = "assistant" if state == "u" else "user"
                new = (cost + 2, audit + "I", (*lines, f"{role}:"))
                states[role[0]] = min(states.get(role[0], new), new)
        return states

    for (role, text), fault in zip(rows, faults, strict=True):
        after: dict = {}

        def offer(state, new, after=after):
            after[state] = min(after.get(state, new), new)

        for state, (cost, audit, lines) in put_in(dict(best)).items():
            offer(state, (cost + 3, audit + "D", lines))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                new_role = "assistant" if state == "u" else "user"
                offer(new_role[0], (cost + 2 + cut, audit + "R", (*lines, f"{new_role}:{text}")))
                if role[:1] in [x[0] for x in NEXT[state]]:
                    offer(role[0], (cost + cut, audit + "K", (*lines, f"{role}:{text}")))
        best = after
    cost, audit, lines = min(x for state, x in put_in(best).items() if state in ("", "a"))
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows[:-1], rows[1:], strict=True)]
    return {
        "blank": faults.count("blank"), "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"),
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit,
        "sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def made_up(n: int, seed: int = 5) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv in range(n):
        for turn in sorted(rng.sample(range(20), rng.choice([1, 2, 3, 5, 8, 13]))):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""])
            rows.append((conv, turn, role, rng.choice(["Yes.", "No!", "cut off", " \n", "a.b", f"{conv} {turn}?", "x. \t"])))
    return rows


@pytest.mark.parametrize("block_bits", [12, 1])
def test_repairs_equal_a_plain_search(spark, monkeypatch, block_bits):
    # Blocks of two turns make conversations cross many of them.
    monkeypatch.setattr(ops, "BLOCK_BITS", block_bits)
    rows = made_up(150) + [(None, None, None, None), (None, 1, "user", "Hi."), (None, 1, "user", "Hi."), (None, 1, "user", "Hi.")]
    report, repaired = ops.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    digests = {r.conv_id: r.sha256 for r in ops.conversation_digests(repaired).collect()}
    got = {r.conv_id: r.asDict() for r in report.collect()}
    wanted = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: -1 if r[1] is None else r[1]):
        wanted[conv].append((turn, " " if role is None else role, " " if text is None else text))
    assert set(got) == set(wanted)
    empty = hashlib.sha256(b"").hexdigest()
    for conv, turns in wanted.items():
        want = plain_repair([t[1:] for t in turns])
        numbers = [t for t, *_ in turns if t is not None]
        want["gaps"] = max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert {**got[conv], "sha256": digests.get(conv, empty)} == {"conv_id": conv, **want}, turns


def test_no_conversations(spark):
    report, repaired = ops.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == ops.conversation_digests(repaired).count() == 0


def test_long_conversation_of_one_text(spark):
    rows = [(1, t, "user", "Again.") for t in range(9000)] + [(1, 9000, "assistant", "x" * 100_000 + "."), (1, None, "user", None)]
    report, repaired = ops.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = report.first()
    assert (row.duplicate, row.blank, row.cost, row.audit) == (8999, 1, 27_000, "DK" + "D" * 8999 + "K")
    assert [len(r.text) for r in repaired.orderBy("block", "line").collect()] == [6, 100_001]
