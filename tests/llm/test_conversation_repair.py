"""Conversation repair, checked against a plain search over all edits.  The turns are made up for the tests."""

import random
from functools import cache
from hashlib import sha256
from itertools import groupby

import pytest

from civiclake.llm.conversation_repair import Turn, repair, repair_conversations, report_repairs

SPACES = " \t\n\x0b\x0c\r"


def plain_faults(turns: list[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for _, role, text in turns:
        text_end = text.rstrip(SPACES)[-1:]
        faults.append("blank" if not text_end else "duplicate" if (role, text) in seen else "truncated" if text_end not in ".!?" else None)
        seen.add((role, text))
    return faults


def plain_repair(turns: list[tuple], faults: list[str | None]) -> tuple[int, str, str]:
    """(cost, letters, repaired text) by trying every edit of every turn, with at most three inserts in a row."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(at: int, last: str, inserted: int) -> tuple[int, str, tuple]:
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def way(cost, letter, line, *state):
            after = rest(*state)
            ways.append((cost + after[0], letter + after[1], line + after[2]))

        for role in ("user", "assistant"):
            if inserted < 3 and role[0] in follows[last]:
                way(3, "I", (f"{role}:",), at, role[0], inserted + 1)
        if at < len(turns):
            way(4, "D", (), at + 1, last, 0)
            _, own, text = turns[at]
            extra = 3 * (faults[at] == "truncated")
            for letter, cost, role in (("K", 0, own), ("R", 3, "user"), ("R", 3, "assistant")):
                if faults[at] in (None, "truncated") and role and role[0] in follows[last]:
                    way(cost + extra, letter, (f"{role}:{text}",), at + 1, role[0], 0)
        return min(ways, default=(10**9, "", ()))

    cost, letters, said = rest(0, "", 0)
    return cost, letters, "\n".join(said)


def plain_report(turns: list[tuple]) -> tuple:
    """The report on turns that are in order."""
    faults = plain_faults(turns)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, text = plain_repair(turns, faults)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, sha256(text.encode()).hexdigest())


def random_turns(rng: random.Random, most: int) -> list[tuple]:
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", " "], ["One.", "Two!", "Three?", "cut", "", " \n", "Four. \t", "é.", "Cut é"]
    turns = [(rng.choice([None, *range(most + 3)]), rng.choice(roles), rng.choice(texts) + rng.choice(["", " Indeed."])) for _ in range(rng.randint(1, most))]
    return sorted(turns, key=lambda t: (t[0] is not None, t))


def test_equals_plain_search(spark):
    rng = random.Random(11)
    conversations = {i: random_turns(rng, 9) for i in range(400)}
    rows = [(i, *turn) for i, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    found = report_repairs(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: plain_report(turns) for i, turns in conversations.items()}


def test_portions_change_nothing():
    rng = random.Random(2)
    for most in (5, 12, 60):
        for _ in range(60):
            turns = random_turns(rng, most)
            found = [Turn(*turn, fault) for turn, fault in zip(turns, plain_faults(turns))]
            whole = list(repair(found))
            assert "".join(e.edit for e in whole) == plain_repair(turns, plain_faults(turns))[1]
            assert all(list(repair(found, portion)) == whole for portion in (1, 2, 3, 7))


def test_edits_nulls_and_clashing_columns(spark):
    schema = "conv_id string, turn int, role string, text string, seen string, edit int"
    rows = [("a", 2, "user", "Hi.", "x", 1), ("a", 2, "user", "Hi.", "y", 2), ("a", None, "system", "Be kind.", "x", 1), ("b", 1, None, None, "x", 1), (None, 1, "assistant", "Yes.", None, None)]
    found = [tuple(r) for r in repair_conversations(spark.createDataFrame(rows, schema)).collect()]
    by_conversation = {k: [r[1:4] for r in own] for k, own in groupby(found, key=lambda r: r[0])}
    assert by_conversation == {
        "a": [("K", "system", "Be kind."), ("K", "user", "Hi."), ("D", None, None), ("I", "assistant", "")],
        "b": [("D", None, None)],
        None: [("I", "user", ""), ("K", "assistant", "Yes.")],
    }
    assert report_repairs(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("turns", [3000])
def test_long_conversation(spark, turns):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(turns)]
    report = report_repairs(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (report["cost"], report["audit"]) == (0, "K" * turns)
