"""Conversation repair: the cheapest edits that make a conversation well formed.

A conversation is well formed when, after at most one system turn, user and
assistant take turns and the assistant has the last word; an empty one is too.

Its repairs are the derivations of a weighted hypergraph.  An item states that
the first i turns are done and who spoke last; a deduction joins it with the
item of one edit.  Knuth's agenda pops the lightest item, by cost and then by
the letters of its edits, so an item is final when it is popped, and the search
ends with the goal.  This holds because a deduction never makes an item lighter
and keeps the order of its parts: repairs of the same turns at the same cost
are never prefixes of each other.

A long conversation goes through in portions.  What all repairs that can still
win have in common is settled and leaves the memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import groupby, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Costs of the edits: delete a turn, insert an empty one, keep it, change its role; and of a truncated turn that stays.
COSTS, TRUNCATED_COST = {"D": 4, "I": 3, "K": 0, "R": 3}, 3
#: Who may speak after whom, by initials; and after whom a conversation may end.
NEXT, ENDS = {"": "su", "s": "u", "u": "a", "a": "u"}, ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Inserts and one deletion turn any state into one that is as good as another; a state dearer by more can't win.
DETOUR = 2 * COSTS["I"] + COSTS["D"]
#: Turns that are searched at once, and rows in a batch that is sent on.
PORTION, BATCH = 1000, 5000
_SPACES = " \t\n\x0b\x0c\r"


class Turn(NamedTuple):
    """A turn as it was found, with its first fault: blank, duplicate, truncated or none."""

    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """What is done about a turn, or an inserted one; ``role`` is null if the turn goes."""

    edit: str
    role: str | None
    found: Turn | None


Value = tuple[int, int, str]  # cost, turns done, letters of the edits


def lightest(axioms: dict[tuple, Value], deduce: Callable[[tuple, dict], Iterable[tuple[tuple, Value]]], goals: set[tuple]) -> dict[tuple, Value]:
    """Items with their lightest derivations, popped in order of weight until all goals are among them."""
    agenda = [(value, item) for item, value in axioms.items()]
    heapify(agenda)
    final: dict[tuple, Value] = {}
    while agenda and not goals <= final.keys():
        value, item = heappop(agenda)
        if item not in final:
            final[item] = value
            for other, weight in deduce(item, final):
                if other not in final:
                    heappush(agenda, (weight, other))
    return final


def _edits_of(turn: Turn, at: int) -> Iterator[tuple[tuple, Value]]:
    """Items (edit, place, resulting speaker or none) of one turn."""
    yield ("edit", at, None), (COSTS["D"], 1, "D")
    if turn.fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST * (turn.fault == "truncated")
        for speaker in {*ROLES, turn.role[:1]} - {""}:
            letter = "K" if speaker == turn.role[:1] else "R"
            yield ("edit", at, speaker), (COSTS[letter] + extra, 1, letter)


def _deduce(item: tuple, final: dict[tuple, Value]) -> Iterator[tuple[tuple, Value]]:
    """Join a newly final item with those it fits."""
    kind, at, speaker = item
    if kind == "done":
        last = [(item, speaker)]
        edits = [("edit", at, s) for s in (None, *NEXT[speaker])] + [("insert", 0, s) for s in NEXT[speaker]]
        if speaker in ENDS:
            yield ("end", at, ""), final[item]
    elif kind == "end":
        return
    else:
        places = [at] if kind == "edit" else {i[1] for i in final if i[0] == "done"}
        last = [(("done", i, s), s) for i in places for s in NEXT if speaker is None or speaker in NEXT[s]]
        edits = [item]
    for before, own in last:
        for edit in edits:
            if before in final and edit in final:
                joined = tuple(a + b for a, b in zip(final[before], final[edit]))
                yield ("done", before[1] + (edit[0] == "edit"), edit[2] or own), joined


def _settle(letters: str, turns: list[Turn], speaker: str) -> tuple[list[Edit], str]:
    """The edits that the letters stand for, on the first of the turns, and who speaks last."""
    edits, rest = [], iter(turns)
    for letter in letters:
        found = None if letter == "I" else next(rest)
        if letter == "D":
            edits.append(Edit(letter, None, found))
            continue
        speaker = found.role[0] if letter == "K" else NEXT[speaker][-1]
        edits.append(Edit(letter, found.role if letter == "K" else ROLES[speaker], found))
    return edits, speaker


def repair(turns: Iterable[Turn], portion: int = PORTION) -> Iterator[Edit]:
    """The cheapest edits of one conversation, in order; of several, those whose letters come first in the alphabet."""
    inserts = {("insert", 0, speaker): (COSTS["I"], 0, "I") for speaker in ROLES}
    turns, open_turns = iter(turns), []
    live, speaker = {"": (0, "")}, ""
    following = list(islice(turns, portion))
    while True:
        part, following = following, list(islice(turns, portion))
        first, last = len(open_turns), len(open_turns) + len(part)
        open_turns += part
        axioms = inserts | {("done", first, s): (cost, first, letters) for s, (cost, letters) in live.items()}
        axioms |= dict(own for at, turn in enumerate(part, first) for own in _edits_of(turn, at))
        if not following:
            final = lightest(axioms, _deduce, {("end", last, "")})
            yield from _settle(final["end", last, ""][2], open_turns, speaker)[0]
            return
        final = lightest(axioms, _deduce, {("done", last, s) for s in NEXT})
        reached = {item[2]: (value[0], value[2]) for item, value in final.items() if item[:2] == ("done", last)}
        least = min(cost for cost, _ in reached.values())
        live = {s: own for s, own in reached.items() if own[0] <= least + DETOUR}
        common = commonprefix([letters for _, letters in live.values()])
        settled, speaker = _settle(common, open_turns, speaker)
        yield from settled
        open_turns = open_turns[len(common) - common.count("I") :]
        live = {s: (cost, letters[len(common) :]) for s, (cost, letters) in live.items()}


def _found_turns(rows: Iterable[dict]) -> Iterator[Turn]:
    for row in rows:
        text = row["text"].strip(_SPACES)
        fault = "blank" if not text else "duplicate" if row["seen"] else "truncated" if text[-1] not in ".!?" else None
        yield Turn(row["turn"], row["role"], row["text"], fault)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for part in range(0, batch.num_rows, 100) for row in batch.slice(part, 100).to_pylist())


def _by_conversation(function: Callable[[object, Iterator[dict]], Iterator[dict]], schema: pa.Schema):
    """Apply a function to the rows of one conversation after the other, in the order of the partition."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for conversation, rows in groupby(_rows(batches), key=lambda row: row["conv_id"]) for row in function(conversation, rows))
        while part := list(islice(found, BATCH)):
            yield pa.RecordBatch.from_pylist(part, schema)

    return apply


def _arrow_schema(df: DataFrame, columns: str) -> tuple[StructType, pa.Schema]:
    """The schema of conv_id and some columns, for Spark and for Arrow."""
    empty = df.sparkSession.createDataFrame([], f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {columns}")
    return empty.schema, to_arrow_schema(empty.schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation in (conv_id, turn, role, text): conv_id, edit, role, text, turn, found_role, fault.

    The rows of a conversation lie in one partition, in order.  ``edit`` is K
    (keep), R (change the role), D (delete) or I (insert an empty turn); ``role``
    and ``text`` are those of the repaired turn and null for a deleted one, the
    last three columns those of the turn that was found.

    Turns are read in order of ``turn``, nulls first, then of role and text.  A
    null role or text counts as empty; a turn whose role is empty or unknown
    never stays as it is.  Blank turns and later copies of a turn always go.
    Rows without a conv_id are one conversation.  Other columns are ignored,
    and an empty table gives an empty result.
    """
    own = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = own.withColumn("seen", F.row_number().over(copies) > 1)
    order = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
    schema, arrow = _arrow_schema(turns, "edit string, role string, text string, turn long, found_role string, fault string")

    def edits(conversation: object, rows: Iterator[dict]) -> Iterator[dict]:
        for edit, role, found in repair(_found_turns(rows)):
            turn, found_role, text, fault = found or (None, None, "", None)
            yield {"conv_id": conversation, "edit": edit, "role": role, "text": text if role else None, "turn": turn, "found_role": found_role, "fault": fault}

    return order.mapInArrow(_by_conversation(edits, arrow), schema)


def _report(conversation: object, edits: Iterator[dict]) -> Iterator[dict]:
    faults, letters, digest = {"blank": 0, "duplicate": 0, "truncated": 0}, [], sha256()
    cost = illegal = distinct = 0
    between = ""
    lowest = highest = before = None
    for row in edits:
        letters.append(row["edit"])
        cost += COSTS[row["edit"]]
        if row["role"] is not None:
            cost += TRUNCATED_COST * (row["fault"] == "truncated")
            digest.update(f"{between}{row['role']}:{row['text']}".encode())
            between = "\n"
        if row["edit"] == "I":
            continue
        if row["fault"]:
            faults[row["fault"]] += 1
        illegal += before is not None and before + row["found_role"][:1] not in ("su", "ua", "au")
        before = row["found_role"][:1]
        if row["turn"] is not None:
            lowest = row["turn"] if lowest is None else lowest
            distinct += row["turn"] != highest
            highest = row["turn"]
    gaps = highest - lowest + 1 - distinct if distinct else 0
    yield {"conv_id": conversation, "gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}


def report_repairs(turns: DataFrame) -> DataFrame:
    """Faults and repair of every conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours that may
    not follow each other; ``audit`` holds the letters of the edits, and the
    digest is that of the repaired turns as lines of ``role:text``.
    """
    edits = repair_conversations(turns)
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    schema, arrow = _arrow_schema(turns, f"{counts}, audit string, repaired_sha256 string")
    return edits.mapInArrow(_by_conversation(_report, arrow), schema)
