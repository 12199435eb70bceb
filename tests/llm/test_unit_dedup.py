"""Repeated lines and paragraphs, checked against a plain version."""

import random
import re

import pytest

from civiclake.llm import unit_dedup
from civiclake.llm.unit_dedup import UNITS, deduplicated_passages, remove_repeated_units
from civiclake.sources.tables import read_source


def plain_units(text: str, unit: str) -> list[tuple[int, int, str]]:
    """(start, end, normalised text) of every unit."""
    if unit != "passage":
        return [(*m.span(), " ".join(m[0].lower().split())) for m in UNITS[unit].finditer(text)]
    words = [(m.start(), m.end(), m[1]) for m in re.finditer(r"(\S+)\n?", text)]
    ends, length = [], 0
    for at, (_, end, word) in enumerate(words, 1):
        length += 1
        if word[-1] in ".,;:!?" or text[end - 1] == "\n" or length == 20 or at == len(words):
            ends.append(at)
            length = 0
    found = []
    for first in [0, *ends]:
        last = next((e for e in ends if e - first >= 20), None)
        if last:
            found.append((words[first][0], words[last - 1][1], " ".join(w.lower() for _, _, w in words[first:last])))
    return found


def plain_removal(rows: list[tuple[int, str | None]], unit: str = "line") -> dict[int, tuple[str | None, list[tuple[int, int]]]]:
    """Each document's rest and the removed spans, unit by unit in order of doc_id."""
    seen, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        gone = set()
        for start, end, normal in plain_units(text or "", unit):
            first_doc, first_end = seen.setdefault(normal, (doc, end))
            if normal and (first_doc != doc or start >= first_end):
                gone.update(range(start, end))
        cuts = [(i, next(j for j in range(i, len(text) + 1) if j not in gone)) for i in sorted(gone) if i - 1 not in gone]
        out[doc] = (None if text is None else "".join(c for i, c in enumerate(text) if i not in gone), cuts)
    return out


def removed(df) -> dict:
    return {r["doc_id"]: (r["text"], [tuple(s) for s in r["removed"]]) for r in df.collect()}


@pytest.mark.parametrize("unit", ["line", "paragraph", "passage"])
def test_equals_plain_version(spark, unit, monkeypatch):
    rng = random.Random(7)
    lines = ["".join(rng.choices("abc é", k=rng.randint(0, 50))) for _ in range(30)]
    rows = [(i, rng.choice(["\n", "\n\n", "\n \n"]).join(rng.choices(lines, k=rng.randint(0, 8)))) for i in range(100)]
    rows += [(200, None), (201, ""), (202, "\n\n\n"), (203, "The same line as the next.\nThe  SAME line as the next. \nThe same line as the next."), (204, "The same line as the next.")]
    words = ["one", "Two,", "three.", "four", "five;\n", "six", "İ"]
    shared = [" ".join(rng.choices(words, k=60)) for _ in range(4)]
    rows += [(i, " ".join([*rng.choices(words, k=rng.randint(0, 9)), rng.choice(shared)[rng.randint(0, 99) :], *rng.choices(words, k=5)])) for i in range(300, 340)]
    rows += [(400, "again, " * 90), (401, "x " * 90), (402, "and x " * 5 + "x " * 30)]
    monkeypatch.setattr(unit_dedup, "BUCKET_BYTES", 3000)
    monkeypatch.setattr(unit_dedup, "PORTION", 50)
    found = remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), unit)
    assert removed(found) == plain_removal(rows, unit)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    line = "A line that is long enough to count."
    docs = spark.createDataFrame([(1, line, 1), (1, line, 1), (2, line, 1), (None, line, None)], "doc_id long, text string, removed int")
    found = [(r["doc_id"], r["text"]) for r in remove_repeated_units(docs).collect()]
    assert sorted(found, key=str) == [(1, line), (1, line), (2, ""), (None, line)]


def test_short_lines_go_unless_a_least_length_is_asked(spark):
    docs = spark.createDataFrame([(1, "Menu\n\nx\n"), (2, "menu\n\nx\nnew")], "doc_id long, text string")
    assert removed(remove_repeated_units(docs))[2] == ("\nnew", [(0, 5), (6, 8)])
    assert removed(remove_repeated_units(docs, min_chars=4))[2] == ("\nx\nnew", [(0, 5)])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sample_corpus(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = [tuple(r) for r in read_source(spark, data_dir, "documents").select("doc_id", "text").collect()]
    assert removed(deduplicated_passages(spark, data_dir)) == plain_removal(rows, "passage")


def test_empty_table(spark):
    assert remove_repeated_units(spark.createDataFrame([], "doc_id long, text string")).collect() == []
