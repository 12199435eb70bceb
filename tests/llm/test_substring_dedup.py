"""Repeated substrings, checked against a version that looks at every string of 50 bytes."""

import hashlib
import random

import numpy as np
import pytest

from civiclake.llm import substring_dedup
from civiclake.llm.substring_dedup import GRAM, LENGTH, REACH, deduplicated_substrings, find_earlier_windows, remove_repeated_substrings
from civiclake.llm.suffix_sort import blind_trie, sort_suffixes
from civiclake.sources.tables import read_source


def plain_removal(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, int, bytes]]:
    """(n_bytes, n_removed, n_spans, rest) per document, string by string."""
    texts = {doc: (text or "").encode() for doc, text in rows}
    first: dict[bytes, int] = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - LENGTH + 1):
            first.setdefault(texts[doc][i : i + LENGTH], doc)
    out = {}
    for doc, text in texts.items():
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - LENGTH + 1):
            if first[text[i : i + LENGTH]] < doc:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        rest = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(a == 0 and b == 1 for a, b in zip(b"\0" + gone, gone))
        out[doc] = (len(text), len(text) - len(rest), spans, rest)
    return out


def removed(df) -> dict[int, tuple[int, int, int, bytes]]:
    return {r["row"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in df.collect()}


def made_up_corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcde é日", k=rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(12)]
    rows: list[tuple[int, str | None]] = []
    for doc in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(rng.randint(1, 6))]
        rows.append((doc * 3 - 20, " ".join(parts)))
    exact = "x" + "".join(rng.choices("pqrst", k=LENGTH - 2)) + "y"
    return rows + [
        (1000, None), (1001, ""), (1002, "short"), (1003, exact), (1004, exact), (1005, exact[:-1]), (1006, "a" * 700), (1007, "a" * 400 + "b" * 90),
        (1008, "ab" * 300), (1009, "ba" * 300), (1010, exact + exact), (1011, passages[0] * 300),
    ]


def test_equals_plain_version(spark, monkeypatch):
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert removed(remove_repeated_substrings(docs)) == plain_removal(rows)
    # small buckets, slices and portions give the same result
    for name, size in (("BUCKET_BYTES", 9_000), ("SLICE_BYTES", 700), ("PACK_BYTES", 2_000), ("PORTION", 300), ("CONTEXT_PORTION", 40)):
        monkeypatch.setattr(substring_dedup, name, size)
    assert removed(remove_repeated_substrings(docs)) == plain_removal(rows)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    text = "The committee met again on the first Tuesday of the month to talk."
    rows = [(1, text, "k", 5, "r"), (1, text, "k", 5, "r"), (2, text + "!", None, None, None), (None, text, "k", 1, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, part int, row string")
    found = [(r["row"]["doc_id"], r["row"]["kept"], r["row"]["part"], bytes(r["kept"]).decode()) for r in remove_repeated_substrings(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, "k", 5, text), (1, "k", 5, text), (2, None, None, "!"), (None, "k", 1, text)], key=str)


def test_one_id_with_several_texts(spark):
    """They are kept whole, as it is not clear which of them a string belongs to."""
    long = "".join(random.Random(5).choices("abcdefgh ", k=900))
    rows = [(1, long[:300]), (2, "short"), (2, "other " + long), (2, None)]
    found = remove_repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["n_bytes"], r["n_removed"], bytes(r["kept"]).decode()) for r in found) == [(0, 0, ""), (5, 0, "short"), (300, 0, long[:300]), (906, 0, "other " + long)]


def test_empty_table(spark):
    assert remove_repeated_substrings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sample_corpus(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = [(r[0], r[1]) for r in read_source(spark, data_dir, "documents").select("doc_id", "text").collect()]
    found = {(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in deduplicated_substrings(spark, data_dir).collect()}
    assert found == {(doc, *x[:3], hashlib.sha256(x[3]).hexdigest()) for doc, x in plain_removal(rows).items()}


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    data = np.concatenate([rng.integers(0, 3, 900), np.zeros(600), rng.integers(0, 255, 200), np.tile([1, 2], 200), np.zeros(60)]).astype(np.uint8)
    starts = rng.permutation(len(data) - 60)
    order, first = sort_suffixes(data, starts, 50)
    texts = [data[s : s + 50].tobytes() for s in starts[order]]
    assert texts == sorted(texts)
    assert first.tolist() == [i == 0 or texts[i] != texts[i - 1] for i in range(len(texts))]


def test_blind_trie_orders_and_groups():
    texts = [b"aaab", b"aaaa", b"abaa", b"aaab", b"zaaa", b"aaba"]
    assert blind_trie(texts) == [[1], [0, 3], [5], [2], [4]]


def test_both_sides_of_an_anchor_are_sorted_once(monkeypatch):
    """The work for an anchor must not grow with the number of windows that hold it."""
    rng = np.random.default_rng(4)
    around = rng.integers(97, 99, (400, REACH + LENGTH + 2)).astype(np.uint8)
    around[:, REACH : REACH + GRAM] = 97
    around[200:, 10:65] = around[:200, 10:65]
    around[:, -2:] = REACH, LENGTH
    calls = []
    monkeypatch.setattr(substring_dedup, "sort_suffixes", lambda *args: calls.append(args) or sort_suffixes(*args))
    low, high = find_earlier_windows(around, np.arange(400))
    assert len(calls) == 2
    windows = [[row[s : s + LENGTH].tobytes() for s in range(REACH + 1)] for row in around]
    for row in range(400):
        found = [s for s in range(REACH + 1) if any(windows[i][s] == windows[row][s] for i in range(row))]
        assert (low[row], high[row]) == ((found[0], found[-1]) if found else (REACH + 1, -1))
