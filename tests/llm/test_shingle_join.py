"""Near-copy components, checked against a comparison of all pairs of shingle sets."""

import random
import re

import numpy as np
import pytest

from civiclake.llm import shingle_join
from civiclake.llm.components import connected_components
from civiclake.llm.shingle_join import document_components, search_group, similar_documents
from civiclake.sources.tables import read_source

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_components(rows: list[tuple[int, str | None]], words: int, percent: int) -> dict[int, tuple[int, int]]:
    """(n_shingles, component) per document, by comparing every two sets that share a shingle."""
    sets = {}
    for doc, text in rows:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(words, len(found))
        sets[doc] = {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if found else set()
    root = {doc: doc for doc in sets}

    def top(doc: int) -> int:
        while root[doc] != doc:
            doc = root[doc]
        return doc

    owners: dict[tuple, list[int]] = {}
    for doc in sorted(sets):
        overlap: dict[int, int] = {}
        for shingle in sets[doc]:
            for other in owners.setdefault(shingle, []):
                overlap[other] = overlap.get(other, 0) + 1
            owners[shingle].append(doc)
        for other, n in overlap.items():
            if 100 * n >= percent * (len(sets[doc]) + len(sets[other]) - n):
                a, b = sorted((top(doc), top(other)))
                root[b] = a
    return {doc: (len(s), top(doc)) for doc, s in sets.items()}


def components(df) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def made_up_corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    rows: list[tuple[int, str | None]] = []
    for group in range(25):
        text = rng.choices(vocabulary, k=rng.randint(3, 120))
        for _ in range(rng.randint(1, 9)):
            text = [rng.choice(vocabulary) if rng.random() < 0.01 else w for w in text]  # a chain of small changes
            rows.append((len(rows), " ".join(text)))
    rng.shuffle(rows)
    return rows + [(900, None), (901, ""), (902, " \t\n"), (903, "One"), (904, "one"), (905, "one two"), (906, "ONE  two\n"), (907, "é one two"), (908, "É one two")]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_equals_plain_version(spark, monkeypatch, words, percent):
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert components(similar_documents(docs, words, percent)) == plain_components(rows, words, percent)
    for limit, size in (("GROUP_PART", 3), ("PART_SHINGLES", 60)):  # groups in parts give the same result
        with monkeypatch.context() as patch:
            patch.setattr(shingle_join, limit, size)
            assert components(similar_documents(docs, words, percent)) == plain_components(rows, words, percent)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    rows = [(5, "a b c d", 1, 2), (5, "a b c d", 1, 2), (2, "a b c d", 3, 4), (None, "a b c d", 5, 6), (None, None, None, None)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string, keys int, first int")).collect()
    assert sorted(map(tuple, found), key=str) == [(2, 2, 2), (5, 2, 2), (5, 2, 2), (None, 0, None), (None, 2, None)]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sample_corpus(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = [(r[0], r[1]) for r in read_source(spark, data_dir, "documents").select("doc_id", "text").collect()]
    assert components(document_components(spark, data_dir)) == plain_components(rows, 3, 90)


def test_search_finds_every_link_of_a_group():
    rng = np.random.default_rng(2)
    base = np.unique(rng.integers(0, 1 << 60, 400).astype(np.uint64))
    sets = [np.unique(np.concatenate([rng.permutation(base)[: len(base) - cut], rng.integers(0, 1 << 60, cut).astype(np.uint64)])) for cut in (0, 5, 15, 40, 120, 300, 0)]
    root = search_group(sets, 80)
    linked = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    seen = {0}
    for _ in sets:
        seen |= {j for j in range(len(sets)) for i in seen if linked(sets[i], sets[j])}
    assert {i for i, r in enumerate(root) if r == 0} == seen


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 150)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in [*range(100, 160), 200]}
