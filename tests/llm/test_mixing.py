"""Source mixtures: weights, budgets and order."""

import math
from collections import Counter, defaultdict

import pytest

from civiclake.llm import mixing
from civiclake.llm.mixing import mix_sources, source_mixture
from civiclake.sources.tables import read_source

SCHEMA = "doc_id long, text string, source string, total int, blocks int"


def corpus(spark, sizes: dict):
    """Documents of nine words (ten tokens) for each source."""
    rows = [(i, "a b c d e f g h i", source, 1, 1) for source, n in sizes.items() for i in range(n)]
    return spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(rows)], SCHEMA)


def read_tokens(plan) -> Counter:
    tokens: Counter = Counter()
    for row in plan.collect():
        tokens[row["source"]] += row["tokens"]
    return tokens


def test_repetition_limit_and_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 300)  # several blocks a source
    sizes = {"web": 800, "books": 200, "code": 40, None: 20}
    plan = mix_sources(corpus(spark, sizes), repeat_limit=2.0).cache()
    tokens = read_tokens(plan)
    passes = {s: tokens[s] / (10 * n) for s, n in sizes.items()}
    assert passes["web"] == 1 and abs(passes[None] - 2) < 0.06
    # weights are powers of the shares: log passes fall linearly with log size
    slope = math.log(2) / math.log(800 / 20)
    for source, n in sizes.items():
        assert abs(passes[source] - (800 / n) ** slope) < 10 / n + 0.01
    copies = defaultdict(set)
    for row in plan.collect():
        copies[row["source"], row["doc_id"]].add(row["epoch"])
    assert len(copies) == sum(sizes.values())  # every document is read
    assert all(epochs == set(range(len(epochs))) for epochs in copies.values())


def test_target_entropy(spark):
    sizes = {"web": 900, "books": 90, "code": 10}
    tokens = read_tokens(mix_sources(corpus(spark, sizes), entropy=0.8))
    shares = [n / sum(tokens.values()) for n in tokens.values()]
    assert abs(-sum(p * math.log(p) for p in shares) - 0.8) < 0.01


def test_order_is_a_permutation_within_each_source(spark):
    rows = mix_sources(corpus(spark, {"web": 300})).orderBy("epoch", "block", "position").collect()
    ids = [r["doc_id"] for r in rows]
    assert sorted(ids) == list(range(300)) and ids != sorted(ids)


def test_null_texts_repeated_rows_and_one_source(spark):
    docs = spark.createDataFrame([(1, None, None, 1, 1), (1, None, None, 1, 1), (None, "", None, 1, 1)], SCHEMA)
    assert sorted((str(r["doc_id"]), r["tokens"], r["epoch"]) for r in mix_sources(docs).collect()) == [("1", 2, 0), ("1", 2, 0), ("None", 2, 0)]


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sample_corpus(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    docs = {r["doc_id"]: r["source"] for r in read_source(spark, data_dir, "documents").select("doc_id", "source").collect()}
    found = source_mixture(spark, data_dir).collect()
    assert {r["doc_id"]: r["source"] for r in found} == docs
