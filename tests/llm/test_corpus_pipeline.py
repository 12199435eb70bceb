"""The pipeline from raw documents to tokens, stage by stage."""

import random

import corpus_pipeline
from civiclake.llm.bpe import load_vocabulary
from civiclake.sources.tables import read_source

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, kept int"


def prose(rng: random.Random, words: int) -> str:
    """Made-up sentences."""
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(words))


def run_stages(spark, docs):
    results = []
    for _, step in corpus_pipeline.STAGES:
        docs = step(spark, docs, "").cache()
        results.append(docs)
    return results


def test_each_stage_decides(spark):
    rng = random.Random(9)
    passage, text = prose(rng, 60), prose(rng, 200)
    rows = [(i, prose(rng, 150), "en", "web") for i in range(60)]
    rows += [(100, text, "en", "web"), (101, text + " end", "en", "web"), (102, text, "en", "books"), (103, prose(rng, 100) + " " + passage, "en", "web"), (104, passage + " " + prose(rng, 100), "en", "books")]
    rows += [(200, None, None, None), (201, "", "en", "web"), (202, "too short", "en", "web"), (203, "again and again " * 50, "en", "web")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), 3, 4) for r in rows], SCHEMA)
    good, single, cut, mixed, tokens = run_stages(spark, docs)
    ids = lambda df: {r["doc_id"] for r in df.collect()}
    assert all(df.columns == docs.columns for df in (good, single, cut, mixed))
    assert ids(docs) - ids(good) == {200, 201, 202, 203}
    assert ids(good) - ids(single) == {101, 102}
    rest = {r["doc_id"]: r for r in cut.collect()}
    assert passage in rest[103]["text"] and passage not in rest[104]["text"]
    assert all(r["n_chars"] == len(r["text"]) and r["copies"] == 3 for r in rest.values())
    assert ids(mixed) == ids(cut) and mixed.where("doc_id = 104").count() >= 1
    encode = lambda text: next(load_vocabulary().encode([text])).tolist()
    assert all(r["token_ids"] == encode(rest[r["doc_id"]]["text"]) for r in tokens.collect())


def test_empty_table(spark):
    assert [df.count() for df in run_stages(spark, spark.createDataFrame([], SCHEMA))] == [0] * 5


def test_sample_corpus(spark, odd_dir):
    found = corpus_pipeline.run(spark, odd_dir)
    documents = read_source(spark, odd_dir, "documents")
    assert found.columns == [c for c in documents.columns if c != "text"] + ["token_ids"]
    assert 0 < found.select("doc_id").distinct().count() < documents.count()
