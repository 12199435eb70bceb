"""The byte network: chunks, learning on made-up texts, and accuracy on documents held out."""

import os
import random
import zlib

import numpy as np

from civiclake.llm.byte_classifier import CHUNK, EMBEDDING, STEP, STRIDE, WIDTH, ByteNetwork, cut_chunks, fit_network, quality_scores, score_documents
from civiclake.sources.tables import read_source

from tests.conftest import data_root


def test_chunks_cover_the_whole_text():
    texts = [b"", b"a", bytes(range(1, 256)) * 9, b"x" * CHUNK, b"y" * (CHUNK + 1), b"z" * STEP]
    chunks, _, counts = cut_chunks(texts)
    at = 0
    for text, count in zip(texts, counts):
        covered = b"".join(row[:STEP].tobytes() for row in chunks[at : at + count - 1]) + chunks[at + count - 1].tobytes()
        assert covered.rstrip(b"\0") == text
        at += count
    assert at == len(chunks)


def test_filters_reach_the_last_byte():
    network = ByteNetwork()
    for size in (1, 7, 9, 10, 11, 12, CHUNK - 1, CHUNK, CHUNK + 1, STEP + CHUNK - 3):
        chunks, places, _ = cut_chunks([b"a" * size])
        left = size - (len(chunks) - 1) * STEP
        assert places[-1] * STRIDE - STRIDE + WIDTH >= left and places[-1] <= (CHUNK - WIDTH) // STRIDE + 1
    network.weights["filters"][:-EMBEDDING] = 0
    pooled = [network.pool(*cut_chunks([b"a" * 11 + end])[:2])[0] for end in (b"b", b"c")]
    assert (pooled[0] != pooled[1]).any()


def made_up_texts(n: int) -> list[tuple[int, str, int]]:
    """Good texts are words, bad ones are strings of digits and marks."""
    rng = random.Random(8)
    good = lambda: " ".join(rng.choices(["river", "stone", "walked", "quietly", "under", "the", "old", "bridge"], k=rng.randint(5, 400)))
    bad = lambda: "".join(rng.choices("0123456789#$% ", k=rng.randint(30, 2000)))
    return [(i, good() if i % 2 else bad(), i % 2) for i in range(n)]


def test_learns_and_scores_odd_texts(spark):
    rows = made_up_texts(400)
    labelled = spark.createDataFrame(rows[:300], "doc_id long, text string, quality int")
    network = fit_network(labelled.drop("quality"), labelled)
    docs = spark.createDataFrame([*((*r[:2], r[2]) for r in rows[300:]), (900, None, 1), (901, "", 1), (902, "the old bridge " * 20_000, 1), (None, "a", 1)], "doc_id long, text string, score int")
    scores = {r["doc_id"]: r["score"] for r in score_documents(docs, network).collect()}
    assert all((scores[i] > 0.5) == good for i, _, good in rows[300:])
    assert abs(scores[900] - scores[901]) < 1e-6 and scores[902] > 0.5
    assert all(0 <= s <= 1 for s in scores.values())


def test_labels_of_one_class_or_none(spark):
    for rows in ([], [(1, "a", 1), (2, "b", 1)]):
        labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
        network = fit_network(labelled.drop("quality"), labelled)
        assert ((network.score([b"", b"text"]) >= 0.5) & (network.score([b"", b"text"]) < 1)).all()
    assert score_documents(spark.createDataFrame([], "doc_id long, text string"), ByteNetwork()).collect() == []


def test_held_out_accuracy(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    rows = quality_scores(spark, data_dir).collect()
    labels = {r["doc_id"]: r["quality"] for r in read_source(spark, data_dir, "labels").collect()}
    for row in rows[:500]:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    held = [(r["score"], labels[r["doc_id"]]) for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    score, label = np.array(held).T
    rank = score.argsort().argsort()
    area = (rank[label == 1].mean() - (label.sum() - 1) / 2) / (label == 0).sum()
    assert area > 0.85
    assert np.mean((score >= 0.3) == label) > max(label.mean(), 1 - label.mean())
