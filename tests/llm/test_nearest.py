"""Nearest neighbours, measured against brute force."""

import numpy as np
from pyspark.sql import functions as F

from civiclake.llm.nearest import NEIGHBOURS, embedding_neighbours, nearest_neighbours, scan_list
from civiclake.sources.tables import read_source

SCHEMA = "vec_id long, embedding array<float>, score int"


def plain_neighbours(rows: dict[int, np.ndarray], queries: list[int], n: int) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(sorted(rows))
    matrix = np.stack([rows[i] for i in ids]).astype(np.float64)
    out = {}
    for query in queries:
        scores = matrix @ np.asarray(rows[query], np.float64)
        order = np.lexsort((ids, -scores))
        out[query] = [(int(ids[i]), float(scores[i])) for i in order if ids[i] != query][:n]
    return out


def ranked(df) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list[tuple[int, float]]] = {}
    for row in df.orderBy("query_id", "rank").collect():
        found = out.setdefault(row["query_id"], [])
        assert row["rank"] == len(found) + 1
        found.append((row["vec_id"], row["score"]))
    return out


def test_recall_on_sample_embeddings(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        rows = {r["vec_id"]: r["embedding"] for r in read_source(spark, data_dir, "embeddings").collect()}
        usable = {i: np.array(v, float) for i, v in rows.items() if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
        expected = plain_neighbours(usable, [i for i in usable if i % 20 == 0], NEIGHBOURS)
        found = ranked(embedding_neighbours(spark, data_dir))
        assert found.keys() == expected.keys()
        assert all(len(found[q]) == len(expected[q]) for q in expected)
        hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
        assert hits >= 0.9 * sum(map(len, expected.values()))
        for query, near in found.items():
            assert near == sorted(near, key=lambda x: (-x[1], x[0]))
            assert np.allclose([s for _, s in near], [usable[i] @ usable[query] for i, _ in near], rtol=1e-12, atol=1e-12)


def test_recall_with_many_lists(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(60, 48))[rng.integers(0, 60, 6000)] + 0.6 * rng.normal(size=(6000, 48))) * rng.uniform(0.5, 2, (6000, 1))
    rows = {i: v.astype(np.float32) for i, v in enumerate(vectors)}
    docs = spark.createDataFrame([(i, v.tolist(), 0) for i, v in rows.items()], SCHEMA)
    found = ranked(nearest_neighbours(docs, F.col("vec_id") % 50 == 0))
    expected = plain_neighbours(rows, list(range(0, 6000, 50)), NEIGHBOURS)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * NEIGHBOURS * len(expected)


def test_one_very_long_vector_hides_no_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= 10_000
    rows = {i: v.astype(np.float32) for i, v in enumerate(vectors)}
    docs = spark.createDataFrame([(i, v.tolist(), 0) for i, v in rows.items()], SCHEMA)
    found = ranked(nearest_neighbours(docs, F.col("vec_id") % 30 == 0))
    expected = plain_neighbours(rows, list(range(0, 900, 30)), NEIGHBOURS)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * NEIGHBOURS * len(expected)


def test_unusable_vectors_ties_and_few_candidates(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.5, 2.0], 1), (4, None, 1), (5, [0.0, 0.0], 1), (6, [float("nan"), 1.0], 1), (7, [float("inf"), 1.0], 1), (8, [1.0, None], 1), (9, [1.0], 1), (None, [1.0, 1.0], 1)]
    found = ranked(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(0, 4, 5, 6)))
    assert found == {0: [(1, 1.0), (2, 1.0), (3, 0.5)]}


def test_empty_tables(spark):
    for rows in ([], [(1, None, 1)], [(1, [1.0, 2.0], 1)]):
        assert nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect() == []


def test_scan_keeps_equal_distances():
    rng = np.random.default_rng(4)
    rows = np.repeat(rng.normal(size=(300, 32)), 4, axis=0)
    queries = rows[:3] + 0.01
    query, row = scan_list(queries, rows, 8)
    exact = ((rows[None] - queries[:, None]) ** 2).sum(axis=2)
    for q in range(3):
        limit = np.sort(exact[q])[7]
        assert {int(i) for i in np.flatnonzero(exact[q] < limit - 1e-3)} <= set(row[query == q].tolist())
