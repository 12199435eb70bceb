"""Approximate nearest neighbours: inverted lists with an adaptive scan of dimensions.

Vectors are put into lists around trained centres.  A query scans the lists
nearest to it.  Within a list, vectors are rotated at random, so that the
distance over the first columns estimates the whole; after each block of
columns a hypothesis test drops the candidates that can hardly be among the
nearest, and only the others are measured in full.

The measure is the largest inner product.  For the lists it is turned into a
smallest distance by one more coordinate that brings all vectors to the same
length; the scan subtracts each candidate's squared length instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civiclake.llm.staging import stage
from civiclake.sources.tables import read_source

NEIGHBOURS = 20
#: Most vectors that the centres are trained on, most lists, and rounds of training.
TRAIN_ROWS, MAX_LISTS, ROUNDS = 20_000, 2048, 8
#: Share of the lists that each query scans.
PROBE_SHARE = 0.6
#: Columns measured between two tests, and how sure a test must be before it drops a candidate.
BLOCK, CONFIDENCE = 16, 1.5
#: Bound of a distance's rounding error, as a share of the squared lengths of its two vectors.
ROUNDING = 1e-12
#: Most candidates measured between two updates of the best distances.
MAX_PORTION = 2_000
#: A list is dealt out in parts of at most about this many candidates and this many queries.
LIST_PART, QUERY_PART = 20_000, 2_000
SEED = 11


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that can be compared: finite, not zero, of the most common length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (length["n"] if length else 0))


def train_centres(sample: np.ndarray, lists: int, seed: int = SEED) -> np.ndarray:
    """k-means centres of a sample."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(ROUNDS):
        nearest = nearest_centres(sample, centres, 1)[:, 0]
        count = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def nearest_centres(rows: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Indexes of each row's ``n`` nearest centres."""
    distance = (centres**2).sum(axis=1) - 2 * rows @ centres.T
    return np.argpartition(distance, min(n, len(centres)) - 1, axis=1)[:, :n]


def level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more coordinate that gives them all the length ``longest``."""
    return np.concatenate([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))[:, None]], axis=1)


def scan_list(queries: np.ndarray, rotated: np.ndarray, budget: int, offset: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) pairs of rows that may be among a query's ``budget`` nearest in a list.

    The distance is the squared Euclidean one plus the candidate's ``offset``.
    With minus its squared length as offset, the nearest candidates are those
    with the largest inner product, and no vector's length blurs another's.
    Candidates come in growing portions.  Each portion is measured by blocks of
    columns, and after each block the pairs whose distance so far is too large
    for their query's best ones are dropped.  Equal distances are never dropped.
    """
    offset = np.zeros(len(rotated)) if offset is None else offset
    query_error, row_error = (ROUNDING * (x**2).sum(axis=1) for x in (queries, rotated))
    width, portion, at = queries.shape[1], 4 * budget, 0
    best = np.full((len(queries), budget), np.inf)
    kept = []
    while at < len(rotated):
        part, shift, error = (x[at : at + portion] for x in (rotated, offset, row_error))
        limit = best.max(axis=1)
        blocks = [(i, min(i + BLOCK, width)) for i in range(0, width, BLOCK)]
        if np.isinf(limit[0]):  # nothing to compare with yet
            blocks = [(0, width)]
        start, end = blocks[0]
        head, own = part[:, start:end], queries[:, start:end]
        so_far = (head**2).sum(axis=1) + (own**2).sum(axis=1)[:, None] - 2 * own @ head.T
        room = np.maximum(limit[:, None] - shift, 0) * (1 + CONFIDENCE / np.sqrt(end)) ** 2
        query, row = np.nonzero(so_far * (width / end) <= room + query_error[:, None] + error)
        so_far = so_far[query, row]
        for start, end in blocks[1:]:
            gap = part[row, start:end] - queries[query, start:end]
            so_far = so_far + np.einsum("ij,ij->i", gap, gap)
            slack = (1 + CONFIDENCE / np.sqrt(end)) ** 2 if end < width else 1
            near = so_far * (width / end) <= np.maximum(limit[query] - shift[row], 0) * slack + query_error[query] + error[row]
            query, row, so_far = query[near], row[near], so_far[near]
        distance = so_far + shift[row]
        kept.append((query, row + at, distance))
        distances = np.full((len(queries), len(part)), np.inf)
        distances[query, row] = distance
        best = np.partition(np.concatenate([best, distances], axis=1), budget - 1, axis=1)[:, :budget]
        at, portion = at + portion, min(2 * portion, MAX_PORTION)
    query, row, distance = (np.concatenate(x) for x in zip(*kept))
    near = distance <= best.max(axis=1)[query] + query_error[query] + row_error[row]
    return query[near], row[near]


def nearest_neighbours(vectors: DataFrame, is_query: Column, n: int = NEIGHBOURS) -> DataFrame:
    """The ``n`` vectors with the largest inner product for each query row: query_id, rank, vec_id, score.

    Queries are the rows where ``is_query`` holds; every other row but the
    query's own is a candidate.  Scores are exact; ties go to the smaller
    vec_id.  Vectors that are null, zero, not finite or of another length take
    no part.  A query gets fewer rows where there are fewer candidates.
    """
    rows = stage(usable(vectors), "vectors")
    total = rows.count()
    if total == 0:
        return vectors.selectExpr("CAST(vec_id AS bigint) AS query_id", "0 AS rank", "CAST(vec_id AS bigint) AS vec_id", "0D AS score").where("false")
    longest = rows.agg(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))).first()[0]
    sample = np.array([r[0] for r in rows.select("embedding", F.xxhash64("vec_id").alias("order")).orderBy("order").limit(TRAIN_ROWS).collect()], dtype=np.float64)
    lists = int(min(MAX_LISTS, max(1, np.sqrt(total) / 2)))
    centres = train_centres(level(sample, longest), lists)
    # few candidates are all scanned, so that a query finds n of them
    probes = len(centres) if total <= 50 * n else max(1, round(PROBE_SHARE * len(centres)))
    rotation = np.linalg.qr(np.random.default_rng(SEED).normal(size=(centres.shape[1] - 1,) * 2))[0]

    def place(probing: int):
        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                own = flat.reshape(batch.num_rows, -1)
                near = nearest_centres(level(own, longest) if probing == 1 else np.pad(own, ((0, 0), (0, 1))), centres, probing)
                take = pa.array(np.repeat(np.arange(batch.num_rows), near.shape[1]))
                packed = pa.array([v.tobytes() for v in own], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()).take(take), packed.take(take), pa.array(near.ravel().astype(np.int32))], ["vec_id", "vector", "list"])

        return placed

    schema = "vec_id long, vector binary, list int"
    stored = stage(rows.mapInArrow(place(1), schema), "vector-lists")
    sizes = stored.groupBy("list").agg(F.ceil(F.count("*") / LIST_PART).cast("int").alias("parts"))
    asked = stage(rows.where(is_query).mapInArrow(place(probes), schema), "vector-queries")
    loads = asked.groupBy("list").agg(F.ceil(F.count("*") / QUERY_PART).cast("int").alias("shares"))
    plan = F.broadcast(stage(sizes.join(loads, "list"), "vector-plan"))  # at most MAX_LISTS rows
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    deal = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    candidates = stored.join(plan, "list").select("list", "vec_id", "vector", deal("parts").alias("part"), spread("shares").alias("share"))
    queries = asked.join(plan, "list").select("list", "vec_id", "vector", spread("parts").alias("part"), deal("shares").alias("share"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            ids, query_ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
            own, queries = (np.frombuffer(b"".join(t.column("vector").to_pylist()), np.float64).reshape(t.num_rows, -1) for t in (left, right))
            rotated, offset = own @ rotation, -(own**2).sum(axis=1)
            for at in range(0, len(queries), 128):
                asked = queries[at : at + 128]
                query, row = scan_list(asked @ rotation, rotated, n + 1, offset)  # one more: the query itself may be here
                other = ids[row] != query_ids[at + query]
                query, row = query[other], row[other]
                score = np.einsum("ij,ij->i", own[row], asked[query])
                order = np.lexsort((ids[row], -score, query))
                rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                order = order[rank < n]
                found.append((query_ids[at + query[order]], ids[row[order]], score[order]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate(x) for x in zip(*found)))))

    keys = ("list", "part", "share")
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all embeddings."""
    return nearest_neighbours(read_source(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
