"""Quality classifier: a convolutional network over the bytes of a text, in numpy.

A text is cut into overlapping chunks that cover all of it.  Learned filters
slide over each chunk's byte embeddings and are max-pooled; the mean and the
maximum over the chunks are combined into one probability.  No language,
source or identifier enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.staging import stage
from civiclake.sources.tables import read_source

#: Bytes in a chunk and from one chunk's start to the next.
CHUNK, STEP = 512, 448
#: Bytes under a filter, and from one place of a filter to the next.
WIDTH, STRIDE = 8, 4
EMBEDDING, FILTERS = 6, 24
#: Most labelled texts of each class that the network is fitted on, and the longest such text in bytes.
FIT_ROWS, FIT_BYTES = 1000, 20_000
EPOCHS, RATE, SEED = 10, 0.02, 5
#: Chunks that pass through the network at once.
SLICE = 512
#: Least score of a text that is predicted to be good.
THRESHOLD = 0.3
#: Of five parts of the labelled rows, part 0 is held out.
FOLDS = 5


def cut_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(chunks as rows of bytes, filter places within the text in each chunk, number of chunks per text)."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    counts = np.maximum(1, -(-(sizes - CHUNK + STEP) // STEP))
    padded = b"".join(t.ljust(c * STEP, b"\0")[: c * STEP] for t, c in zip(texts, counts))
    heads = np.frombuffer(padded, np.uint8).reshape(-1, STEP)
    chunks = np.zeros((len(heads), CHUNK), np.uint8)
    chunks[:, :STEP] = heads
    chunks[:-1, STEP:] = heads[1:, : CHUNK - STEP]
    ends = np.cumsum(counts) - 1
    for i, (text, c) in enumerate(zip(texts, counts)):
        tail = np.frombuffer(text[c * STEP : c * STEP + CHUNK - STEP], np.uint8)
        chunks[ends[i], STEP:] = 0
        chunks[ends[i], STEP : STEP + len(tail)] = tail
    nth = np.arange(len(chunks)) - np.repeat(ends - counts + 1, counts)
    left = np.minimum(CHUNK, np.repeat(sizes, counts) - nth * STEP)
    return chunks, np.maximum(1, -((WIDTH - left) // STRIDE) + 1), counts


class ByteNetwork:
    """The network's weights, and how to apply and fit them."""

    def __init__(self, seed: int = SEED):
        rng = np.random.default_rng(seed)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            "filters": rng.normal(0, 0.25, (WIDTH * EMBEDDING, FILTERS)).astype(np.float32),
            "out": np.zeros(2 * FILTERS + 1, np.float32),
        }
        self.shift = 0.0

    def pool(self, chunks: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's greatest response in each chunk, and where it is."""
        tops, at = [], []
        steps = np.arange((CHUNK - WIDTH) // STRIDE + 1)
        for i in range(0, len(chunks), SLICE):
            embedded = self.weights["bytes"][chunks[i : i + SLICE]].reshape(-1, CHUNK * EMBEDDING)
            windows = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[:, :: STRIDE * EMBEDDING]
            response = windows.reshape(-1, WIDTH * EMBEDDING) @ self.weights["filters"]
            response = response.reshape(len(embedded), len(steps), FILTERS)
            response[steps[None, :] >= places[i : i + SLICE, None]] = -np.inf
            where = response.argmax(axis=1)
            at.append(where)
            tops.append(np.take_along_axis(response, where[:, None], axis=1)[:, 0])
        return np.concatenate(tops), np.concatenate(at)

    def combine(self, tops: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features of each text (mean and maximum over its chunks) and its probability."""
        first = np.cumsum(counts) - counts
        bounded = np.tanh(tops)
        mean = np.add.reduceat(bounded, first) / counts[:, None]
        features = np.concatenate([mean, np.maximum.reduceat(bounded, first), np.ones((len(counts), 1))], axis=1)
        return features, 1 / (1 + np.exp(-np.clip(features @ self.weights["out"] + self.shift, -30, 30)))

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability that each text is good; an empty text is scored as one zero byte."""
        chunks, places, counts = cut_chunks(texts)
        return self.combine(self.pool(chunks, places)[0], counts)[1]

    def _gradients(self, chunks: np.ndarray, places: np.ndarray, counts: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        tops, at = self.pool(chunks, places)
        features, p = self.combine(tops, counts)
        slope = (p - good) / len(good)
        back = slope[:, None] * self.weights["out"][None, :-1]
        text = np.repeat(np.arange(len(counts)), counts)
        bounded = np.tanh(tops)
        highest = bounded == features[text, FILTERS : 2 * FILTERS]
        flow = ((back[text, :FILTERS] / counts[text, None]) + back[text, FILTERS:] * highest) * (1 - bounded**2)
        # only the place of each maximum passes a gradient on
        row, column = np.repeat(np.arange(len(chunks)), FILTERS), np.tile(np.arange(FILTERS), len(chunks))
        seen = chunks[row[:, None], at.ravel()[:, None] * STRIDE + np.arange(WIDTH)]
        flat = flow.ravel()[:, None].astype(np.float32)
        filters = np.zeros_like(self.weights["filters"])
        inputs = self.weights["bytes"][seen].reshape(len(seen), -1) * flat
        for f in range(FILTERS):
            filters[:, f] = inputs[column == f].sum(axis=0)
        to_bytes = (flat * self.weights["filters"].T[column]).reshape(-1, EMBEDDING)
        letters = np.stack([np.bincount(seen.ravel(), to_bytes[:, d], 256) for d in range(EMBEDDING)], axis=1)
        return {"bytes": letters, "filters": filters, "out": features.T @ slope + 1e-4 * self.weights["out"]}

    def fit(self, texts: Sequence[bytes], good: np.ndarray) -> None:
        """Adam over shuffled batches of whole texts."""
        rng = np.random.default_rng(SEED)
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), 128):
                batch = order[i : i + 128]
                step += 1
                for k, g in self._gradients(*cut_chunks([texts[j] for j in batch]), good[batch]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g**2 - v)
                    self.weights[k] -= (RATE * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)


def fit_network(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit on at most ``FIT_ROWS`` texts of each class, chosen by a hash of doc_id among those that are not too long.

    ``labels`` has doc_id and quality.  The texts are chosen by their lengths
    first, so only those that are fitted on leave the corpus.  Both classes
    weigh the same.  With one class or none, every score is that class's
    smoothed share.
    """
    sizes = docs.select("doc_id", F.octet_length("text").alias("size")).where("size IS NOT NULL")
    labelled = stage(sizes.join(labels.select("doc_id", "quality"), "doc_id"), "labelled-texts")
    counts = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    network = ByteNetwork()
    network.shift = float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)))
    if len(counts) < 2:
        return network
    short = labelled.where(F.col("size") <= FIT_BYTES).select("doc_id", "quality").distinct()
    chosen = [short.where(F.col("quality") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS) for c in (0, 1)]
    texts = docs.where(F.octet_length("text") <= FIT_BYTES).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = sorted({(r["doc_id"], r["quality"]): bytes(r["text"]) for r in texts.select("doc_id", "quality", F.col("text").cast("binary").alias("text")).collect()}.items())
    if rows:
        network.shift = 0.0
        network.fit([text for _, text in rows], np.array([quality for (_, quality), _ in rows], dtype=float))
    return network


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id and score of every whole text.

    A null text counts as empty, repeated rows get equal scores, and an empty
    table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            scores = [network.score(texts[i : i + 256]) for i in range(0, len(texts), 256)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([*scores, np.zeros(0)]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, docs.selectExpr("doc_id", "0D AS score").schema)


def held_out() -> Column:
    """Whether a document belongs to the part of the labels that is never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document of the corpus, learned from the labels that are not held out."""
    docs = read_source(spark, data_dir, "documents")
    labels = read_source(spark, data_dir, "labels").where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
    network = fit_network(docs.select("doc_id", "text"), labels)
    scored = score_documents(docs, network)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
