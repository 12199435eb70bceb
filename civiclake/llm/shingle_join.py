"""Similarity join on word shingles: documents whose shingle sets have a high Jaccard index.

Equal sets are found by their fingerprints.  The others meet in groups that
share one of their smallest shingle hashes; within a group, T-occurrence search
over inverted lists finds the linked documents.  A document similar enough to a
query must occur in at least T of the lists of the query's shingles, so the
short lists are merged first, and the long ones are only probed for the
candidates that remain (DivideSkip).

The result is one component per document.  Documents that were found are left
out of later searches of their group, so a group of thousands of near copies
costs a few searches, not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.components import connected_components
from civiclake.llm.staging import join_counted, stage
from civiclake.sources.tables import read_source

#: Words in a shingle, and the least Jaccard index of linked documents in percent.
WORDS, PERCENT = 3, 90
#: Smallest hashes by which documents meet.  Two linked sets share none of them with a chance below (1 - PERCENT / 100) ** KEYS.
KEYS = 8
#: Bands of set sizes between the sizes of two sets that can just be linked.
SIZE_STEPS = 3
#: Groups with more documents or more shingles than this are dealt into parts, and every two parts meet.
GROUP_PART, PART_SHINGLES = 20_000, 2_000_000
#: Weight of a probe against a merge step when choosing how many lists are long.
PROBE_COST = 0.01

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every white-space separated word."""
    data = np.frombuffer(text + b" ", np.uint8)
    gap = _SPACES[data]
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    ends = np.flatnonzero(gap & ~np.concatenate([[True], gap[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts[1:]]), np.diff(np.concatenate([[0], starts[1:], [len(data)]])))
    powers = mix((np.minimum(np.maximum(place, 0), len(data)).astype(np.uint64) + np.uint64(1)) * _BASE) | np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    return mix(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, A-Z lower-cased.

    A text with fewer words than a shingle is one shingle; without words the set is empty.
    """
    hashes = word_hashes((text or b"").lower())
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total * _BASE + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(total)


def sign_documents(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per document: doc_id, n_shingles, a fingerprint of its set and the set's smallest hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = [
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([s[:KEYS].view(np.int64) for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "print", "keys"])

    return docs.select("doc_id", "text").mapInArrow(sign, docs.selectExpr("doc_id", "0L AS n_shingles", "X'' AS print", "array(0L) AS keys").schema)


def search_group(sets: Sequence[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each sorted set, the number of the first set of its component within the group."""
    root = np.full(len(sets), -1)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    terms, first, length = np.unique(flat[order], return_index=True, return_counts=True)
    postings = owner[order]  # the inverted lists, one after the other, each sorted
    for seed in range(len(sets)):
        queue = [seed] if root[seed] < 0 else []
        root[queue] = seed
        while queue:
            query = sets[queue.pop()]
            least = -(-percent * len(query) // 100)  # overlap that any linked set must reach
            lists = np.searchsorted(terms, query)
            lists = lists[np.argsort(length[lists], kind="stable")]
            longest = length[lists[-1]]
            skipped = min(least - 1, int(least / (PROBE_COST * math.log2(longest + 1) + 1)))
            short = lists[: len(lists) - skipped]
            spans = np.repeat(first[short] - np.cumsum(length[short]) + length[short], length[short]) + np.arange(length[short].sum())
            merged = postings[spans]
            merged = np.sort(merged[root[merged] < 0], kind="stable")
            found, count = np.unique(merged, return_counts=True)
            fits = (count >= least - skipped) & (100 * np.minimum(sizes[found], len(query)) >= percent * np.maximum(sizes[found], len(query)))
            for other in found[fits]:
                own = sets[other]
                at = np.minimum(np.searchsorted(own, query), len(own) - 1)
                overlap = np.count_nonzero(own[at] == query)
                if 100 * overlap >= percent * (len(own) + len(query) - overlap):
                    root[other] = seed
                    queue.append(other)
    return root


def _link_groups(percent: int):
    """Search each group of a partition sorted by group; only one group is held at a time."""

    def flush(ids: list[int], sets: list[bytes]) -> pa.RecordBatch:
        root = search_group([np.frombuffer(s, np.uint64) for s in sets], percent) if len(sets) > 1 else np.zeros(len(sets), int)
        own = np.array(ids, np.int64)
        linked = own[root] != own
        return pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[root][linked])], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []
        for batch in batches:
            for key, doc, packed in zip(*(batch.column(c).to_pylist() for c in ("group", "doc_id", "set"))):
                if key != group:
                    if len(ids) > 1:
                        yield flush(ids, sets)
                    group, ids, sets = key, [], []
                ids.append(doc)
                sets.append(packed)
        if len(ids) > 1:
            yield flush(ids, sets)

    return link


def _of_similar_size(met: DataFrame, percent: int) -> DataFrame:
    """The rows (first, n, key) whose key has another set of a size that allows a link.

    Linked sets differ in size by ``percent`` at most, which are ``SIZE_STEPS``
    bands of sizes; counts per band are enough to see who is alone.
    """
    width = math.log(100 / percent) / SIZE_STEPS * (1 + 1e-9) if percent < 100 else 1e-9
    banded = met.withColumn("band", F.floor(F.log("n") / width))
    around = F.explode(F.sequence(F.col("band") - SIZE_STEPS, F.col("band") + SIZE_STEPS))
    near = banded.groupBy("key", "band").count().select("key", around.alias("band"), "count").groupBy("key", "band").agg(F.sum("count").alias("near"))
    return banded.join(near.where("near > 1"), ["key", "band"]).select(met.columns)


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The component of every document: doc_id, n_shingles, component_id.

    Two documents are linked when the Jaccard index of their shingle sets is at
    least ``percent``; a component is named after its smallest doc_id.  Null
    and empty texts have no shingles and are linked with nothing.  Repeated
    rows get equal results; rows without a doc_id have no component.  An empty
    table gives an empty result.
    """
    signed = stage(sign_documents(docs, words), "shingle-signatures")
    known = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = stage(known.groupBy("print").agg(F.min("doc_id").alias("first"), F.any_value("keys").alias("keys"), F.any_value("n_shingles").alias("n")), "shingle-sets")
    met = _of_similar_size(sets.select("first", "n", F.explode("keys").alias("key")), percent)
    members = [F.bit_xor(F.xxhash64("first", F.lit(i))) for i in (1, 2)]
    parts = F.ceil(F.greatest(F.count("*") / GROUP_PART, F.sum("n") / PART_SHINGLES)).cast("int")
    groups = met.groupBy("key").agg(F.count("*").alias("size"), parts.alias("parts"), members[0].alias("m1"), members[1].alias("m2")).where("size > 1")
    # near copies share most keys: of groups with the same members, one is enough
    groups = groups.groupBy("size", "parts", "m1", "m2").agg(F.min("key").alias("key")).select("key", "parts")
    places = met.join(groups, "key").withColumn("own", F.pmod(F.xxhash64("first"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    places = places.select("first", "key", "own", other.alias("other"))
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    asked = stage(places.groupBy("first").agg(F.collect_set(pair).alias("groups")).withColumnRenamed("first", "doc_id"), "shingle-groups")

    def repeat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, keys in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "groups"))):
                packed = shingle_set(text, words).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([doc] * len(keys), pa.int64()), pa.array([packed] * len(keys), pa.binary())], ["group", "doc_id", "set"])

    texts = join_counted(docs.select("doc_id", F.col("text").cast("binary").alias("text")), asked, "doc_id", "inner")
    dealt = texts.mapInArrow(repeat, "group long, doc_id long, set binary").repartition("group").sortWithinPartitions("group")
    components = connected_components(dealt.mapInArrow(_link_groups(percent), "a long, b long"))
    named = sets.join(components.withColumnRenamed("node", "first"), "first", "left").select("print", F.coalesce("component", "first").alias("component_id"))
    joined = signed.join(named, "print", "left")
    return joined.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy component of every document of the corpus."""
    return similar_documents(read_source(spark, data_dir, "documents"))
