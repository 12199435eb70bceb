"""Substring deduplication by lines, paragraphs or passages.

Texts are cut into units, each unit is normalised (lower case, single spaces)
and hashed, and digests are grouped over the whole corpus.  The occurrence with
the smallest (doc_id, offset) stays; every other one is cut out of its text.
The offsets of the cuts refer to the original text.

A passage is a run of clauses.  One starts at every clause and goes on until it
has ``PASSAGE_WORDS`` words, so a copied passage is found inside other text and
after edits, while short common lines are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.substring_dedup import merge_spans, typed
from civiclake.sources.tables import read_source

#: Each pattern matches one unit with the break that ends it.
UNITS = {"line": re.compile(r"[^\n]*\n|[^\n]+"), "paragraph": re.compile(r".+?(?:\n\s*\n|\Z)", re.S)}
#: Least words in a passage.  A clause without an end is taken to end after as many.
PASSAGE_WORDS = 20
#: Characters that end a clause when they end a word; a line break does so too.
CLAUSE_ENDS = ".,;:!?\n"
#: Text bytes per bucket of digests, and units that are packed or compared together.
BUCKET_BYTES, PORTION = 16 << 20, 200_000

_WORD = re.compile(r"\S+\n?")
_NUMBERS = {"digest": "u8", "doc": "i8", "start": "u4", "end": "u4"}


def cut_passages(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, normalised text) of the passage that starts at each clause, as far as the text has enough words."""
    places = [match.span() for match in _WORD.finditer(text)]
    words = text.lower().split()
    clauses = [0]
    for at, (_, end) in enumerate(places, 1):
        if text[end - 1] in CLAUSE_ENDS or at - clauses[-1] == PASSAGE_WORDS:
            clauses.append(at)
    if clauses[-1] != len(words):
        clauses.append(len(words))
    last = 0
    for first in clauses:
        while last < len(clauses) and clauses[last] - first < PASSAGE_WORDS:
            last += 1
        if last == len(clauses):
            return
        yield places[first][0], places[clauses[last] - 1][1], " ".join(words[first : clauses[last]])


def cut_units(text: str, unit: str, min_chars: int = 1) -> Iterator[tuple[int, int, str]]:
    """(start, end, normalised text) of every unit with at least ``min_chars`` normalised characters."""
    if unit == "passage":
        found = cut_passages(text)
    else:
        found = ((*match.span(), " ".join(match[0].lower().split())) for match in UNITS[unit].finditer(text))
    return (own for own in found if len(own[2]) >= min_chars)


def _deal_units(unit: str, min_chars: int, buckets: int):
    """Digests and places of the units of every text, packed by bucket."""

    def pack(digests: bytes, places: list[tuple[int, int, int]]) -> pa.RecordBatch:
        marks = np.frombuffer(digests, [("bucket", "u4"), ("digest", "u8")])
        bucket, rows = marks["bucket"] % buckets, np.array(places, np.int64)
        order = np.argsort(bucket, kind="stable")
        own, begin = np.unique(bucket[order], return_index=True)
        columns = {"digest": marks["digest"], "doc": rows[:, 0], "start": rows[:, 1], "end": rows[:, 2]}
        packed = [pa.array([part.tobytes() for part in np.split(column[order].astype(_NUMBERS[c]), begin[1:])], pa.binary()) for c, column in columns.items()]
        return pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), *packed], ["bucket", *columns])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, places = [], []
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for start, end, normal in cut_units(text, unit, min_chars):
                    digests.append(blake2b(normal.encode("utf-8", "surrogatepass"), digest_size=12).digest())
                    places.append((doc, start, end))
                if len(places) >= PORTION:
                    yield pack(b"".join(digests), places)
                    digests, places = [], []
        if places:
            yield pack(b"".join(digests), places)

    return deal


def _find_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the units in a bucket that are not the first of their digest.

    Goes through the bucket in portions.  A copy is reported as soon as an
    earlier unit is known, and only the first ones are carried on.
    """
    kept = [np.zeros(0, kind) for kind in _NUMBERS.values()]
    held, size = [], 0

    def resolve() -> pa.RecordBatch:
        nonlocal kept
        digest, doc, start, end = (np.concatenate([own, *(h[i] for h in held)]) for i, own in enumerate(kept))
        order = np.lexsort((start, doc, digest))
        digest, doc, start, end = digest[order], doc[order], start[order], end[order]
        begin = np.flatnonzero(np.append(True, digest[1:] != digest[:-1]))
        first = np.repeat(begin, np.diff(begin, append=len(digest)))
        copy = (doc != doc[first]) | (start >= end[first])  # what overlaps the first one in its text stays with it
        kept = [column[~copy] for column in (digest, doc, start, end)]
        return pa.RecordBatch.from_arrays([pa.array(doc[copy]), pa.array(start[copy].astype(np.int32)), pa.array(end[copy].astype(np.int32))], ["doc_id", "start", "end"])

    for batch in batches:
        held.append([np.frombuffer(b"".join(batch.column(c).to_pylist()), kind) for c, kind in _NUMBERS.items()])
        size += len(held[-1][0])
        if size >= max(PORTION, len(kept[0])):
            yield resolve()
            held, size = [], 0
    if size:
        yield resolve()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the removed spans of each text and cut them out."""
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
            runs = merge_spans(*np.array([(s["start"], s["end"]) for s in spans]).T) if spans and text is not None else []
            cuts = [0, *(place for run in runs for place in run), None]
            kept.append(text if text is None else "".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            removed.append([{"start": a, "end": b} for a, b in runs])
        columns = {"text": pa.array(kept, pa.string()), "removed": pa.array(removed, batch.schema.field("removed").type)}
        yield pa.RecordBatch.from_arrays([columns.get(c, batch.column(c)) for c in batch.schema.names], batch.schema.names)


def remove_repeated_units(docs: DataFrame, unit: str = "line", min_chars: int = 1) -> DataFrame:
    """Every document with its later copies of units removed: doc_id, text, removed.

    ``unit`` is ``line``, ``paragraph`` or ``passage``.  ``removed`` lists the
    cut spans in order, as character offsets into the original text, joined
    where they touch; it is empty where nothing was cut.  A null text stays null.
    Blank units always stay, and so do units whose normalised text is shorter
    than ``min_chars``; by default every other unit counts, however short.
    Rows that share a doc_id are taken for one document, and each of them gets
    its cuts; rows without a doc_id are returned as they are.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    units = texts.mapInArrow(_deal_units(unit, min_chars, total // BUCKET_BYTES + 1), "bucket int, digest binary, doc binary, start binary, end binary")
    copies = units.groupBy("bucket").applyInArrow(typed(_find_copies), "doc_id long, start int, end int")
    spans = copies.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("removed"))
    result = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return result.mapInArrow(_remove, result.schema)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus without the passages that an earlier document already has."""
    return remove_repeated_units(read_source(spark, data_dir, "documents"), "passage")
