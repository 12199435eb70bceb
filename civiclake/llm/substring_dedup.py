"""Exact substring deduplication with distributed suffix sorting.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts in
a document with a smaller doc_id.  To compare all suffixes of a corpus without
moving all of them, every window of ``LENGTH`` bytes is represented by an
anchor: the ``GRAM`` bytes in it whose hash is smallest.  Equal windows have
equal anchors at equal places.

1. Anchors are dealt into buckets by their hash, and those of one document
   alone are dropped.
2. Each remaining anchor is sent back to its bucket with the bytes around it.
   There the surroundings are sorted by deep-shallow suffix sorting: equal
   neighbours repeat, and the windows of the different ones are sorted again.
3. The spans found are merged per document and cut out of its text.

Buckets hold a bounded share of the corpus.  Within a bucket, repeats are
resolved in portions and only the earliest copy is carried on, so a passage
that a third of all documents share fits in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.shingle_join import mix
from civiclake.llm.suffix_sort import sort_suffixes
from civiclake.sources.tables import read_source

#: Bytes in a removed string, and in an anchor.
LENGTH, GRAM = 50, 20
REACH = LENGTH - GRAM
#: Text bytes per bucket, and documents' bytes that are scanned at once.
BUCKET_BYTES, SLICE_BYTES = 12 << 20, 128 << 10
#: Text bytes whose anchors one task packs together.
PACK_BYTES = 12 << 20
#: Anchors and surroundings that a bucket resolves at once.
PORTION = 400_000
CONTEXT_PORTION = 240_000

_PLACE = np.uint64((1 << 24) - 1)
_LETTERS = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.array([0xD6E8FEB86659FD93], np.uint64)  # an array, so that products wrap around


def find_anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the anchors of texts that lie one after the other in ``data`` and end at ``ends``.

    ``data`` must be shorter than 16 MiB; of equal hashes in a window, the leftmost counts.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, width, power = _LETTERS[data], 1, _BASE
    four = None
    while width < 16:
        hashes = hashes[:-width] * power + hashes[width:]
        power, width = power * power, 2 * width
        four = hashes if width == 4 else four
    grams = mix(hashes[: len(data) - GRAM + 1] * power + four[16 : 16 + len(data) - GRAM + 1])
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    inside = np.ones(len(least), bool)  # windows that do not cross into the next text
    for shift in ends[:-1]:
        inside[max(0, shift - LENGTH + 1) : shift] = False
    places = (least[inside] & _PLACE).astype(np.int64)
    places = places[np.diff(places, prepend=-1) != 0]
    places = np.unique(places)
    return places, grams[places]


def _slices(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, ends, text numbers, offsets) of texts joined up to a size; a longer text comes in overlapping parts."""
    parts, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - LENGTH + 1), SLICE_BYTES):
            part = text[offset : offset + SLICE_BYTES + LENGTH - 1]
            if parts and size + len(part) > 2 * SLICE_BYTES:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((part, number, offset))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[bytes, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(p[0] for p in parts), np.uint8)
    return data, np.cumsum([len(p[0]) for p in parts]), np.array([p[1] for p in parts]), np.array([p[2] for p in parts], np.int64)


def _pack(keys: np.ndarray, columns: dict[str, np.ndarray], name: str) -> pa.RecordBatch:
    """One row per key, with each column's values of that key as packed bytes."""
    order = np.argsort(keys, kind="stable")
    own, begin = np.unique(keys[order], return_index=True)
    bounds = [*begin.tolist(), len(keys)]
    packed = [pa.array([v[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()) for v in (c[order] for c in columns.values())]
    return pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), *packed], [name, *columns])


def _unpack(batch: pa.RecordBatch, **kinds: str) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(batch.column(c).to_pylist()), kind) for c, kind in kinds.items()]


def _deal_anchors(buckets: int):
    """Anchors of every text, packed by bucket: hash (32 bits besides the bucket), document and place."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            grams, docs, places = (np.concatenate(x) for x in zip(*held))
            return _pack((grams >> np.uint64(32)) % np.uint64(buckets), {"gram": grams.astype(np.uint32), "doc": docs, "place": places.astype(np.uint32)}, "bucket")

        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            for data, ends, numbers, offsets in _slices(batch.column("text").to_pylist()):
                places, grams = find_anchors(data, ends)
                part = np.searchsorted(ends, places, side="right")
                held.append((grams, ids[numbers[part]], places - (ends - np.diff(ends, prepend=0))[part] + offsets[part]))
                size += len(data)
                if size >= PACK_BYTES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return deal


def _shared(parts: int):
    """Anchors of a bucket that occur in several documents, packed by the part of the corpus that holds the document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, bool)]
        held, size, bucket = [], 0, 0

        def resolve() -> pa.RecordBatch | None:
            nonlocal kept
            gram, doc, place, told = (np.concatenate([k, *(h[i] for h in held)]) for i, k in enumerate(kept))
            order = np.argsort(gram, kind="stable")
            gram, doc, place, told = gram[order], doc[order], place[order], told[order]
            begin = np.flatnonzero(np.diff(gram.astype(np.int64), prepend=-1))
            length = np.diff(begin, append=len(gram))
            shared = np.minimum.reduceat(doc, begin) < np.maximum.reduceat(doc, begin)
            shared |= np.logical_or.reduceat(told, begin)
            in_shared = np.repeat(shared, length)
            new = in_shared & ~told
            # a shared anchor is remembered by one entry, another by all places in its only document
            stay = ~in_shared
            stay[begin] = True
            told = told | in_shared
            kept = [x[stay] for x in (gram, doc, place, told)]
            return _pack(doc[new] % parts, {"doc": doc[new], "place": place[new], "bucket": np.full(new.sum(), bucket, np.int32)}, "part") if new.any() else None

        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = batch.column("bucket")[0].as_py()
            gram, doc, place = _unpack(batch, gram="u4", doc="i8", place="u4")
            held.append((gram, doc, place, np.zeros(len(gram), bool)))
            size += len(gram)
            if size >= max(PORTION, len(kept[0])):
                if (found := resolve()) is not None:
                    yield found
                held, size = [], 0
        if held and (found := resolve()) is not None:
            yield found

    return find


def _surroundings(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The bytes from REACH before to LENGTH after each place, then how many of them lie in the text on either side."""
    padded = np.concatenate([np.zeros(REACH, np.uint8), text, np.zeros(LENGTH, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, REACH + LENGTH)[places]
    sides = np.stack([np.minimum(places, REACH), np.minimum(len(text) - places, LENGTH)], axis=1).astype(np.uint8)
    return np.concatenate([around, sides], axis=1)


def _text_of_each(texts: pa.Table) -> tuple[dict[int, pa.Scalar], set[int]]:
    """The text that stands for each doc_id, and the ids that name several texts; the smallest stands for those."""
    found, several = {}, set()
    for doc_id, text in zip(texts.column("doc_id").to_pylist(), texts.column("text")):
        if found.setdefault(doc_id, text) != text:
            several.add(doc_id)
            found[doc_id] = min(found[doc_id], text, key=lambda scalar: scalar.as_py())
    return found, several


def _attach(texts: pa.Table, marks: pa.Table) -> pa.Table:
    """Surroundings of the marked places of one part of the corpus, packed by bucket."""
    doc, place, bucket = (np.frombuffer(b"".join(marks.column(c).to_pylist()), k) for c, k in (("doc", "i8"), ("place", "u4"), ("bucket", "i4")))
    order = np.lexsort((place, doc))
    doc, place, bucket = doc[order], place[order], bucket[order]
    ids, begin = np.unique(doc, return_index=True)
    where = dict(zip(ids.tolist(), zip(begin.tolist(), [*begin[1:].tolist(), len(doc)])))
    around = np.zeros((len(doc), REACH + LENGTH + 2), np.uint8)
    for doc_id, text in _text_of_each(texts)[0].items():
        if doc_id in where:
            a, b = where[doc_id]
            data = np.frombuffer(text.as_buffer(), np.uint8)
            inside = place[a:b] < len(data)  # all, unless the doc_id names several texts
            around[a:b][inside] = _surroundings(data, place[a:b][inside].astype(np.int64))
    packed = _pack(bucket, {"doc": doc, "place": place, "around": around}, "bucket")
    small = [pa.compress(b, "zstd", asbytes=True) for b in packed.column("around").to_pylist()]
    return pa.Table.from_batches([packed.set_column(3, "around", pa.array(small, pa.binary()))])


def _equal_rows(around: np.ndarray, column: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, begin): rows sorted by the bytes from ``column`` on, and where each run of equal ones begins."""
    data = np.concatenate([around.ravel(), np.zeros(8, np.uint8)])
    order, first = sort_suffixes(data, np.arange(len(around)) * around.shape[1] + column, length)
    return order, np.flatnonzero(first)


def _sorted_with_common(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, common): rows of bytes in sorted order, and how many leading bytes each shares with the one before."""
    order, begin = _equal_rows(texts, 0, texts.shape[1])
    common = np.full(len(order), texts.shape[1], np.uint8)
    common[0] = 0
    later = begin[1:]
    common[later] = (texts[order[later]] != texts[order[later - 1]]).argmax(axis=1)
    return order, common


def _numbered(order: np.ndarray, common: np.ndarray, length: int) -> np.ndarray:
    """A number for each row, equal for those whose first ``length`` bytes are equal."""
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(common < length)
    return numbers


def find_earlier_windows(around: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each row of surroundings that an earlier document also has.

    A window is named by its start, from 0 at REACH before the anchor.  Equal
    windows have their anchor at the same place, so they agree in some bytes
    before it, read backwards, and in the rest from it on.  Both sides are
    sorted once; the bytes that neighbours share then tell for every start which
    rows agree.  Without such a window, the first is larger than the last.
    """
    low, high = np.full(len(around), REACH + 1), np.full(len(around), -1)
    if len(around) < 2:
        return low, high
    order, common = _sorted_with_common(np.ascontiguousarray(around[:, REACH : REACH + LENGTH]))
    alone = np.append(common < GRAM, True)
    several = np.sort(order[~(alone[:-1] & alone[1:])])  # an anchor with one surrounding alone has nothing to compare
    if not len(several):
        return low, high
    onward = order, common
    backward = _sorted_with_common(np.ascontiguousarray(around[several, REACH - 1 :: -1]))
    before, after, owner = around[several, -2].astype(int), around[several, -1].astype(int), doc[several]
    for start in range(REACH + 1):
        rows = np.flatnonzero((start >= REACH - before) & (start + LENGTH <= REACH + after))
        if len(rows) < 2:
            continue
        window = _numbered(*onward, start + LENGTH - REACH)[several[rows]] * (len(several) + 1) + _numbered(*backward, REACH - start)[rows]
        by_window = np.argsort(window)
        begin = np.flatnonzero(np.diff(window[by_window], prepend=-1))
        owners = owner[rows[by_window]]
        earliest = np.repeat(np.minimum.reduceat(owners, begin), np.diff(begin, append=len(rows)))
        found = several[rows[by_window[owners > earliest]]]
        low[found], high[found] = np.minimum(low[found], start), start
    return low, high


def _cover(parts: int):
    """Spans of text in a bucket that an earlier document also has, packed by part of the corpus."""

    def pack(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return _pack(doc % parts, {"doc": doc, "start": start.astype(np.uint32), "end": end.astype(np.uint32)}, "part")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, place, around = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, REACH + LENGTH + 2), np.uint8)
        held, size = [], 0

        def resolve() -> pa.RecordBatch:
            """Report all repeats of equal surroundings; only those of each one's earliest document stay."""
            nonlocal doc, place, around
            doc, place, around = (np.concatenate([own, *(h[i] for h in held)]) for i, own in enumerate((doc, place, around)))
            order, begin = _equal_rows(around, 0, around.shape[1])
            earliest = np.empty(len(doc), np.int64)
            earliest[order] = np.repeat(np.minimum.reduceat(doc[order], begin), np.diff(begin, append=len(order)))
            late = doc > earliest
            found = pack(doc[late], place[late] - around[late, -2], place[late] + around[late, -1])
            doc, place, around = doc[~late], place[~late], around[~late]
            return found

        for batch in batches:
            own, at = _unpack(batch, doc="i8", place="u4")
            wide = around.shape[1]
            sizes = [len(d) // 8 * wide for d in batch.column("doc").to_pylist()]
            rows = b"".join(pa.decompress(b, n, "zstd", asbytes=True) for b, n in zip(batch.column("around").to_pylist(), sizes))
            held.append((own, at.astype(np.int64), np.frombuffer(rows, np.uint8).reshape(-1, wide)))
            size += len(own)
            if size >= max(CONTEXT_PORTION, len(doc)):
                yield resolve()
                held, size = [], 0
        if held:
            yield resolve()
        if len(doc):
            order, begin = _equal_rows(around, 0, around.shape[1])
            low, high = (np.repeat(x, np.diff(begin, append=len(order))) for x in find_earlier_windows(around[order[begin]], doc[order[begin]]))
            found = low <= high
            at = place[order[found]] - REACH
            yield pack(doc[order[found]], at + low[found], at + high[found] + LENGTH)

    return cover


def merge_spans(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs covered by spans that may overlap or touch."""
    order = np.argsort(start, kind="stable")
    start, end = start[order].astype(np.int64), np.maximum.accumulate(end[order].astype(np.int64))
    begin = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
    return list(zip(start[begin].tolist(), end[np.concatenate([begin[1:], [len(end)]]) - 1].tolist()))


_RESULT = "n_bytes long, n_removed long, n_spans long, kept binary"


def _cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """Cut the merged spans out of the texts of one part."""
    doc, start, end = (np.frombuffer(b"".join(spans.column(c).to_pylist()), k) for c, k in (("doc", "i8"), ("start", "u4"), ("end", "u4")))
    order = np.argsort(doc, kind="stable")
    ids, begin = np.unique(doc[order], return_index=True)
    where = dict(zip(ids.tolist(), np.split(order, begin[1:]) if len(ids) else []))
    for doc_id in _text_of_each(texts)[1]:
        where.pop(doc_id, None)
    rows = []
    for doc_id, text in zip(texts.column("doc_id").to_pylist(), texts.column("text").to_pylist()):
        runs = merge_spans(start[where[doc_id]], end[where[doc_id]]) if doc_id in where else []
        cuts = [0, *(x for run in runs for x in run), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
        rows.append((len(text), len(text) - len(kept), len(runs), kept))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    columns = zip(*rows) if rows else [()] * 4
    return pa.table({"row": texts.column("row")} | {n.split()[0]: pa.array(c, k) for n, c, k in zip(_RESULT.split(", "), columns, kinds)})


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """Every document without the strings that an earlier document has: row, n_bytes, n_removed, n_spans, kept.

    ``row`` is a struct of the document's other columns.  ``kept`` is the rest
    of the text's UTF-8 bytes; a cut may fall inside a character.  A null text
    counts as empty.  Repeated rows get equal results.  Rows without a doc_id,
    and those of a doc_id that names several texts, are kept whole.  An empty
    table gives an empty result.
    """
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = int(total // BUCKET_BYTES) + 1
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    row = F.struct(*[c for c in docs.columns if c != "text"])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), row.alias("row"))
    named = texts.where("doc_id IS NOT NULL").select("doc_id", "text")
    anchors = named.mapInArrow(_deal_anchors(parts), "bucket int, gram binary, doc binary, place binary")
    shared = anchors.groupBy("bucket").applyInArrow(typed(_shared(parts)), "part int, doc binary, place binary, bucket binary")
    by_part = texts.withColumn("part", F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(parts)).cast("int")).groupBy("part")
    around = by_part.cogroup(shared.groupBy("part")).applyInArrow(_attach, "bucket int, doc binary, place binary, around binary")
    spans = around.groupBy("bucket").applyInArrow(typed(_cover(parts)), "part int, doc binary, start binary, end binary")
    return by_part.cogroup(spans.groupBy("part")).applyInArrow(_cut, f"row {texts.schema['row'].dataType.simpleString()}, {_RESULT}")


def typed(function):
    """Mark a generator function as one that takes a group batch by batch, so that a group is never held whole."""
    function.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return function


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of the corpus once repeated strings are removed."""
    result = remove_repeated_substrings(read_source(spark, data_dir, "documents").select("doc_id", "text"))
    return result.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
