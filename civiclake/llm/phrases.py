"""Collocation mining: phrases whose words occur together far more often than apart.

Only the longest windows are counted.  Every word leads one window of three
words, padded where its piece of text ends, so the counts of shorter phrases
are sums over the windows that start with them, and one ROLLUP gives them all.

Windows are counted where they are read, then once more in buckets by their
first two words.  There, words that end too rare a phrase are folded into the
padding: their counts still reach every sum, but the words travel no further.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.llm.staging import stage
from civiclake.llm.substring_dedup import typed
from civiclake.sources.tables import read_source

#: Least count of a phrase, and phrases returned per language.
LEAST, FIRST = 10, 2000
#: A phrase goes if a longer one around it has at least this percentage of its count.
INSIDE_PERCENT = 50
#: Language of texts that have none.
NO_LANGUAGE = "und"
#: Bytes of text whose windows are counted together before they are sent on, and bytes of text per bucket.
PORTION, BUCKET_BYTES = 4 << 20, 3 << 20

#: Line and sentence breaks end a piece; a tab parts words as a space does.
_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")


def add_up(columns: list[np.ndarray], size: int, n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of columns of codes below ``size``, with the sum of ``n`` over each."""
    row, first = np.zeros(len(n), np.int64), np.zeros(0, np.int64)
    for column in columns:
        _, first, row = np.unique(row * size + column, return_index=True, return_inverse=True)
    return [column[first] for column in columns], np.bincount(row, n).astype(np.int64)


def count_windows(text: bytes) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """(words, three columns of codes into them, counts) of the distinct windows of a text; code 0 is padding."""
    text = text.lower().translate(_BREAKS)
    data = np.frombuffer(b"\n" + text, np.uint8)
    inside = (data != 0x20) & (data != 0x0A)
    piece = np.cumsum(data == 0x0A)[1:][inside[1:] & ~inside[:-1]]
    coded = pa.array([b"", *text.split()], pa.binary()).dictionary_encode()
    columns = [coded.indices.to_numpy().astype(np.int64)[1:]]
    for step in (1, 2):
        after = np.zeros(len(piece), np.int64)
        same = np.flatnonzero(piece[step:] == piece[:-step])
        after[same] = columns[0][same + step]
        columns.append(after)
    return coded.dictionary, *add_up(columns, len(coded.dictionary), np.ones(len(piece), np.int64))


def _deal_windows(buckets: int):
    """Counted windows of the texts of each language, packed by bucket: their words, each followed by a space, and counts."""

    def pack(lang: str, texts: list[bytes]) -> pa.RecordBatch:
        words, columns, counts = count_windows(b"\n".join(texts))
        marks = np.array([crc32(w) for w in words.to_pylist()], np.int64)
        bucket = (31 * marks[columns[0]] + marks[columns[1]]) % buckets
        order = np.argsort(bucket, kind="stable")
        own, begin = np.unique(bucket[order], return_index=True)
        joined = pc.binary_join_element_wise(*(words.take(pa.array(c[order])) for c in columns), b"", b" ")
        places = np.append(np.frombuffer(joined.buffers()[1], np.int32)[begin], len(joined.buffers()[2] or b"")).tolist()
        packed = [joined.buffers()[2][a:b].to_pybytes() for a, b in zip(places, places[1:])]
        numbers = [n.tobytes() for n in np.split(counts[order], begin[1:])] if len(own) else []
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(own.astype(np.int32)), pa.array(packed, pa.binary()), pa.array(numbers, pa.binary())], ["lang", "bucket", "words", "counts"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                held.setdefault(lang, []).append(text)
                size += len(text)
                if size >= PORTION:
                    yield from (pack(*own) for own in held.items())
                    held, size = {}, 0
        yield from (pack(*own) for own in held.items())

    return deal


def _fold_rare(least: int):
    """The windows of a bucket with their counts over all texts; words that end a phrase rarer than ``least`` become padding."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        flat = b"".join(rows.column("words").to_pylist()).split(b" ")
        flat[-1] = b""  # behind the last space; makes sure that padding has a code
        coded = pa.array(flat, pa.binary()).dictionary_encode()
        codes, size, none = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary), coded.indices[-1].as_py()
        columns, n = add_up([codes[i:-1:3] for i in range(3)], size, np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.int64))
        columns[2][n < least] = none
        _, pair = np.unique(columns[0] * size + columns[1], return_inverse=True)
        columns[1][np.bincount(pair, n)[pair] < least] = none
        columns, n = add_up(columns, size, n)
        lang = pa.array([rows.column("lang")[0].as_py()] * len(n), pa.string())
        yield pa.RecordBatch.from_arrays([lang, *(coded.dictionary.take(pa.array(c)) for c in columns), pa.array(n)], ["lang", "w1", "w2", "w3", "n"])

    return fold


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Counts per language: lang, words, phrase, n.

    ``words`` is the number of words in the phrase, from 1 to 3; 0 stands for
    all words of the language, with a null phrase.  Counts below ``least`` are
    left out, except for that total.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    dealt = texts.mapInArrow(_deal_windows(total // BUCKET_BYTES + 1), "lang string, bucket int, words binary, counts binary")
    windows = dealt.groupBy("lang", "bucket").applyInArrow(typed(_fold_rare(least)), "lang string, w1 binary, w2 binary, w3 binary, n long")
    sums = windows.rollup("lang", "w1", "w2", "w3").agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    words = F.element_at(F.array(F.lit(3), F.lit(2), F.lit(-1), F.lit(1), F.lit(-1), F.lit(-1), F.lit(-1), F.lit(0)), (F.col("summed") + 1).cast("int"))
    phrase = F.array_join(F.transform(F.array("w1", "w2", "w3"), lambda w: w.cast("string")), " ")
    last = F.coalesce("w3", "w2", "w1")
    known = sums.where("summed < 15").select("lang", words.alias("words"), F.when(F.col("summed") < 7, phrase).alias("phrase"), "n", last.alias("last"))
    return known.where((F.col("words") == 0) | (F.col("n") >= least) & (F.octet_length("last") > 0)).drop("last")


def mine_phrases(docs: DataFrame, least: int = LEAST, first: int = FIRST) -> DataFrame:
    """The strongest phrases of two or three words per language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the parts on either side of its
    weakest cut, ``n`` all words of the language; ``score`` is a * a / (l * r)
    in millionths, rounded down.  A phrase that mostly occurs inside a longer
    one is left out.

    Null and empty texts have no phrases, a null language is ``und``, repeated
    rows count as often as they occur, other columns are ignored, and an empty
    table gives an empty result.
    """
    counts = stage(phrase_counts(docs, least), "phrase-counts")
    found = counts.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"))
    cut = found.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.select("*", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - words)").alias("right"))
    part = counts.where("words >= 1")
    cut = cut.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cut = cut.join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    cut = cut.withColumn("score", F.call_function("div", wide["a"] * wide["a"] * F.lit(1_000_000), wide["l"] * wide["r"]))
    weakest = cut.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = found.where("words = 3").select("lang", "a", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
    around = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    alone = weakest.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (F.col("words") == 3) | (100 * F.col("around") < INSIDE_PERCENT * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    total = counts.where("words = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the corpus."""
    return mine_phrases(read_source(spark, data_dir, "documents"))
