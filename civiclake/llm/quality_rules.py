"""Quality rules: robust multivariate outliers among per-document text statistics.

Each document is described by a vector of transformed statistics (word length,
symbols, repeated lines and phrases, capitals, punctuation).  For every
language and source, a minimum-covariance-determinant (MCD) estimate gives the
centre and spread of the bulk of its documents, and a document whose squared
Mahalanobis distance exceeds ``MAX_DISTANCE`` is rejected.

The estimate is found by concentration steps that run as Spark aggregations:
measure all distances, take the closest share of each group, re-estimate its
mean and covariance, repeat.  Only sums leave a task, so a source that holds a
third of the corpus costs no more per task than any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.staging import join_counted, stage
from civiclake.sources.tables import read_source

#: Documents with fewer words fail outright.
MIN_WORDS = 50
#: Percentage of words in repeated three-word windows above which a document fails outright.
MAX_REPEATED_PCT = 50
#: Share of each group that the covariance estimate rests on.
CORE_SHARE = 0.75
#: Concentration steps; the determinant settles within a few.
STEPS = 4
#: Largest squared Mahalanobis distance of a kept document.
MAX_DISTANCE = 30.0
#: Sources with fewer documents of a language are estimated together with that language's other small sources.
MIN_GROUP = 200
#: Groups below this size are too small for an estimate of their own; the one over all documents judges them.
MIN_ESTIMATE = 40
#: Pool of all documents of all languages; the other pools are empty or begin with "=".
ALL = "*"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("f_length", "f_symbols", "f_lines", "f_repeats", "f_capitals", "f_marks")
#: Least standard deviation of each feature, so that a group without any symbols does not reject the first one seen.
FLOORS = (0.05, 0.05, 0.15, 0.15, 0.05, 0.04)

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_MARKS = b"!?;:"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_text(text: bytes) -> tuple[int, ...]:
    """(words, characters in words, symbols, repeated lines, words in repeated windows, capitals, marks) of one text."""
    words = text.split()
    solid = text.translate(None, _SPACE)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        last = -1  # last word already counted
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 2 - max(last, i - 1)
                last = i + 2
    return (
        len(words),
        len(solid.decode("utf-8", "replace")),
        len(solid) - len(solid.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(solid) - len(solid.translate(None, _CAPITALS)),
        len(solid) - len(solid.translate(None, _MARKS)),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, lang, source and its counts.  A null text counts as empty."""
    names = (*COUNTS, "n_capitals", "n_marks")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [count_text(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
            counts = np.array(rows, dtype=np.int64).reshape(len(rows), len(names))
            keys = [batch.column(c) for c in ("doc_id", "lang", "source")]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, counts.T)], ["doc_id", "lang", "source", *names])

    schema = docs.select("doc_id", "lang", "source").schema
    for name in names:
        schema = schema.add(name, "long")
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(count, schema)


def _features(stats: DataFrame) -> DataFrame:
    """Variance-stabilising transforms: logarithm of the mean word length, square roots of shares."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return stats.withColumns({
        "f_length": F.log(chars / words),
        "f_symbols": F.sqrt(F.col("n_symbols") / chars),
        "f_lines": F.sqrt(F.col("n_dup_lines") / (words / 10 + 1)),
        "f_repeats": F.sqrt(F.col("n_repeat_words") / words),
        "f_capitals": F.sqrt(F.col("n_capitals") / chars),
        "f_marks": F.sqrt(F.col("n_marks") / chars),
    })


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined with its group's ``centre`` and ``precision``."""
    gaps = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    size = len(FEATURES)
    terms = [gaps[i] * gaps[j] * F.col("precision")[i * size + j] * (1 if i == j else 2) for i in range(size) for j in range(i, size)]
    return sum(terms[1:], terms[0])


def _invert(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Moments of each group's core to its centre and inverse covariance, with the floors added to the diagonal."""
    size = len(FEATURES)
    for g in groups:
        centres, inverses = [], []
        for n, sums, products in zip(g["n"], g["sums"], g["products"]):
            mean = np.asarray(sums, dtype=float) / n
            cov = np.zeros((size, size))
            cov[np.triu_indices(size)] = np.asarray(products, dtype=float) / n
            cov = cov + np.triu(cov, 1).T - np.outer(mean, mean)
            centres.append(mean.tolist())
            inverses.append(np.linalg.inv(cov + np.diag(np.square(FLOORS))).ravel().tolist())
        yield pd.DataFrame({"lang": g["lang"], "pool": g["pool"], "centre": centres, "precision": inverses})


def fit_groups(vectors: DataFrame) -> DataFrame:
    """MCD estimate of each (lang, pool) that is large enough, and of all rows together: centre and inverse covariance.

    The estimate over all rows has an empty lang and the pool ``ALL``.
    ``vectors`` has lang, pool and the feature columns, and is read twice per
    step.  Every group starts from its medians and interquartile ranges.  The
    rows stay where they are: the groups' estimates come to them.
    """
    keys = ["lang", "pool"]
    size = len(FEATURES)
    groups = F.array(F.struct("lang", "pool"), F.struct(F.lit("").alias("lang"), F.lit(ALL).alias("pool")))
    vectors = vectors.select(F.explode(groups).alias("group"), *FEATURES).select("group.*", *FEATURES)
    quartiles = vectors.groupBy(*keys).agg(F.count("*").alias("n"), *[F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f) for f in FEATURES])
    spread = [F.pow((F.col(f)[2] - F.col(f)[0]) / 1.349, 2) + floor**2 for f, floor in zip(FEATURES, FLOORS)]
    model = quartiles.where((F.col("n") >= MIN_ESTIMATE) | (F.col("pool") == ALL)).select(
        *keys,
        F.array(*[F.col(f)[1] for f in FEATURES]).alias("centre"),
        F.array(*[1 / spread[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size)]).alias("precision"),
    )
    for _ in range(STEPS):
        model = stage(model, "outlier-model")
        cut = join_counted(vectors, model, keys, "inner").groupBy(*keys).agg(F.percentile_approx(_distance(), CORE_SHARE).alias("cut"))
        bounded = stage(model.join(cut, keys), "outlier-cuts")
        core = join_counted(vectors, bounded, keys, "inner").where(_distance() <= F.col("cut"))
        products = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i in range(size) for j in range(i, size)]
        moments = core.groupBy(*keys).agg(F.count("*").alias("n"), F.array(*map(F.sum, FEATURES)).alias("sums"), F.array(*products).alias("products"))
        model = moments.mapInPandas(_invert, "lang string, pool string, centre array<double>, precision array<double>")
    return stage(model, "outlier-model")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document: doc_id, the counts, base_failed, distance and kept.

    Null or empty texts and texts under ``MIN_WORDS`` words fail.  Repeated
    rows are judged alike.  A null language or source is a group of its own.
    Groups too small for an estimate are judged by the one over all documents.
    An empty table gives an empty result.
    """
    stats = stage(text_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    rows = _features(stats).withColumns({
        "base_failed": failed, "lang": F.coalesce(F.col("lang").cast("string"), F.lit("")), "source": F.coalesce(F.col("source").cast("string"), F.lit(""))
    })
    large = rows.where(~F.col("base_failed")).groupBy("lang", "source").count().where(F.col("count") >= MIN_GROUP).select("lang", "source", F.lit(True).alias("large"))
    pooled = join_counted(rows, stage(large, "large-sources"), ["lang", "source"]).withColumn("pool", F.when(F.col("large"), F.concat(F.lit("="), "source")).otherwise(""))
    pooled = stage(pooled.select("doc_id", "lang", "pool", *COUNTS, *FEATURES, "base_failed"), "text-vectors")
    model = fit_groups(pooled.where(~F.col("base_failed")).select("lang", "pool", *FEATURES))
    overall = model.where(F.col("pool") == ALL).select(F.col("centre").alias("all_centre"), F.col("precision").alias("all_precision"))
    judged = join_counted(pooled, model, ["lang", "pool"]).join(F.broadcast(overall), F.lit(True), "left")
    judged = judged.withColumns({"centre": F.coalesce("centre", "all_centre"), "precision": F.coalesce("precision", "all_precision")}).withColumn("distance", _distance())
    return judged.select("doc_id", *COUNTS, "base_failed", "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document of the corpus."""
    return judge_quality(read_source(spark, data_dir, "documents"))
