"""Mixing sources to target weights by temperature.

Each source's share of the corpus tokens is raised to an exponent between 0
(all sources equal) and 1 (natural shares).  The exponent is found by bisection
so that no source is repeated more often than a limit, or so that the mixture
reaches a target entropy.  The weights then become token budgets, and each
source fills its budget with passes over a random permutation of its documents,
dealt in blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civiclake.llm.staging import stage
from civiclake.sources.tables import read_source

#: Most passes over a source that the mixture may ask for.
REPEAT_LIMIT = 2.0
#: Tokens in a block of a source's permutation: what one task orders at once.
BLOCK_TOKENS = 1_000_000
BISECTIONS = 16
SEED = 17


def count_tokens(text: Column) -> Column:
    """Words of a text and one more for its end, so that an empty or null text counts as one token."""
    return F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")).cast("long") + 1


def _measure(totals: DataFrame, exponent: float) -> tuple[float, float]:
    """(entropy in nats of the mixture, passes over the most repeated source if every source is read at least once)."""
    raised = F.pow(F.col("share"), F.lit(exponent))
    row = totals.agg(
        F.sum(raised).alias("z"), F.sum(raised * F.log("share")).alias("s"), F.min(F.col("share") / raised).alias("low"), F.max(F.col("share") / raised).alias("high")
    ).first()
    return float(math.log(row["z"]) - exponent * row["s"] / row["z"]), float(row["high"] / row["low"])


def find_exponent(totals: DataFrame, repeat_limit: float = REPEAT_LIMIT, entropy: float | None = None) -> float:
    """Smallest exponent in [0, 1] that keeps within the repetition limit, or the one that reaches ``entropy``.

    Both measures fall as the exponent grows.  Each step is one aggregation
    over the source totals, however many sources there are.
    """
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        spread, repeats = _measure(totals, middle)
        if (spread > entropy) if entropy is not None else (repeats > repeat_limit):
            low = middle
        else:
            high = middle
    return high


def mix_sources(docs: DataFrame, repeat_limit: float = REPEAT_LIMIT, entropy: float | None = None, seed: int = SEED) -> DataFrame:
    """The mixture as an ordered plan: doc_id, source, tokens, epoch, block, position.

    The total budget is the smallest at which every source is read in full at
    least once, so no document is left out.  ``epoch`` counts passes over a
    source from 0; in the last one, documents come in permuted order until the
    budget is met, which overshoots it by less than one document.  Read a
    source by (epoch, block, position).  A null source is a source of its own.
    Repeated rows count as separate documents.
    """
    counted = docs.select("doc_id", "source", count_tokens(F.col("text")).alias("tokens"), F.xxhash64("doc_id", F.lit(seed)).alias("order"))
    rows = stage(counted, "source-tokens")
    per_source = rows.groupBy("source").agg(F.sum("tokens").alias("total"))
    corpus = rows.agg(F.coalesce(F.sum("tokens"), F.lit(1)).alias("n")).first()["n"]
    totals = stage(per_source.withColumn("share", F.col("total") / F.lit(corpus)), "source-totals")
    if totals.isEmpty():
        return rows.select("doc_id", "source", "tokens", F.lit(0).alias("epoch"), F.lit(0).cast("long").alias("block"), F.lit(0).alias("position"))
    exponent = find_exponent(totals, repeat_limit, entropy)
    raised = F.pow(F.col("share"), F.lit(exponent))
    scale = totals.agg(F.max(F.col("share") / raised)).first()[0]
    budgets = totals.select(F.col("source").alias("of"), (raised / F.col("share") * scale).alias("passes"), F.col("total"), F.ceil(F.col("total") / BLOCK_TOKENS).alias("blocks"))

    same = F.col("source").eqNullSafe(F.col("of"))
    dealt = rows.join(budgets, same).withColumn("block", F.pmod("order", "blocks"))
    sizes = dealt.groupBy("of", "block").agg(F.sum("tokens").alias("size"))
    before = F.sum("size").over(Window.partitionBy("of").orderBy("block")) - F.col("size")
    offsets = sizes.select(F.col("of").alias("in"), F.col("block").alias("at"), before.alias("before"))
    placed = dealt.join(offsets, F.col("of").eqNullSafe(F.col("in")) & (F.col("block") == F.col("at")))
    in_block = Window.partitionBy("source", "block").orderBy("order", "doc_id")
    ranked = placed.withColumns({"position": F.row_number().over(in_block), "sofar": F.col("before") + F.sum("tokens").over(in_block.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")})
    whole = F.floor(F.col("passes") + 1e-9)
    last = F.col("sofar") < (F.col("passes") - whole - 1e-9) * F.col("total")
    epochs = F.sequence(F.lit(0), (whole + last.cast("int") - 1).cast("int"))
    return ranked.select("doc_id", "source", "tokens", F.explode(epochs).alias("epoch"), "block", "position")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and repetition of every document in the training mixture."""
    return mix_sources(read_source(spark, data_dir, "documents"))
