"""From a raw corpus to training tokens, in five stages.

Each stage takes what the one before it kept, as a table with the columns of
``documents`` (doc_id, text, lang, source, n_chars), and decides over all of it.
``run`` stores every stage's result and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.bpe import encode_documents, load_vocabulary
from civiclake.llm.mixing import mix_sources
from civiclake.llm.quality_rules import judge_quality
from civiclake.llm.shingle_join import similar_documents
from civiclake.llm.staging import join_counted, stage
from civiclake.llm.substring_dedup import remove_repeated_substrings
from civiclake.sources.tables import read_source

#: Near copies share this percentage of their shingles of this many words.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rejected = judge_quality(docs).where(~F.col("kept")).select("doc_id").distinct()
    return join_counted(docs, stage(rejected, "rejected"), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies."""
    copies = similar_documents(docs, SHINGLE_WORDS, SIMILAR_PERCENT).where("component_id <> doc_id").select("doc_id").distinct()
    return join_counted(docs, stage(copies, "near-copies"), "doc_id", "left_anti")


def cut_repeated_substrings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document without the strings of 50 bytes or more that an earlier one has; characters cut in two become U+FFFD."""
    rest = remove_repeated_substrings(docs)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return rest.select("row.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def repeat_small_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the source mixture reads it, at least once."""
    copies = mix_sources(docs).groupBy("doc_id").agg((F.max("epoch") + 1).alias("copies")).where("copies > 1")
    planned = join_counted(docs.select("doc_id", F.struct("*").alias("row")), stage(copies, "repeats"), "doc_id")
    return planned.select("row", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids in place of its text."""
    return encode_documents(docs, load_vocabulary())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated substrings", cut_repeated_substrings),
    ("source mixture", repeat_small_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded training corpus made from the documents under ``data_dir``."""
    docs = read_source(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
