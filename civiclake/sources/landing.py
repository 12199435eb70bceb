"""The landing zone: API extracts stored unchanged as JSON-lines files, one per run.

Files live under ``<root>/ingest_date=<date>/batch_<run id>.json``; each run is
written by one task, in page then array order, and its file is then named after
the run, so a file holds exactly one run's records and its line numbers are its
order.  Reading a file back needs no parsing: each line is one record's text.
Line breaks between a record's keys are only spacing and are written as spaces.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.sources import api as API

LOG = logging.getLogger("civiclake.landing")
#: Most rejected files that one warning names.
REPORTED_FILES = 100


def land_api_runs(api_pages: DataFrame, root: str) -> int:
    """Write the records of every accepted run (all walked pages were lists) as JSON lines.

    The landing date is the UTC date of the run's first fetch.  Failed runs
    are skipped.  Returns the number of runs landed.
    """
    outcomes = API.run_outcomes(api_pages).filter(F.col("stop_reason") != F.lit(API.STOP_NOT_A_LIST))
    dated = outcomes.select("run_id", F.to_date("first_fetched_at").alias("ingest_date"))
    records = API.api_records(api_pages).join(dated, "run_id")
    lines = (
        records.select("ingest_date", F.col("run_id").alias("batch_id"), "line_number", F.regexp_replace("record", r"[\r\n]", " ").alias("value"))
        .repartition("batch_id")
        .sortWithinPartitions("ingest_date", "batch_id", "line_number")
    )
    lines.drop("line_number").write.mode("errorifexists").partitionBy("ingest_date", "batch_id").text(root)
    return _name_files_after_runs(api_pages.sparkSession, root)


def _name_files_after_runs(spark: SparkSession, root: str) -> int:
    """Move each run's one part file up to ``batch_<run id>.json``; returns the number of runs."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = list(files.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/ingest_date=*/batch_id=*/part-*")))
    for part in parts:
        folder = part.getPath().getParent()
        run = folder.getName().removeprefix("batch_id=")
        files.rename(part.getPath(), jvm.org.apache.hadoop.fs.Path(folder.getParent(), f"batch_{run}.json"))
        files.delete(folder, True)
    return len(parts)


def _has_data_files(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return False
    files = fs.listFiles(path, True)
    while files.hasNext():
        if files.next().getPath().getName().startswith("batch_"):
            return True
    return False


def read_landed_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Rows (file_path, line_number, record) of landed JSON-lines files, with logical landing paths.

    Each file is read whole (a file is one bounded run) and split into lines.
    A landing folder with no files gives no rows.
    """
    if not _has_data_files(spark, root):
        return spark.createDataFrame([], "file_path string, line_number int, record string")
    files = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True)
    name = F.regexp_extract(F.url_decode("_metadata.file_path"), r"(ingest_date=[^/]*/batch_[^/]*)$", 1)
    lines = files.select(
        F.concat(F.lit(f"{prefix}/"), name).alias("file_path"), F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "record")
    )
    return lines.select("file_path", (F.col("pos") + 1).cast("int").alias("line_number"), "record")


def warn_rejected(files: DataFrame) -> None:
    """Name the first of the files that were rejected, if there are any."""
    rejected = [r["file_path"] for r in files.select("file_path").limit(REPORTED_FILES).collect()]
    if rejected:
        LOG.warning("landed files rejected (not one valid JSON array): %s", ", ".join(sorted(rejected)))


def records_of_files(files: DataFrame) -> DataFrame:
    """The records of whole extract files (file_path, value): file_path, line_number, record.

    A file whose first non-blank character is ``[`` is one JSON array, and gives
    one row per element (its exact text); if it is not valid, it is rejected
    with a warning and gives no rows.  Any other file is read as JSON lines, one
    row per non-blank line.  A leading byte-order mark is ignored.
    """
    from civiclake.functions.jsontext import split_json_array

    text = F.regexp_replace("value", "^\ufeff", "")
    is_array = text.rlike(r"^\s*\[")
    lines = F.filter(F.transform(F.split(text, "\r?\n"), lambda s: F.regexp_replace(s, r"^\s+|\s+$", "")), lambda s: s != F.lit(""))
    read = files.select("file_path", is_array.alias("is_array"), split_json_array(F.when(is_array, text)).alias("elements"), lines.alias("lines"))
    warn_rejected(read.where("is_array AND elements IS NULL"))
    found = F.when(F.col("is_array"), F.coalesce("elements", F.array().cast("array<string>"))).otherwise(F.col("lines"))
    records = read.select("file_path", F.posexplode(found).alias("pos", "record"))
    return records.select("file_path", (F.col("pos") + 1).cast("int").alias("line_number"), "record")


def read_landed_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed extract files under ``path`` as one row per record; see :func:`records_of_files`.

    Large files are read in ranges by several tasks; a blank path is an error.
    """
    from civiclake.sources.json_ranges import read_json_ranges

    if not path or not path.strip():
        raise ValueError("a landing path is required")
    return read_json_ranges(spark, path)
