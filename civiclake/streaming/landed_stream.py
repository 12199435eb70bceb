"""Landed extract lines ingested as a file stream into an append-only bronze sink.

New landed files are picked up by Structured Streaming's file source; every
micro-batch gets one ingest time (its batch timestamp) and is written by the
exactly-once file sink, so a restart from the checkpoint resumes after the
last committed batch and never ingests a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclake import schemas
from civiclake.operators import bronze as B
from civiclake.settings import SOURCE_LANDED
from civiclake.sources.workspace import is_folder

LANDED_LINE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("record", T.StringType()),
    ]
)


def landed_bronze_stream(lines: DataFrame, source_system: str = SOURCE_LANDED) -> DataFrame:
    """Bronze rows for a stream of records and their paths; ingest time is the micro-batch's timestamp."""
    fp = B.fingerprint(lines.select("file_path", "record"), "record")
    now = F.current_timestamp()
    out = fp.select(
        F.expr("uuid()").alias("ingest_id"),
        F.lit(source_system).alias("source_system"),
        B.source_record_id().alias("source_record_id"),
        now.alias("ingest_timestamp"),
        F.to_date(now).alias("ingest_date"),
        now.alias("api_pull_timestamp"),
        "raw_payload",
        "record_hash",
        "file_path",
    )
    return schemas.conform(out, schemas.BRONZE)


def read_landed_lines(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of landed lines in a folder of Parquet files, or in one file, which is watched through its folder."""
    reader = spark.readStream.schema(LANDED_LINE).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = source_path.rstrip("/").rpartition("/")
    lines = reader.load(source_path) if is_folder(spark, source_path) else reader.option("pathGlobFilter", name).load(folder)
    return lines


def run_landed_stream(
    spark: SparkSession,
    source_path: str,
    sink_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> int:
    """Process every landed file not yet committed, then stop; returns the batches run.

    ``source_path`` is a folder of landed Parquet files, or one file, which is watched through its folder with a file-name filter.
    """
    lines = read_landed_lines(spark, source_path, max_files_per_trigger)
    query = (
        landed_bronze_stream(lines)
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    progress = query.recentProgress
    return sum(1 for p in progress if p.get("numInputRows", 0) > 0) if progress else 0


def stream_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines into bronze, restart once from the checkpoint, and read the sink."""
    from civiclake.plans.lakehouse import use_utc
    from civiclake.sources.tables import source_path
    from civiclake.sources.workspace import new_run_folder

    use_utc(spark)
    run = new_run_folder(spark, "landed-stream")
    src = source_path(data_dir, "request_records")
    run_landed_stream(spark, src, f"{run}/bronze", f"{run}/checkpoint")
    # A restart finds every file committed and adds nothing.
    run_landed_stream(spark, src, f"{run}/bronze", f"{run}/checkpoint")
    sink = spark.read.parquet(f"{run}/bronze")
    return sink.select("source_record_id", "raw_payload", "record_hash", "file_path", "source_system")
