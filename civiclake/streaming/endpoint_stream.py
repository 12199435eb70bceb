"""A live records endpoint loaded into an append-only bronze table, page by page.

The table is written by Spark's exactly-once file sink, and every record that
the endpoint serves becomes one row of it.  The rows committed so far therefore
tell where the endpoint has to be read next.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from civiclake.functions.jsontext import split_json_array
from civiclake.settings import SOURCE_API
from civiclake.sources.paged_api import stream_paged_api
from civiclake.sources.workspace import path_exists
from civiclake.streaming.landed_stream import landed_bronze_stream


def committed_rows(spark: SparkSession, sink_path: str) -> int:
    """Rows of the micro-batches that the file sink has committed."""
    return spark.read.parquet(sink_path).count() if path_exists(spark, f"{sink_path}/_spark_metadata") else 0


def run_endpoint_stream(
    spark: SparkSession,
    url: str,
    sink_path: str,
    checkpoint_path: str,
    page_size: int = 1000,
    batch_records: int = 64_000,
    fetcher: str = "http",
) -> int:
    """Load every record that is not committed yet, then stop; returns the records loaded.

    The sink must hold this load alone, and the endpoint must only ever add
    records at its end.  A page that is not a list fails the run; committed
    micro-batches stay, and the next run goes on after them.  The page size may
    change between runs; keep ``batch_records`` as long as the checkpoint.
    """
    before = done = committed_rows(spark, sink_path)
    while True:
        pages = stream_paged_api(spark, url, done, page_size, batch_records, fetcher=fetcher)
        records = pages.select(F.col("request_url").alias("file_path"), F.explode(split_json_array("body")).alias("record"))
        query = (
            landed_bronze_stream(records, SOURCE_API)
            .writeStream.format("parquet")
            .option("path", sink_path)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        now = committed_rows(spark, sink_path)
        if now == done:
            return now - before
        done = now
