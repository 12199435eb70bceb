"""Raw source tables, stored as one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("request_records", "api_pages", "ingest_batches", "cursor_log", "field_specs")


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw source table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(source_path(data_dir, name))
