"""Stored intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.sources.workspace import new_run_folder


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a table as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps start from stored columns, and a lost
    executor costs a re-read.
    """
    path = f"{new_run_folder(df.sparkSession, label)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows up to which a stored key table is sent to every executor instead of being joined by a shuffle.
BROADCAST_ROWS = 500_000


def join_counted(df: DataFrame, keys: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join wide rows with a stored table of a few narrow columns.

    The table is counted first.  Up to ``BROADCAST_ROWS`` rows it is broadcast,
    so the wide rows stay where they are; a larger one is joined by a shuffle.
    """
    small = keys.count() <= BROADCAST_ROWS
    return df.join(F.broadcast(keys) if small else keys, on, how)
