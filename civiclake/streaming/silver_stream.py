"""Silver kept current from a stream of landed lines.

Every micro-batch is merged into the stored silver table, which already holds
the winning version of each request.  A merge only takes later versions, so the
order of the lines, the size of the batches and a batch that runs again after a
stop make no difference to the table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from civiclake import schemas
from civiclake.operators import bronze as B
from civiclake.plans.jobs import SILVER
from civiclake.plans.lakehouse import use_utc
from civiclake.plans.updates import merge_silver
from civiclake.settings import DEFAULT_CLOCK
from civiclake.sources.layers import LayerStore
from civiclake.sources.tables import source_path
from civiclake.sources.workspace import new_run_folder, path_exists
from civiclake.streaming.landed_stream import read_landed_lines


def run_silver_stream(spark: SparkSession, source: str, root: str, load_ts: _dt.datetime, max_files_per_trigger: int | None = None) -> None:
    """Merge every landed file that is not committed yet into silver under ``root``, then stop.

    Each micro-batch first stores the rows that it adds, with ``change``, under
    ``<root>/changes/batch=<number>``; a batch that runs again keeps what it
    stored the first time.
    """
    if not LayerStore(spark, root).exists(SILVER):
        LayerStore(spark, root).overwrite(spark.createDataFrame([], schemas.SILVER), SILVER)

    def merge(lines: DataFrame, number: int) -> None:
        folder = f"{root}/changes/batch={number}"

        def store_changes(delta: DataFrame) -> None:
            if not path_exists(lines.sparkSession, f"{folder}/_SUCCESS"):
                delta.where("sign = 1").drop("sign").write.mode("overwrite").parquet(folder)

        merge_silver(LayerStore(lines.sparkSession, root), B.ingest_landed_records(lines, load_ts), load_ts, store_changes)

    stream = read_landed_lines(spark, source, max_files_per_trigger).writeStream.foreachBatch(merge)
    stream.option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start().awaitTermination()


def stream_clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after streaming all landed lines, with one restart from the stored progress."""
    use_utc(spark)
    root = new_run_folder(spark, "silver-stream")
    for _ in range(2):
        run_silver_stream(spark, source_path(data_dir, "request_records"), root, DEFAULT_CLOCK.load_ts)
    return schemas.conform(LayerStore(spark, root).read(SILVER), schemas.SILVER)
