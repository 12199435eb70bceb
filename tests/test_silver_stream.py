"""Silver from a stream equals silver from a batch, however the lines are dealt and whenever the stream stops."""

import pytest
from pyspark.sql import functions as F

from civiclake.operators import bronze as B
from civiclake.operators import silver as S
from civiclake.plans import updates
from civiclake.plans.jobs import SILVER
from civiclake.settings import DEFAULT_CLOCK
from civiclake.sources.layers import LayerStore
from civiclake.sources.tables import read_source
from civiclake.streaming import silver_stream


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(sorted(df.columns)).collect()), key=repr)


def test_stream_equals_batch_after_a_stop(spark, odd_dir, tmp_path, monkeypatch):
    lines, source, root = read_source(spark, odd_dir, "request_records"), str(tmp_path / "lines"), str(tmp_path / "lake")
    lines.repartition(2, F.rand(4)).write.parquet(source)
    replace = LayerStore.replace_partitions
    calls = []

    def stop_after_writing(store, df, table, touched):
        replace(store, df, table, touched)
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("stopped")

    monkeypatch.setattr(LayerStore, "replace_partitions", stop_after_writing)
    with pytest.raises(Exception, match="stopped"):
        silver_stream.run_silver_stream(spark, source, root, DEFAULT_CLOCK.load_ts, 1)
    silver_stream.run_silver_stream(spark, source, root, DEFAULT_CLOCK.load_ts, 1)
    silver = LayerStore(spark, root).read(SILVER)
    expected = S.clean_requests(B.ingest_landed_records(lines, DEFAULT_CLOCK.ingest_ts), DEFAULT_CLOCK.load_ts)
    assert rows_of(silver) == rows_of(expected)
    changes = spark.read.parquet(f"{root}/changes")
    assert changes.select("batch").distinct().count() == 2
    assert {r[0] for r in silver.select("record_hash").collect()} <= {r[0] for r in changes.select("record_hash").collect()}


def test_distinct_requests_from_month_summaries(spark, tmp_path):
    path = str(tmp_path / "months")

    def add(month: str, first: int, last: int) -> None:
        ids = spark.range(first, last).select(F.lit(month).cast("date").alias("month"), F.col("id").cast("string").alias("request_id"))
        updates.add_month_summaries(path, ids)

    def ranges() -> dict:
        return {(str(r[0])[:7], str(r[1])[:7]): r[2] for r in updates.distinct_in_ranges(spark, path).collect()}

    add("2024-01-01", 0, 9000)
    add("2024-02-01", 5000, 12000)
    before = ranges()
    add("2024-04-01", 0, 100)
    add("2024-04-01", 50, 200)
    after = ranges()
    assert before.items() <= after.items() and len(after) == 6
    exact = {("2024-01", "2024-01"): 9000, ("2024-01", "2024-02"): 12000, ("2024-02", "2024-04"): 7200, ("2024-04", "2024-04"): 200}
    assert all(abs(after[k] - n) <= 0.05 * n for k, n in exact.items())
