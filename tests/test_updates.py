"""Merging new deliveries: the updated tables equal rebuilt ones, and a repeated merge changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from civiclake.operators import bronze as B
from civiclake.operators import marts as M
from civiclake.operators import silver as S
from civiclake.plans import queries, updates
from civiclake.plans.jobs import RAW, SILVER
from civiclake.settings import DEFAULT_CLOCK
from civiclake.sources.layers import LayerStore
from tables import landed, record, write_tables

DAY = DEFAULT_CLOCK.snapshot_day


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(sorted(df.columns)).collect()), key=repr)


def files_of(store, table: str) -> dict[str, set[str]]:
    """File names of each partition folder."""
    found = {}
    for folder, _, names in os.walk(store.path(table).removeprefix("file:")):
        if parts := {n for n in names if n.startswith("part-")}:
            found[os.path.relpath(folder, store.path(table))] = parts
    return found


@pytest.mark.parametrize("folder", ["odd_dir"])
def test_merged_months_equal_a_rebuild(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    store, lines = updates.silver_before(spark, data_dir, "test", updates.UPDATE_FROM)
    sums = updates.start_marts(store, DAY)
    split = F.month("landed_at") <= 5
    for part in (lines.where(split), lines.where(~split)):
        bronze = B.ingest_landed_records(part, DEFAULT_CLOCK.ingest_ts)
        before = {tuple(r) for r in store.read(SILVER).select("record_hash").collect()}
        delta = updates.merge_silver(store, bronze, DEFAULT_CLOCK.load_ts)
        after = {tuple(r) for r in store.read(SILVER).select("record_hash").collect()}
        assert {tuple(r) for r in delta.where("sign = 1").select("record_hash").collect()} == after - before
        sums, changed = updates.update_marts(store, sums, delta, DAY)
        assert changed.where("count_before = count_after AND hours_before <=> hours_after").count() == 0
    assert rows_of(store.read(SILVER)) == rows_of(queries.clean_requests(spark, data_dir))
    silver = store.read(SILVER)
    for table, built in (("request_volume_daily", M.request_volume_daily(silver)), ("service_performance", M.service_performance(silver)), ("backlog_snapshot", M.backlog_snapshot(silver, DAY))):
        assert rows_of(store.read(f"gold.mart_{table}")) == rows_of(built)
    files = files_of(store, SILVER)
    assert updates.merge_silver(store, bronze, DEFAULT_CLOCK.load_ts).count() == 0
    assert files_of(store, SILVER) == files


def test_only_changed_months_are_written(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "lake"))

    def bronze(*records):
        lines = spark.createDataFrame([("f", r) for r in records], "file_path string, record string")
        return B.ingest_landed_records(lines, DEFAULT_CLOCK.ingest_ts)

    def request(key, created, updated, **more):
        return record(unique_key=key, created_date=f"{created}T08:00:00", updated_date=f"{updated}T08:00:00", **more)

    start = bronze(request("1", "2024-01-05", "2024-01-06"), request("2", "2024-02-05", "2024-02-06"), request("3", "2024-03-05", "2024-03-09"), record(agency="X"))
    store.overwrite(S.clean_requests(start, DEFAULT_CLOCK.load_ts), SILVER)
    files = files_of(store, SILVER)
    # request 1 turns out to be created in March, so January is left empty; request 3 comes in an older version
    delta = updates.merge_silver(store, bronze(request("1", "2024-03-01", "2024-03-02"), request("3", "2024-03-05", "2024-03-06"), record(agency="X"), record(agency="Y")), DEFAULT_CLOCK.load_ts)
    assert sorted((r["request_id"] or "", r["change"] or "", r["sign"]) for r in delta.collect()) == [("", "inserted", 1), ("1", "", -1), ("1", "updated", 1)]
    assert sorted((r["request_id"] or "", r["created_month"] or 0) for r in store.read(SILVER).collect()) == [("", 0), ("", 0), ("1", 3), ("2", 2), ("3", 3)]
    february = "created_year=2024/created_month=2"
    assert files_of(store, SILVER)[february] == files[february]


def test_batches_enter_once(spark, tmp_path):
    lines = landed(record(unique_key="1"), record(unique_key="1"), record(unique_key="2"))
    other = landed(record(unique_key="1"), path="other.json")
    data = write_tables(str(tmp_path / "data"), request_records=lines + lines[:1] + other)
    ledger = {r["file_path"]: (r["row_count"], r["distinct_records"]) for r in updates.ingest_batches_once(spark, data).collect()}
    assert ledger == {lines[0]["file_path"]: (3, 2), "other.json": (1, 1)}

    store = LayerStore(spark, str(tmp_path / "lake"))
    rows = B.ingest_landed_records(spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "2")], "file_path string, record string"), DEFAULT_CLOCK.ingest_ts)
    store.append(B.bronze_columns(rows.where("file_path = 'a'").limit(1)), RAW)  # a load that stopped half-way
    assert updates.append_batches(store, rows) == []
    assert store.read(RAW).count() == 3
    assert sorted(updates.append_batches(store, rows)) == [("landed_file", "a"), ("landed_file", "b")]
    assert store.read(RAW).count() == 3
