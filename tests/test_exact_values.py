"""Values that rounding, reparsing or stored results would spoil.  All records are made up for the tests."""

import json
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from civiclake import schemas
from civiclake.plans import jobs, queries as q
from civiclake.settings import DEFAULT_CLOCK
from civiclake.sources.layers import CURSOR_TABLE, LayerStore
from civiclake.streaming.landed_stream import stream_landed_records
from tables import landed, page, record, ts, write_tables


def test_numbers_keep_their_text_and_seconds_are_whole(spark, tmp_path):
    close = '"created_date": "2024-03-01T08:00:00.900", "closed_date": "2024-03-01T08:00:18.100"'
    lines = ['{"unique_key": "1", "incident_zip": 11201.50, ' + close + "}", '{"unique_key": "2", "incident_zip": 1e5}']
    data = write_tables(str(tmp_path / "data"), request_records=landed(*lines))
    found = {r["request_id"]: (r["incident_zip"], r["resolution_time_hours"]) for r in q.clean_requests(spark, data).collect()}
    assert found == {"1": ("11201.50", 0.0), "2": ("1e5", None)}


def test_duplicate_ratio_is_rounded_once(spark, tmp_path):
    lines = [record(unique_key=str(i % 526)) for i in range(1002)]
    data = write_tables(str(tmp_path / "data"), request_records=landed(*lines))
    assert [tuple(r) for r in q.duplicate_summary(spark, data).collect()] == [("source_record_id", 476, 476, 0.475)]


def test_landed_record_with_line_breaks_stays_one_line(spark, tmp_path):
    pages = [page("r1", 0, 5, '[{"unique_key": "1",\n "b":\r\n 2}, {"unique_key": "2"}]', ts(2024, 3, 1, 9))]
    rows = jobs.land_api_extract(spark, write_tables(str(tmp_path / "data"), api_pages=pages)).collect()
    assert sorted(json.loads(r["record"])["unique_key"] for r in rows) == ["1", "2"]
    assert {r["file_path"].rsplit("/", 1)[-1] for r in rows} == {"batch_r1.json"}


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    lines = [record(unique_key=str(i)) for i in range(40)]
    data = write_tables(str(tmp_path / "data"), request_records=landed(*lines))
    parts = write_tables(str(tmp_path / "parts"))
    (tmp_path / "parts" / "request_records.parquet").unlink()
    spark.read.parquet(f"{data}/request_records.parquet").repartition(3).write.parquet(f"{parts}/request_records.parquet")
    ids = lambda df: sorted(r["source_record_id"] for r in df.collect())
    assert ids(stream_landed_records(spark, parts)) == ids(jobs.ingest_landed_records(spark, data)) == sorted(map(str, range(40)))


def test_queries_started_together_compute_their_own_results(spark, tmp_path):
    first = landed(*[record(unique_key=str(i), created_date="2024-03-01T08:00:00", agency="DEP", status="Open") for i in range(5)])
    data = write_tables(str(tmp_path / "data"), request_records=first)
    together = (q.key_profile, q.request_volume_daily, q.star_request_volume, q.backlog_snapshot)
    with ThreadPoolExecutor(4) as pool:
        assert [len(rows) for rows in pool.map(lambda f: f(spark, data).collect(), together)] == [1, 1, 1, 1]
    more = write_tables(str(tmp_path / "more"), request_records=[*first, *landed(record(unique_key="9"), path="raw/service_requests/ingest_date=2024-01-03/batch_b2.json")])
    shutil.copy(f"{more}/request_records.parquet", f"{data}/request_records.parquet")
    spark.catalog.refreshByPath(data)
    assert [tuple(r) for r in q.key_profile(spark, data).collect()] == [(6, 6, 0)]


def test_bad_records_are_stored_apart_and_stop_a_strict_run(spark, tmp_path):
    data = write_tables(str(tmp_path / "data"), request_records=landed(record(unique_key="1"), "[1]", "<html>"))
    assert q.quarantine_bad_records(spark, data).count() == 2
    assert q.clean_requests(spark, data).count() == 3
    with pytest.raises(ValueError, match="not JSON objects"):
        q.store_quarantine(jobs.dedup_bronze(spark, data).withColumnRenamed("payload", "raw_payload"), strict=True)


def test_endpoint_ingest_advances_the_cursor_after_the_records(spark, tmp_path):
    answers = tmp_path / "answers"
    answers.mkdir()
    rows = [{"unique_key": str(i), "created_date": f"2024-03-0{i + 1}T00:00:00.000"} for i in range(3)]
    (answers / "0.json").write_text(json.dumps(rows[:2]))
    (answers / "2.json").write_text(json.dumps(rows[2:]))
    store = LayerStore(spark, str(tmp_path / "lake"))
    outcome = jobs.ingest_endpoint(store, f"file://{answers}", DEFAULT_CLOCK.ingest_ts, page_size=2, fetcher="files")
    assert outcome == {"rows": 3, "cursor_before": None, "cursor_after": "2024-03-03T00:00:00.000"}
    assert sorted(r["source_record_id"] for r in store.read(jobs.RAW).collect()) == ["0", "1", "2"]
    assert [r["value"] for r in store.read(CURSOR_TABLE).collect()] == ["2024-03-03T00:00:00.000"]
    (answers / "0.json").write_text("[]")
    again = jobs.ingest_endpoint(store, f"file://{answers}", DEFAULT_CLOCK.ingest_ts, since="2024-05-01", page_size=2, fetcher="files")
    assert again["rows"] == 0 and again["cursor_after"] == "2024-03-03T00:00:00.000"
    assert set(schemas.CURSOR_STATE.fieldNames()) == set(store.read(CURSOR_TABLE).columns)
