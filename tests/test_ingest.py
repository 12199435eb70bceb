"""API paging, the extraction cursor and landed ingest, on small tables built here."""

import datetime as dt

from civiclake.plans import jobs, queries
from civiclake.sources import api as API
from civiclake.sources import cursor as CUR
from tables import landed, page, record, ts, write_tables


def _recs(start, n):
    return [{"unique_key": str(start + i), "created_date": f"2024-02-0{1 + (i % 5)}T00:00:00"} for i in range(n)]


def test_api_walk_stops_and_rejects(spark, tmp_path):
    pages = [
        # run a: two full pages, a retry for page 1, then a short page
        page("a", 0, 2, _recs(1, 2), ts(2024, 3, 1, 6)),
        page("a", 2, 2, {"message": "rate limited"}, ts(2024, 3, 1, 6, 1), status=429),
        page("a", 2, 2, _recs(3, 2), ts(2024, 3, 1, 6, 2)),
        page("a", 4, 2, _recs(5, 1), ts(2024, 3, 1, 6, 3)),
        # run b: the second page is an object with status 200, so the run contributes nothing
        page("b", 0, 2, _recs(10, 2), ts(2024, 4, 1, 6)),
        page("b", 2, 2, {"message": "query timeout"}, ts(2024, 4, 1, 6, 1)),
        # run c: page 1 never succeeded
        page("c", 0, 2, _recs(20, 2), ts(2024, 5, 1, 6)),
        page("c", 2, 2, {"message": "unavailable"}, ts(2024, 5, 1, 6, 1), status=503),
        # run d: an empty last page
        page("d", 0, 1, _recs(30, 1), ts(2024, 6, 1, 6)),
        page("d", 1, 1, [], ts(2024, 6, 1, 6, 1)),
    ]
    data = write_tables(str(tmp_path / "data"), api_pages=pages)
    audit = {r["run_id"]: r for r in queries.api_page_audit(spark, data).collect()}
    assert (audit["a"]["pages_walked"], audit["a"]["records_returned"], audit["a"]["stop_reason"], audit["a"]["run_ok"]) == (3, 5, "short_page", True)
    assert (audit["a"]["fetches"], audit["a"]["failed_fetches"]) == (4, 1)
    assert (audit["b"]["stop_reason"], audit["b"]["run_ok"]) == ("not_a_list", False)
    assert (audit["c"]["pages_walked"], audit["c"]["stop_reason"]) == (1, "missing_page")
    assert (audit["d"]["stop_reason"], audit["d"]["records_returned"]) == ("empty_page", 1)
    recs = API.api_records(spark.read.parquet(f"{data}/api_pages.parquet"))
    by_run = {}
    for r in recs.collect():
        by_run.setdefault(r["run_id"], []).append((r["line_number"], r["record"]))
    assert sorted(by_run) == ["a", "c", "d"]
    assert [n for n, _ in sorted(by_run["a"])] == [1, 2, 3, 4, 5]


def test_page_cap(spark, tmp_path):
    pages = [page("p", k, 1, _recs(k, 1), ts(2024, 3, 1, 6, k)) for k in range(12)]
    data = write_tables(str(tmp_path / "data"), api_pages=pages)
    audit = queries.api_page_audit(spark, data).first()
    assert (audit["pages_walked"], audit["stop_reason"], audit["run_ok"]) == (10, "page_cap", False)


def test_current_cursor_ignores_unusable_values(spark, tmp_path):
    log = [
        {"column_name": "created_date", "value": "2024-01-01T00:00:00", "updated_at": "2024-01-02T06:00:00Z"},
        {"column_name": "created_date", "value": "not-a-date", "updated_at": "2024-01-05T06:00:00+00:00"},
        {"column_name": "created_date", "value": "  ", "updated_at": "2024-01-06T06:00:00+00:00"},
        {"column_name": "created_date", "value": None, "updated_at": "2024-01-07T06:00:00+00:00"},
        {"column_name": "created_date", "value": "2023-12-01T00:00:00", "updated_at": "2024-01-04T06:00:00+00:00"},
        {"column_name": "updated_date", "value": "2024-02-01T00:00:00", "updated_at": "2024-01-09T06:00:00+00:00"},
    ]
    data = write_tables(str(tmp_path / "data"), cursor_log=log)
    row = queries.current_cursor(spark, data).first()
    assert (row["value"], row["updated_at"]) == ("2023-12-01T00:00:00", "2024-01-04T06:00:00+00:00")
    audit = queries.cursor_audit(spark, data).collect()
    assert [(r["value"], r["usable"], r["moved_back"]) for r in audit] == [
        ("2024-01-01T00:00:00", True, False),
        ("2023-12-01T00:00:00", True, True),
        ("not-a-date", False, False),
        ("  ", False, False),
        (None, False, False),
    ]


def test_first_run_has_no_cursor(spark, tmp_path):
    data = write_tables(str(tmp_path / "data"))
    assert queries.current_cursor(spark, data).count() == 0


def test_next_cursor_never_moves_back(spark):
    when = dt.datetime(2024, 7, 20, tzinfo=dt.timezone.utc)
    older = spark.createDataFrame([("2023-01-01T00:00:00",), ("junk",), (None,)], "value string")
    row = CUR.next_cursor(older, "2024-01-01T00:00:00", when).first()
    assert row["value"] == "2024-01-01T00:00:00"
    assert row["updated_at"] == "2024-07-20T00:00:00+00:00"
    newer = spark.createDataFrame([("2024-03-01 00:00:00",), ("2024-03-01T00:00:00Z",)], "value string")
    assert CUR.next_cursor(newer, "2024-01-01T00:00:00", when).first()["value"] == "2024-03-01T00:00:00Z"
    assert CUR.next_cursor(spark.createDataFrame([], "value string"), None, when).count() == 0


def test_api_ingest_keeps_records_at_or_after_the_cursor(spark, tmp_path):
    recs = [
        {"unique_key": "1", "created_date": "2024-01-01T00:00:00"},
        {"unique_key": "2", "created_date": "2024-02-01T00:00:00"},
        {"unique_key": "3"},
        {"unique_key": "4", "created_date": " 2024-02-01T00:00:00"},
    ]
    log = [{"column_name": "created_date", "value": "2024-02-01T00:00:00", "updated_at": "2024-02-02T00:00:00Z"}]
    data = write_tables(str(tmp_path / "data"), api_pages=[page("r", 0, 10, recs, ts(2024, 3, 1, 6))], cursor_log=log)
    rows = jobs.ingest_api_pages(spark, data).collect()
    assert sorted(r["source_record_id"] for r in rows) == ["2", "4"]
    assert {r["file_path"] for r in rows} == {"raw/service_requests/ingest_date=2024-07-20/batch_r.json"}
    assert {r["source_system"] for r in rows} == {"open_data_api"}


def test_landed_ingest_keeps_repeats_and_one_hash_per_payload(spark, tmp_path):
    # Records made up for the test, including one that is not an object.
    a = '{"unique_key": "7", "agency": "DEP"}'
    b = '{"agency":"DEP","unique_key":"7"}'
    lines = landed(a, a, b, "[1]", '{"unique_key": 12}', '{"unique_key": "  "}')
    data = write_tables(str(tmp_path / "data"), request_records=lines)
    rows = jobs.ingest_landed_records(spark, data).collect()
    assert len(rows) == 6
    sevens = [r for r in rows if r["source_record_id"] == "7"]
    assert len(sevens) == 3 and len({r["record_hash"] for r in sevens}) == 1
    assert {r["raw_payload"] for r in sevens} == {'{"agency":"DEP","unique_key":"7"}'}
    assert len({r["ingest_id"] for r in rows}) == 6
    assert sorted(r["source_record_id"] for r in rows) == sorted(["7", "7", "7", "<missing-source-record-id>", "12", "<missing-source-record-id>"])
    assert {r["ingest_timestamp"] for r in rows} == {r["api_pull_timestamp"] for r in rows}
    deduped = jobs.dedup_bronze(spark, data)
    assert deduped.count() == 4


def test_land_api_extract_round_trip(spark, tmp_path):
    body = '[{"unique_key": "1", "b": 1.50},{"unique_key":"2"}]'
    pages = [page("r1", 0, 5, body, ts(2024, 3, 1, 23, 59)), page("r2", 0, 2, [{"unique_key": "9"}], ts(2024, 3, 2, 6))]
    data = write_tables(str(tmp_path / "data"), api_pages=pages)
    got = sorted(tuple(r) for r in jobs.land_api_extract(spark, data).collect())
    assert got == [
        ("raw/service_requests/ingest_date=2024-03-01/batch_r1.json", 1, '{"unique_key": "1", "b": 1.50}'),
        ("raw/service_requests/ingest_date=2024-03-01/batch_r1.json", 2, '{"unique_key":"2"}'),
        ("raw/service_requests/ingest_date=2024-03-02/batch_r2.json", 1, '{"unique_key": "9"}'),
    ]


def test_stream_equals_batch_ingest(spark, small_dir):
    streamed = spark.createDataFrame(
        [tuple(r) for r in queries_stream(spark, small_dir)], "a string, b string, c string, d string, e string"
    )
    batch = jobs.ingest_landed_records(spark, small_dir).select(
        "source_record_id", "raw_payload", "record_hash", "file_path", "source_system"
    )
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def queries_stream(spark, data_dir):
    from civiclake.streaming.landed_stream import stream_landed_records

    return stream_landed_records(spark, data_dir).collect()


def test_resume_after_crash_equals_single_run(spark, small_dir):
    resumed = jobs.resume_api_ingest(spark, small_dir)
    once = jobs.dedup_bronze(spark, small_dir).select("record_hash", "raw_payload", "source_record_id")
    assert resumed.exceptAll(once).count() == 0
    assert once.exceptAll(resumed).count() == 0


def test_replay_adds_only_duplicates(spark, small_dir):
    replayed = jobs.replay_window(spark, small_dir)
    silver = queries.clean_requests(spark, small_dir).select("request_id", "record_hash", "status_name", "closed_at")
    assert replayed.exceptAll(silver).count() == 0
    assert silver.exceptAll(replayed).count() == 0


def test_daily_window(spark, tmp_path):
    lines = landed(
        record(unique_key="1", created_date="2024-05-15T00:00:00"),
        record(unique_key="2", created_date="2024-05-15T23:59:59.999"),
        record(unique_key="3", created_date="2024-05-16T00:00:00"),
        record(unique_key="4", created_date="2024-05-15T22:00:00-05:00"),
        record(unique_key="5", created_date="not-a-date"),
        "[1]",
    )
    data = write_tables(str(tmp_path / "data"), request_records=lines)
    rows = jobs.extract_daily_window(spark, data).collect()
    assert sorted(r["source_record_id"] for r in rows) == ["1", "2"]
    assert {r["ingest_date"] for r in rows} == {dt.date(2024, 5, 16)}
