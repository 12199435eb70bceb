"""The paged-API data source (with saved responses), the landed-file reader and generic checks."""

import json

import pytest
from civiclake.operators import quality as Q
from civiclake.sources import api as API
from civiclake.sources.landing import read_landed_json
from civiclake.sources.paged_api import page_url, read_paged_api


def test_page_url_carries_paging_and_filter():
    url = page_url("https://records.example.invalid/api.json", 2, 4, "created_date", "2024-01-01T00:00:00", "created_date ASC")
    assert "%24limit=2" in url and "%24offset=4" in url and "%24where=created_date+%3E%3D+%272024-01-01T00%3A00%3A00%27" in url


def test_paged_source_reads_saved_pages_and_stops_at_a_short_page(spark, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    (folder / "0.json").write_text(json.dumps([{"unique_key": "1001"}, {"unique_key": "1002"}]))
    (folder / "2.json").write_text(json.dumps([{"unique_key": "1003"}]))
    pages = read_paged_api(spark, f"file://{folder}", page_size=2, max_pages=4, fetcher="files", run_id="r1")
    assert pages.count() == 4
    records = sorted(r["record"] for r in API.api_records(pages).collect())
    assert [json.loads(r)["unique_key"] for r in records] == ["1001", "1002", "1003"]


def test_paged_source_rejects_bad_sizes(spark):
    with pytest.raises(ValueError):
        read_paged_api(spark, "file:///nowhere", page_size=0)
    with pytest.raises(ValueError):
        read_paged_api(spark, "file:///nowhere", max_pages=0)


def test_landed_reader_handles_arrays_and_lines(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"unique_key": "1"}, {"unique_key":"2"}]')
    (tmp_path / "b.json").write_text('{"unique_key": "3"}\n\n{"unique_key": "4"}\n')
    rows = sorted((r["file_path"].rsplit("/", 1)[-1], r["line_number"], r["record"]) for r in read_landed_json(spark, str(tmp_path)).collect())
    assert rows == [("a.json", 1, '{"unique_key": "1"}'), ("a.json", 2, '{"unique_key":"2"}'),
                    ("b.json", 1, '{"unique_key": "3"}'), ("b.json", 2, '{"unique_key": "4"}')]
    with pytest.raises(ValueError):
        read_landed_json(spark, " ")


def test_generic_quality_checks(spark):
    df = spark.createDataFrame([("1", 2.0), (None, -1.0), ("", None), (" ", 3.0)], "k string, h double")
    counts = {r["field"]: r["missing_rows"] for r in Q.null_counts(df, ["k", "absent"], "null").collect()}
    assert counts == {"k": 1, "absent": 4}
    assert {r["field"]: r["missing_rows"] for r in Q.null_counts(df, ["k"], "empty").collect()} == {"k": 2}
    assert {r["field"]: r["missing_rows"] for r in Q.null_counts(df, ["k"], "trim").collect()} == {"k": 3}
    assert Q.negative_value_count(df, "h").first()["negative_rows"] == 1
    keys = spark.createDataFrame([("1",), ("1",), ("1",), ("2",)], "source_record_id string")
    summary = Q.duplicate_summary(keys, "source_record_id").first()
    assert (summary["duplicate_key_count"], summary["duplicate_row_count"], summary["duplicate_ratio"]) == (1, 2, 0.5)
    pair = Q.reconcile_pair(spark, 10, 8, 2).first()
    assert (pair["delta"], pair["within_tolerance"]) == (-2, True)
    assert Q.reconcile_pair(spark, 10, 8, 1).first()["within_tolerance"] is False
    boroughs = spark.createDataFrame([("BROOKLYN",), ("Atlantis",), (" ",), (None,)], "b string")
    assert [r["b"] for r in Q.unexpected_values(boroughs, "b", ("BROOKLYN",)).collect()] == ["Atlantis"]
    dim = spark.createDataFrame([("A", 1), ("A", 2), (None, 3), (None, 4)], "code string, sk int")
    assert Q.dimension_key_uniqueness({"d": (dim, ("code",))}).first()["repeated_keys"] == 1
