"""The endpoint as a stream of pages, read from saved answers that are made up for the tests."""

import json

import pytest

from civiclake.sources.paged_api import file_fetch
from civiclake.streaming.endpoint_stream import run_endpoint_stream


def save(folder, offset, keys):
    (folder / f"{offset}.json").write_text(json.dumps([{"unique_key": str(k)} for k in keys]))


def loaded(spark, path):
    return sorted(int(r["source_record_id"]) for r in spark.read.parquet(str(path)).select("source_record_id").collect())


def test_a_stopped_load_goes_on_after_its_committed_pages(spark, tmp_path):
    answers = tmp_path / "answers"
    answers.mkdir()
    for offset in range(0, 10, 2):
        save(answers, offset, (offset, offset + 1))
    save(answers, 10, [10])
    good = (answers / "6.json").read_text()
    (answers / "6.json").write_text('{"error": "busy"}')

    def run():
        return run_endpoint_stream(spark, f"file://{answers}", str(tmp_path / "bronze"), str(tmp_path / "progress"), 2, 4, "files")

    with pytest.raises(Exception, match="not a list"):
        run()
    assert loaded(spark, tmp_path / "bronze") == [0, 1, 2, 3]
    (answers / "6.json").write_text(good)
    (answers / "0.json").write_text("null")  # fails the run if a committed page is fetched again
    assert run() == 7
    assert loaded(spark, tmp_path / "bronze") == list(range(11))
    assert run() == 0
    save(answers, 11, [11])  # the endpoint has got one more record
    assert run() == 1
    assert loaded(spark, tmp_path / "bronze") == list(range(12))


def test_an_empty_endpoint_loads_nothing(spark, tmp_path):
    save(tmp_path, 0, [])
    assert run_endpoint_stream(spark, f"file://{tmp_path}", str(tmp_path / "bronze"), str(tmp_path / "progress"), fetcher="files") == 0
    with pytest.raises(ValueError):
        run_endpoint_stream(spark, f"file://{tmp_path}", str(tmp_path / "bronze"), str(tmp_path / "progress"), page_size=0)


def test_a_lost_page_is_an_error(tmp_path):
    save(tmp_path, 0, [0, 1])
    save(tmp_path, 4, [4])
    ask = f"file://{tmp_path}?%24limit=2&%24offset="
    assert file_fetch(ask + "6", 1) == (200, "[]")
    with pytest.raises(FileNotFoundError):
        file_fetch(ask + "2", 1)
    save(tmp_path, 4, [4, 5])  # a full page is not the last one
    with pytest.raises(FileNotFoundError):
        file_fetch(ask + "6", 1)
