"""Archives: exact round trip, index and selected reads."""

import hashlib

import pytest

from civiclake.llm import warc
from civiclake.llm.warc import archived_pages, index_archives, read_records, write_archives
from civiclake.sources.tables import read_source
from civiclake.sources.workspace import new_run_folder

#: Made up for the test.
PAGES = [
    (1, "http://a.example/x", "<p>short</p>"), (2, "http://a.example/y", "<p>short</p>"), (3, None, None), (4, "http://b.example/\r\nX: y", ""),
    (7, "http://b.example/long", "head\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "é日\n" * 60), (5, "http://c.example/", "é" * 50), (6, "http://c.example/2", "é" * 50), (9, "http://c.example/3", "é" * 49),
    (8, "http://d.example/huge", "0123456789" * 30_000),
]
SCHEMA = "page_id long, url string, html string"


def test_round_trip_and_selected_reads(spark, monkeypatch):
    monkeypatch.setattr(warc, "MAX_READ", 4_000)
    path = f"{new_run_folder(spark, 'test-archives')}/warc"
    write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), path)
    index = index_archives(spark, path)
    records = {int(r["record_id"]): r for r in read_records(index).collect()}
    assert records.keys() == {p[0] for p in PAGES}
    for page, url, html in PAGES:
        row = records[page]
        assert row["payload_digest"] == hashlib.sha256((html or "").encode()).hexdigest()
        assert row["url"] == (url.replace("\r\n", "  ") if url else None)
        if page == 6:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("revisit", "5", b"")
        else:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, (html or "").encode())
    some = read_records(index.where("url LIKE 'http://b%'")).collect()
    assert {int(r["record_id"]) for r in some} == {4, 7}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sample_pages(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    payloads = [(r["page_id"], (r["html"] or "").encode()) for r in read_source(spark, data_dir, "pages").collect()]
    first: dict[bytes, int] = {}
    for page, data in sorted(payloads):
        first.setdefault(data, page)
    expected = set()
    for page, data in payloads:
        again = len(data) >= 100 and first[data] != page
        expected.add((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[data] if again else None))
    found = archived_pages(spark, data_dir).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(found) == len(payloads)
    assert set(map(tuple, found)) == expected


def test_empty_table(spark):
    path = f"{new_run_folder(spark, 'test-archives')}/warc"
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert index_archives(spark, path).collect() == []
