"""Web archives: write pages as WARC records, index them, and read selected records back.

Archives are written by Spark's text writer, one file per task, so they may lie
on any file system that Spark writes to.  Reading goes by an index of (file,
offset, length, URL, digest) per record: the wanted records are sorted by place,
neighbouring byte ranges are joined into one read, and nothing else is fetched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.staging import join_counted, stage
from civiclake.sources.tables import read_source
from civiclake.sources.workspace import new_run_folder

#: Equal payloads of at least this many bytes are stored once; later ones refer to it.
MIN_REVISIT_BYTES = 100
#: Ranges up to this far apart are fetched by one read, of at most this many bytes (one longer record is read alone).
MAX_GAP, MAX_READ = 64 << 10, 8 << 20
#: Date of all records, so that archives of equal pages are equal.
RECORD_DATE = "2024-01-01T00:00:00Z"

_END = "\r\n\r\n"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER = re.compile(rb"^([A-Za-z-]+): *(.*?)\r$", re.M)
INDEX_SCHEMA = "path string, offset long, length long, record_id string, record_type string, url string, payload_digest string, refers_to string"


def _record(key: Column, refers_to: Column) -> Column:
    """Text of one record up to the blank lines that end it; a revisit has the HTTP head alone."""
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(refers_to.isNull(), "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), key, F.lit(f">\r\nWARC-Date: {RECORD_DATE}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", " ")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.coalesce(F.concat(F.lit(f"\r\nWARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: <urn:page:"), refers_to.cast("string"), F.lit(">")), F.lit("")),
    )
    block = F.concat(F.lit(_HTTP_HEAD), F.when(refers_to.isNull(), F.col("payload")).otherwise(""))
    return F.concat(head, F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(_END), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for every row of (page_id, url, html) into uncompressed WARC files under ``path``.

    Of equal payloads of at least ``MIN_REVISIT_BYTES``, the one with the
    smallest page_id is a response record and the others are revisits of it.  A
    null html is an empty payload.  Payloads are not shuffled unless very many
    pages are revisits.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    groups = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = stage(groups.where("n > 1").select("digest", "first"), "repeated-payloads")
    marked = join_counted(rows, repeated, "digest")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    key = F.coalesce(F.col("page_id").cast("string"), F.concat(F.lit("sha256:"), "digest"))
    marked.select(_record(key, refers_to).alias("value")).write.text(path, lineSep=_END)


def _open(path: str) -> BinaryIO:
    """Open a file of any store by the path that Spark reports."""
    store, name = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return store.open_input_file(name)


def _fields(head: bytes) -> dict[str, str]:
    return {k.decode().lower(): v.decode("utf-8", "replace") for k, v in _HEADER.findall(head)}


def _list_records(path: str, size: int) -> Iterator[tuple]:
    """Walk one archive from header to header; payloads are skipped, not parsed."""
    with _open(path) as file:
        at, start, data = 0, 0, b""
        while at < size:
            end = data.find(b"\r\n\r\n", at - start) if at - start < len(data) else -1
            if end < 0:  # the header lies beyond what has been read
                grown = MAX_READ if start != at or not data else 2 * len(data)
                start, data = at, file.read_at(min(grown, size - at), at)
                if (end := data.find(b"\r\n\r\n")) < 0 and start + len(data) >= size:
                    raise ValueError(f"{path}: no record header at byte {at}")
                if end < 0:
                    continue
            fields = _fields(data[at - start : end + 2])
            length = start + end + 4 - at + int(fields["content-length"])
            yield (
                path, at, length, fields["warc-record-id"][10:-1], fields["warc-type"], fields.get("warc-target-uri"),
                fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-refers-to"][10:-1] if "warc-refers-to" in fields else None,
            )
            at += length + len(_END)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``: place, id, type, URL, payload digest and what it refers to."""
    names = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows = []
                for row in _list_records(file["path"], file["length"]):
                    rows.append(dict(zip(names, row)))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in INDEX_SCHEMA.split(", ")])
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    return files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path").mapInArrow(index, INDEX_SCHEMA)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch records sorted by (path, offset), joining neighbouring ranges into one read."""
    for batch in batches:
        rows, at = batch.to_pylist(), 0
        while at < len(rows):
            first, end = rows[at], at + 1
            reach = first["offset"] + first["length"]
            while end < len(rows) and rows[end]["path"] == first["path"] and rows[end]["offset"] <= reach + MAX_GAP and rows[end]["offset"] + rows[end]["length"] - first["offset"] <= MAX_READ:
                reach = rows[end]["offset"] + rows[end]["length"]
                end += 1
            with _open(first["path"]) as file:
                data = file.read_at(reach - first["offset"], first["offset"])
            out = []
            for row in rows[at:end]:
                record = data[row["offset"] - first["offset"] :][: row["length"]]
                payload = record.split(b"\r\n\r\n", 2)[2]
                if row["record_type"] == "response" and hashlib.sha256(payload).hexdigest() != row["payload_digest"]:
                    raise ValueError(f"{row['path']}: the payload at byte {row['offset']} does not match its digest")
                out.append(payload)
            yield pa.RecordBatch.from_arrays([*batch.slice(at, end - at).columns, pa.array(out, pa.binary())], [*batch.schema.names, "payload"])
            at = end


def read_records(selected: DataFrame) -> DataFrame:
    """The index rows in ``selected`` with their stored payload (empty for revisits), checked against its digest."""
    placed = selected.repartition("path").sortWithinPartitions("path", "offset")
    return placed.mapInArrow(_read_ranges, f"{INDEX_SCHEMA}, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, read the archives back, and report each page's record.

    Length and digest are those of the full payload, for revisits those of the
    response that they refer to.
    """
    path = f"{new_run_folder(spark, 'archives')}/warc"
    write_archives(read_source(spark, data_dir, "pages"), path)
    records = read_records(index_archives(spark, path))
    found = stage(records.select("record_id", "record_type", "payload_digest", "refers_to", "url", F.octet_length("payload").cast("long").alias("stored_bytes")), "archive-records")
    originals = found.where("refers_to is not null").select("refers_to").distinct().join(
        found.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to")).agg(F.max("stored_bytes").alias("full_bytes")), "refers_to"
    )
    whole = join_counted(found, stage(originals, "archive-originals"), "refers_to")
    return whole.select(
        F.expr("try_cast(record_id AS bigint)").alias("page_id"), F.coalesce("full_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url",
    )
