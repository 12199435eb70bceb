"""Build small raw-table folders for tests, in the raw tables' own schemas.

Every record, page, batch and cursor row built with these helpers is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc

SCHEMAS = {
    "request_records": pa.schema(
        [("file_path", pa.string()), ("line_number", pa.int32()), ("landed_at", pa.timestamp("us", tz="UTC")), ("record", pa.string())]
    ),
    "api_pages": pa.schema(
        [
            ("run_id", pa.string()), ("page_number", pa.int32()), ("page_offset", pa.int64()), ("page_limit", pa.int32()),
            ("request_url", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()), ("body", pa.string()),
        ]
    ),
    "ingest_batches": pa.schema(
        [
            ("batch_id", pa.string()), ("source_system", pa.string()), ("run_date", pa.date32()),
            ("window_start", pa.timestamp("us", tz="UTC")), ("window_end", pa.timestamp("us", tz="UTC")),
            ("started_at", pa.timestamp("us", tz="UTC")), ("finished_at", pa.timestamp("us", tz="UTC")),
            ("status", pa.string()), ("rows_reported", pa.int64()), ("file_path", pa.string()),
        ]
    ),
    "cursor_log": pa.schema([("column_name", pa.string()), ("value", pa.string()), ("updated_at", pa.string())]),
    "field_specs": pa.schema(
        [("field_name", pa.string()), ("allowed_types", pa.list_(pa.string())), ("required", pa.bool_()), ("silver_column", pa.string())]
    ),
}

LANDED = "raw/service_requests/ingest_date=2024-01-02/batch_b1.json"


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def record(**fields) -> str:
    """A source record as JSON text; keyword None means JSON null."""
    return json.dumps(fields)


def write_tables(folder: str, **tables: list[dict]) -> str:
    """Write each named raw table (missing ones empty) as ``<folder>/<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def landed(*records: str, path: str = LANDED, landed_at: dt.datetime | None = None) -> list[dict]:
    at = landed_at or ts(2024, 1, 2, 6)
    return [{"file_path": path, "line_number": i + 1, "landed_at": at, "record": r} for i, r in enumerate(records)]


def page(run: str, offset: int, limit: int, body, fetched: dt.datetime, status: int = 200) -> dict:
    text = body if isinstance(body, str) else json.dumps(body)
    return {
        "run_id": run, "page_number": offset // limit, "page_offset": offset, "page_limit": limit,
        "request_url": f"https://records.example.invalid/api?offset={offset}", "fetched_at": fetched,
        "http_status": status, "body": text,
    }
