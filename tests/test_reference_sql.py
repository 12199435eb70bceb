"""The ingest audits against DuckDB SQL that states the same results."""

import datetime as dt
import os

import duckdb
import pytest

from civiclake.plans import queries
from civiclake.plans.reference_sql import QUERIES
from tables import SCHEMAS

FUNCTIONS = {
    "batch_run_summary": queries.batch_run_summary,
    "reconcile_batch_manifest": queries.reconcile_batch_manifest,
    "current_cursor": queries.current_cursor,
    "cursor_audit": queries.cursor_audit,
    "api_page_audit": queries.api_page_audit,
    "landing_inventory": queries.landing_inventory,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = sorted((tuple(_norm(v) for v in r) for r in FUNCTIONS[name](spark, data_dir).collect()), key=repr)
    want = sorted(_duckdb_rows(data_dir, QUERIES[name]), key=repr)
    assert got == want
