"""DuckDB SQL that states the result of queries over the raw tables, for tests.

Each statement reads the raw tables as views named after them and lives next
to the code of the query it describes.
"""

from civiclake.operators.audit import BATCH_RUN_SUMMARY_SQL, LANDING_INVENTORY_SQL, RECONCILE_BATCH_MANIFEST_SQL
from civiclake.sources.api import API_PAGE_AUDIT_SQL
from civiclake.sources.cursor import CURRENT_CURSOR_SQL, CURSOR_AUDIT_SQL

QUERIES: dict[str, str] = {
    "batch_run_summary": BATCH_RUN_SUMMARY_SQL,
    "reconcile_batch_manifest": RECONCILE_BATCH_MANIFEST_SQL,
    "current_cursor": CURRENT_CURSOR_SQL,
    "cursor_audit": CURSOR_AUDIT_SQL,
    "api_page_audit": API_PAGE_AUDIT_SQL,
    "landing_inventory": LANDING_INVENTORY_SQL,
}
