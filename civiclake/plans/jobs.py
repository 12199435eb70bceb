"""Jobs that write: ingests, deduplication, landing, backfill, restart and the full refresh.

Each job writes into a lakehouse root (by default a fresh folder under the
session's checkpoint root) and returns what it wrote, read back from storage.
Raw bronze is append-only; every other table is rebuilt from it.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake import schemas
from civiclake.functions.jsontext import KIND_OBJECT, split_json_array
from civiclake.operators import bronze as B
from civiclake.operators import quality as Q
from civiclake.operators import silver as S
from civiclake.plans.lakehouse import Lakehouse, use_utc
from civiclake.settings import DEFAULT_CLOCK, LANDING_PREFIX, RunClock, utc
from civiclake.sources import api as API
from civiclake.sources import cursor as CUR
from civiclake.sources.layers import CURSOR_TABLE, LayerStore
from civiclake.sources.paged_api import read_paged_api
from civiclake.sources.tables import read_source
from civiclake.sources.workspace import checkpoint_root, new_run_folder

LOG = logging.getLogger("civiclake.jobs")

RAW = "bronze.service_requests_raw"
DEDUP = "bronze.service_requests_dedup"
SILVER = "silver.service_requests_clean"

#: The daily landed run used as the reproducible example.
DAILY_RUN_INGEST_TS = utc(2024, 5, 16, 6, 15)
DAILY_WINDOW = (utc(2024, 5, 15), utc(2024, 5, 16))
#: The backfill window used as the reproducible example.
REPLAY_WINDOW = (utc(2024, 3, 1), utc(2024, 4, 1))


def _store(spark: SparkSession, label: str) -> LayerStore:
    return LayerStore(spark, new_run_folder(spark, label))


def seed_cursor_state(store: LayerStore, cursor_log: DataFrame) -> None:
    """Make an existing cursor history the state table (the state a job starts from)."""
    store.overwrite(schemas.conform(cursor_log, schemas.CURSOR_STATE), CURSOR_TABLE)


# -- ingest ------------------------------------------------------------------------------


def append_landed(store: LayerStore, lines: DataFrame, ingest_ts: _dt.datetime) -> int:
    """Append landed lines to raw bronze with one ingest time; write nothing for zero lines."""
    if lines.isEmpty():
        return 0
    return store.append(B.bronze_columns(B.ingest_landed_records(lines, ingest_ts)), RAW)


def ingest_api(store: LayerStore, api_pages: DataFrame, ingest_ts: _dt.datetime) -> dict:
    """API-mode ingest: read the stored cursor, append kept records, then advance the cursor.

    Runs whose walked pages are not all JSON arrays contribute nothing and are
    reported.  The cursor row is appended only after the bronze append
    succeeded, and never moves back.
    """
    current = CUR.read_cursor_value(store.read(CURSOR_TABLE)) if store.exists(CURSOR_TABLE) else None
    # One walk per job: bounded by the page cap, stored once, read by the report and the ingest.
    checkpoint_root(store.spark)
    walked = API.walk_pages(api_pages).checkpoint(eager=True)
    failed = [r["run_id"] for r in walked.filter(F.col("run_rejected")).select("run_id").distinct().collect()]
    if failed:
        LOG.warning("API runs rejected (a walked page is not a JSON array): %s", ", ".join(sorted(failed)))
    fp = B.fingerprint(API.records_of_walk(walked), "record").withColumn(
        "created_text", B.trim_unicode(B.payload_field("created_date"))
    )
    if current is not None:
        fp = fp.filter(F.col("created_text") >= F.lit(current))
    rows = B.ingest_api_records_from(fp, ingest_ts)
    written = store.append(B.bronze_columns(rows), RAW)
    advanced = None
    if written:
        state = CUR.next_cursor(fp.select(F.col("created_text").alias("value")), current, ingest_ts).collect()
        if state:
            store.append(store.spark.createDataFrame(state, schemas.CURSOR_STATE), CURSOR_TABLE)
            advanced = state[0]["value"]
    return {"rows": written, "failed_runs": failed, "cursor_before": current, "cursor_after": advanced or current}


def ingest_incremental(
    store: LayerStore,
    mode: str,
    source: DataFrame,
    ingest_ts: _dt.datetime,
) -> dict:
    """One incremental load into raw bronze.

    ``mode='landed'``: ``source`` holds landed lines (file_path, record); they
    are appended and the cursor is left alone.  ``mode='api'``: ``source``
    holds fetched pages in the stored-page shape; the cursor is read first and
    advanced only after the append.  Empty input changes nothing; any other
    mode is an error.
    """
    if mode == "landed":
        return {"rows": append_landed(store, source, ingest_ts)}
    if mode == "api":
        return ingest_api(store, source, ingest_ts)
    raise ValueError(f"unknown ingest mode {mode!r}; use 'landed' or 'api'")


def ingest_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed-mode ingest into a fresh raw bronze table; returns the appended rows."""
    use_utc(spark)
    store = _store(spark, "ingest-landed")
    written = append_landed(store, read_source(spark, data_dir, "request_records"), DEFAULT_CLOCK.ingest_ts)
    return store.read(RAW) if written else spark.createDataFrame([], schemas.BRONZE)


def ingest_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """API-mode ingest from the stored pages and cursor; returns the appended rows."""
    use_utc(spark)
    store = _store(spark, "ingest-api")
    seed_cursor_state(store, read_source(spark, data_dir, "cursor_log"))
    result = ingest_api(store, read_source(spark, data_dir, "api_pages"), DEFAULT_CLOCK.ingest_ts)
    return store.read(RAW) if result["rows"] else spark.createDataFrame([], schemas.BRONZE)


def extract_daily_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily landed run: lines created in the previous UTC day, appended with the run's ingest time."""
    use_utc(spark)
    from civiclake.functions.jsontext import json_kind
    from civiclake.functions.times import parse_utc_time

    start, end = DAILY_WINDOW
    lines = read_source(spark, data_dir, "request_records")
    created = parse_utc_time(
        F.when(json_kind(F.col("record")) == F.lit(KIND_OBJECT), F.get_json_object("record", "$.created_date"))
    )
    in_window = lines.filter((created >= F.lit(start)) & (created < F.lit(end)))
    store = _store(spark, "daily-window")
    written = append_landed(store, in_window, DAILY_RUN_INGEST_TS)
    cols = [f.name for f in schemas.BRONZE.fields if f.name != "ingest_id"]
    return (store.read(RAW) if written else spark.createDataFrame([], schemas.BRONZE)).select(*cols)


# -- deduplication and silver --------------------------------------------------------------


def rebuild_dedup(store: LayerStore) -> dict:
    """Deduplicate the stored raw bronze into the separate deduplicated table."""
    raw = store.read(RAW)
    out = store.overwrite(B.bronze_columns(B.dedup_bronze(raw)), DEDUP)
    rows_in = raw.count()
    summary = {"rows_in": rows_in, "rows_out": out, "rows_removed": rows_in - out}
    LOG.info("bronze deduplication: %(rows_in)d rows in, %(rows_out)d out, %(rows_removed)d removed", summary)
    return summary


def dedup_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ingests appended to raw bronze, then deduplicated into its own table."""
    use_utc(spark)
    store = _store(spark, "dedup")
    seed_cursor_state(store, read_source(spark, data_dir, "cursor_log"))
    append_landed(store, read_source(spark, data_dir, "request_records"), DEFAULT_CLOCK.ingest_ts)
    ingest_api(store, read_source(spark, data_dir, "api_pages"), DEFAULT_CLOCK.ingest_ts)
    rebuild_dedup(store)
    return store.read(DEDUP)


def resume_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """An API ingest that stopped after its bronze append and before saving the cursor, run again.

    The restart reads the unchanged cursor, appends the same records a second
    time (at-least-once delivery), saves the cursor once, and deduplication
    removes the repeats.
    """
    use_utc(spark)
    store = _store(spark, "resume")
    seed_cursor_state(store, read_source(spark, data_dir, "cursor_log"))
    pages = read_source(spark, data_dir, "api_pages")
    append_landed(store, read_source(spark, data_dir, "request_records"), DEFAULT_CLOCK.ingest_ts)
    # First attempt: the append lands, then the job stops before the cursor is stored.
    current = CUR.read_cursor_value(store.read(CURSOR_TABLE))
    fp = B.fingerprint(API.api_records(pages), "record").withColumn(
        "created_text", B.trim_unicode(B.payload_field("created_date"))
    )
    if current is not None:
        fp = fp.filter(F.col("created_text") >= F.lit(current))
    store.append(B.bronze_columns(B.ingest_api_records_from(fp, DEFAULT_CLOCK.ingest_ts)), RAW)
    # Restart from the unchanged cursor.
    result = ingest_api(store, pages, DEFAULT_CLOCK.ingest_ts)
    if result["cursor_before"] != current:
        raise RuntimeError("the restarted ingest did not read the unchanged cursor")
    rebuild_dedup(store)
    return store.read(DEDUP).select("record_hash", "raw_payload", "source_record_id")


def rebuild_silver(store: LayerStore, load_ts: _dt.datetime) -> int:
    """Rebuild silver from the deduplicated table: checked schema, overwrite, partitioned by month."""
    silver = S.clean_requests(store.read(DEDUP), load_ts)
    return store.overwrite(silver, SILVER)


def replay_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one creation window from the landed extracts, leaving the cursor untouched."""
    use_utc(spark)
    from civiclake.functions.jsontext import json_kind
    from civiclake.functions.times import parse_utc_time

    store = _store(spark, "replay")
    seed_cursor_state(store, read_source(spark, data_dir, "cursor_log"))
    lines = read_source(spark, data_dir, "request_records")
    append_landed(store, lines, DEFAULT_CLOCK.ingest_ts)
    ingest_api(store, read_source(spark, data_dir, "api_pages"), DEFAULT_CLOCK.ingest_ts)
    cursor_before = CUR.read_cursor_value(store.read(CURSOR_TABLE))
    start, end = REPLAY_WINDOW
    created = parse_utc_time(
        F.when(json_kind(F.col("record")) == F.lit(KIND_OBJECT), F.get_json_object("record", "$.created_date"))
    )
    append_landed(store, lines.filter((created >= F.lit(start)) & (created < F.lit(end))), DEFAULT_CLOCK.ingest_ts)
    rebuild_dedup(store)
    rebuild_silver(store, DEFAULT_CLOCK.load_ts)
    store_gate = Q.validate_silver(store.read(SILVER))
    store_gate.collect()
    if CUR.read_cursor_value(store.read(CURSOR_TABLE)) != cursor_before:
        raise RuntimeError("a replay must not move the cursor")
    return store.read(SILVER).select("request_id", "record_hash", "status_name", "closed_at")


# -- landing -------------------------------------------------------------------------------


def land_api_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each accepted API run's records unchanged as one JSON-lines file, and read them back."""
    use_utc(spark)
    from civiclake.sources.landing import land_api_runs, read_landed_files

    root = new_run_folder(spark, "landing")
    land_api_runs(read_source(spark, data_dir, "api_pages"), root)
    return read_landed_files(spark, root, LANDING_PREFIX)


# -- the full refresh -------------------------------------------------------------------------


def refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    enforce_gates: bool = True,
    register: bool = False,
    file_format: str = "parquet",
) -> tuple[DataFrame, dict]:
    """Ingest both sources, rebuild every layer from bronze, gate silver before gold, validate last.

    Returns (row counts per written table, gate reports as collected rows).
    With ``enforce_gates`` a failing silver gate stops before gold and a
    failing final gate raises, both after their report is kept.  ``register``
    makes every written table known to the session catalog under its name.
    """
    use_utc(spark)
    store = LayerStore(spark, root or new_run_folder(spark, "refresh"), file_format, register)
    seed_cursor_state(store, read_source(spark, data_dir, "cursor_log"))
    counts: dict[str, int] = {}
    if store.exists(RAW):  # a repeated refresh of one root starts from empty bronze
        store.overwrite(spark.createDataFrame([], schemas.BRONZE), RAW)
    counts[RAW] = append_landed(store, read_source(spark, data_dir, "request_records"), clock.ingest_ts)
    counts[RAW] += ingest_api(store, read_source(spark, data_dir, "api_pages"), clock.ingest_ts)["rows"]
    counts[DEDUP] = rebuild_dedup(store)["rows_out"]
    counts[SILVER] = rebuild_silver(store, clock.load_ts)
    reports = {}
    silver_report = Q.validate_silver(store.read(SILVER))
    reports["silver"] = silver_report.collect()
    LOG.info("silver gate: %s", [(r["check"], r["observed"], r["passed"]) for r in reports["silver"]])
    if enforce_gates:
        Q.raise_on_failure(reports["silver"], "silver gate")

    lh = Lakehouse(spark, data_dir, clock, stage=False)
    lh.silver = store.read(SILVER)
    for table, df in (
        ("silver.agency_reference", lh.agency_reference),
        ("silver.complaint_type_reference", lh.complaint_type_reference),
        ("silver.location_reference", lh.location_reference),
        ("silver.status_reference", lh.status_reference),
    ):
        counts[table] = store.overwrite(df, table)
    lh.agency_reference = store.read("silver.agency_reference")
    lh.complaint_type_reference = store.read("silver.complaint_type_reference")
    lh.location_reference = store.read("silver.location_reference")
    lh.status_reference = store.read("silver.status_reference")
    for table, attr in (
        ("gold.dim_date", "dim_date"),
        ("gold.dim_agency", "dim_agency"),
        ("gold.dim_complaint_type", "dim_complaint_type"),
        ("gold.dim_location", "dim_location"),
        ("gold.dim_status", "dim_status"),
    ):
        counts[table] = store.overwrite(getattr(lh, attr), table)
        setattr(lh, attr, store.read(table))
    counts["gold.fact_service_requests"] = store.overwrite(lh.fact, "gold.fact_service_requests")
    lh.fact = store.read("gold.fact_service_requests")
    counts["gold.mart_request_volume_daily"] = store.overwrite(lh.volume_daily, "gold.mart_request_volume_daily")
    counts["gold.mart_service_performance"] = store.overwrite(lh.service_performance, "gold.mart_service_performance")
    counts["gold.mart_backlog_snapshot"] = store.overwrite(lh.backlog, "gold.mart_backlog_snapshot")

    from civiclake.plans.queries import gold_dimensions

    bronze_report = Q.validate_bronze(store.read(DEDUP))
    gold_report = Q.validate_gold(
        lh.silver,
        lh.fact,
        gold_dimensions(lh),
        store.read("gold.mart_request_volume_daily"),
        store.read("gold.mart_service_performance"),
        store.read("gold.mart_backlog_snapshot"),
        clock.snapshot_day,
    )
    reports["bronze"] = bronze_report.collect()
    reports["gold"] = gold_report.collect()
    if enforce_gates:
        Q.raise_on_failure(reports["bronze"], "bronze gate")
        Q.raise_on_failure(reports["gold"], "gold gate")
    ordered = [t for t in schemas.LAYER_TABLES if t in counts]
    table = spark.createDataFrame([(t, int(counts[t])) for t in ordered], "table_name string, row_count bigint")
    return table, reports


def refresh_lakehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end refresh in report mode: gates are computed and kept, and do not stop the run."""
    table, _ = refresh(spark, data_dir, enforce_gates=False)
    return table


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh into registered tables and describe each one, read back by its name.

    The tables lie in the folder ``civiclake`` of the session's warehouse.
    """
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/civiclake"
    counts, _ = refresh(spark, data_dir, root, enforce_gates=False, register=True)
    found = None
    for row in counts.collect():
        table = spark.table(row["table_name"])
        names = F.array(*[F.lit(c) for c in sorted(table.columns)])
        one = table.agg(F.count("*").alias("row_count")).select(F.lit(row["table_name"]).alias("table_name"), "row_count", names.alias("column_names"))
        found = one if found is None else found.unionByName(one)
    return found


# -- the live endpoint ------------------------------------------------------------------------


def fetch_endpoint(spark: SparkSession, url: str, since: str | None = None, page_size: int = 1000, pages_at_once: int = 32, fetcher: str = "http") -> DataFrame:
    """Every record that the endpoint serves from ``since`` on: page_offset, record, pulled_at.

    Pages are fetched in waves of parallel tasks and stored once; the last wave
    is the one with a short or empty page.  An answer that is not a list raises.
    """
    folder, first = new_run_folder(spark, "endpoint-pages"), 0
    while True:
        wave = f"{folder}/wave={first:09d}"
        fetched = read_paged_api(spark, url, page_size, pages_at_once, since=since, fetcher=fetcher, first_page=first)
        fetched.withColumn("records", split_json_array("body")).write.parquet(wave)
        last_try = Window.partitionBy("page_offset").orderBy(F.desc("fetched_at"))
        pages = spark.read.parquet(wave).withColumn("_try", F.row_number().over(last_try)).where("_try = 1")
        sizes = {r["page_offset"]: r["n"] for r in pages.select("page_offset", F.size("records").alias("n")).collect()}
        for offset in sorted(sizes):
            if sizes[offset] is None or sizes[offset] < 0:
                raise ValueError(f"the answer at offset {offset} is not a list")
            if sizes[offset] < page_size:
                stored = spark.read.parquet(f"{folder}/wave=*").withColumn("_try", F.row_number().over(last_try)).where(f"_try = 1 AND page_offset <= {offset}")
                return stored.select("page_offset", F.explode("records").alias("record"), F.col("fetched_at").alias("pulled_at"))
        first += pages_at_once


def ingest_endpoint(store: LayerStore, url: str, ingest_ts: _dt.datetime, since: str | None = None, page_size: int = 1000, fetcher: str = "http") -> dict:
    """Ingest from a live endpoint: from the stored cursor, or from ``since`` if it is given.

    The cursor is advanced only after the records are in bronze, and never
    moves back.  Without records, nothing is written.
    """
    current = CUR.read_cursor_value(store.read(CURSOR_TABLE)) if store.exists(CURSOR_TABLE) else None
    fetched = fetch_endpoint(store.spark, url, since or current, page_size, fetcher=fetcher)
    rows = B.fingerprint(fetched.select("record", F.lit("live").alias("run_id"), F.lit(ingest_ts).cast("timestamp").alias("pulled_at")), "record")
    if fetched.isEmpty():
        return {"rows": 0, "cursor_before": current, "cursor_after": current}
    written = store.append(B.bronze_columns(B.ingest_api_records_from(rows, ingest_ts)), RAW)
    state = CUR.next_cursor(rows.select(B.payload_field("created_date").alias("value")), current, ingest_ts).collect()
    if state:
        store.append(store.spark.createDataFrame(state, schemas.CURSOR_STATE), CURSOR_TABLE)
    return {"rows": written, "cursor_before": current, "cursor_after": state[0]["value"] if state else current}
