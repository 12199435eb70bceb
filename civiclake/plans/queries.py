"""Named read queries over the raw source tables in a data folder.

Each function takes ``(spark, data_dir)``, builds the lakehouse layers it
needs from the raw tables in ``data_dir`` with the reproducible run clock
(load and ingest time 2024-07-20T00:00:00Z, snapshot day 2024-05-15), and
returns a DataFrame.  Jobs that write tables live in :mod:`civiclake.plans.jobs`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import schemas
from civiclake.operators import audit as A
from civiclake.operators import bronze as B
from civiclake.operators import history as H
from civiclake.operators import marts as M
from civiclake.operators import measures as K
from civiclake.operators import quality as Q
from civiclake.operators import silver as S
from civiclake.plans.lakehouse import Lakehouse
from civiclake.sources import api as API
from civiclake.sources import cursor as CUR
from civiclake.sources.landing import records_of_files
from civiclake.sources.layers import CURSOR_TABLE
from civiclake.sources.tables import read_source
from civiclake.sources.workspace import new_run_folder

#: Report period of the weekly volume query.
PERIOD_START = _dt.date(2024, 2, 1)
PERIOD_END = _dt.date(2024, 4, 30)
#: Days covered by the retained backlog history.
HISTORY_START = _dt.date(2024, 1, 1)
HISTORY_END = _dt.date(2024, 6, 30)


def _lh(spark: SparkSession, data_dir: str) -> Lakehouse:
    return Lakehouse(spark, data_dir)


# -- silver and its parts -------------------------------------------------------


def dedup_latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per request id among deduplicated bronze; keyless records all kept."""
    return _lh(spark, data_dir).latest.select("request_id", "record_hash", "created_at", "updated_at", "closed_at")


def request_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure, overdue and resolution-time fields per latest request version."""
    return _lh(spark, data_dir).flagged.select(
        "record_hash", "request_id", "is_closed", "resolution_time_hours", "is_overdue"
    )


def borough_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw borough spelling among deduplicated payload objects and its normalized form."""
    from civiclake.functions.text import normalize_borough

    parsed = _lh(spark, data_dir).dedup_bronze
    objects = parsed.filter(F.col("record_kind") == F.lit("object")).select(
        F.get_json_object("raw_payload", "$.borough").alias("raw_borough")
    )
    return objects.groupBy("raw_borough").agg(F.count(F.lit(1)).alias("records")).select(
        "raw_borough", normalize_borough("raw_borough").alias("borough"), "records"
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated bronze rows whose payload is not a JSON object, stored in a side table."""
    return store_quarantine(_lh(spark, data_dir).dedup_bronze)


def store_quarantine(dedup_bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Write the rows that silver cannot parse to a table of their own and read it back.

    They stay in silver with null fields.  ``strict`` raises instead if there are any.
    """
    if strict:
        S.require_objects(dedup_bronze)
    spark, path = dedup_bronze.sparkSession, f"{new_run_folder(dedup_bronze.sparkSession, 'quarantine')}/records"
    S.quarantine_bad_records(dedup_bronze).write.parquet(path)
    return spark.read.parquet(path)


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed silver table."""
    return _lh(spark, data_dir).silver


def agency_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (agency code, name) pair seen in silver with its earliest creation date."""
    return _lh(spark, data_dir).agency_reference


def complaint_type_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (complaint type, descriptor) pair seen in silver with its earliest creation date."""
    return _lh(spark, data_dir).complaint_type_reference


def location_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative point per (ZIP, borough, city, location type) seen in silver."""
    return _lh(spark, data_dir).location_reference


def status_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct statuses (case-sensitive) with their closed flag and Closed/Open group."""
    return _lh(spark, data_dir).status_reference


# -- gold ----------------------------------------------------------------------------


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every observed creation or closure date."""
    return _lh(spark, data_dir).dim_date


def dim_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per agency code with a surrogate key in code order and its first-seen name."""
    return _lh(spark, data_dir).dim_agency


def dim_complaint_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (complaint type, descriptor) with a surrogate key in key order, nulls last."""
    return _lh(spark, data_dir).dim_complaint_type


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per location key with its representative point and a surrogate key in key order."""
    return _lh(spark, data_dir).dim_location


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per status with its closed flag, group and a surrogate key in status order."""
    return _lh(spark, data_dir).dim_status


def fact_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request-grain fact: silver rows with date keys and dimension surrogate keys (0 when unmatched)."""
    return _lh(spark, data_dir).fact


def request_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests created per day (rows without a creation date left out)."""
    return _lh(spark, data_dir).volume_daily


def service_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed requests and half-up mean resolution hours per agency and complaint type."""
    return _lh(spark, data_dir).service_performance


def backlog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests open at the end of the snapshot day per current status and agency."""
    return _lh(spark, data_dir).backlog


def star_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume through the date dimension, falling back to the fact's date, oldest first."""
    lh = _lh(spark, data_dir)
    return M.star_request_volume(lh.fact, lh.dim_date)


def star_service_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed requests and unrounded mean hours per agency and complaint type, labelled from the dimensions."""
    lh = _lh(spark, data_dir)
    return M.star_service_performance(lh.fact, lh.dim_agency, lh.dim_complaint_type)


def star_backlog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog on the snapshot day per status and agency, labelled from the dimensions."""
    lh = _lh(spark, data_dir)
    return M.star_backlog_snapshot(lh.fact, lh.dim_status, lh.dim_agency, lh.clock.snapshot_day)


def volume_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily request counts newest first, with requests without a creation date as the last group."""
    return M.volume_newest_first(_lh(spark, data_dir).measured)


def agency_resolution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agencies by unrounded mean resolution hours of closed requests, fastest first."""
    return M.agency_resolution_ranking(_lh(spark, data_dir).measured)


# -- report measures --------------------------------------------------------------


def period_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly request volume (weeks start Monday) over the report period, from the daily mart."""
    return K.period_request_volume(_lh(spark, data_dir).volume_daily, PERIOD_START, PERIOD_END, "week")


def volume_period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's volume against the immediately preceding month's."""
    return K.volume_period_over_period(_lh(spark, data_dir).volume_daily)


def top_closed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five agencies with the most closed requests in the performance mart."""
    return K.top_closed_requests(_lh(spark, data_dir).service_performance, 5)


def slowest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten mart groups with the highest mean resolution hours."""
    return K.slowest_groups(_lh(spark, data_dir).service_performance, 10)


def open_backlog_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot backlog as a total, per status and per agency."""
    lh = _lh(spark, data_dir)
    return K.open_backlog_breakdown(lh.backlog, lh.clock.snapshot_day)


def borough_volume_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests created and closed per day and normalized borough."""
    return K.borough_volume_mart(_lh(spark, data_dir).measured)


def overdue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue open requests per agency with the oldest missed due date."""
    return K.overdue_backlog(_lh(spark, data_dir).measured)


def sla_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of closed requests with a due date that closed by it, per agency and creation month."""
    return K.sla_attainment(_lh(spark, data_dir).measured)


def resolution_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of resolution hours per agency."""
    return K.resolution_time_percentiles(_lh(spark, data_dir).measured)


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile per agency and complaint type, within 1% rank error."""
    return K.approx_resolution_percentiles(_lh(spark, data_dir).measured)


def weighted_performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency-level resolution hours from numerator and denominator."""
    return K.weighted_performance_rollup(_lh(spark, data_dir).measured)


def backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open requests per agency for every day of the first half of 2024."""
    return K.backlog_history(_lh(spark, data_dir).measured, HISTORY_START, HISTORY_END)


def agency_complaint_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts per agency and complaint type with the previous week's count."""
    return K.agency_complaint_trends(_lh(spark, data_dir).measured)


def top_complaints_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent complaint types in each borough."""
    return K.top_complaints_per_borough(_lh(spark, data_dir).measured, 3)


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per intake channel and creation month with the channel's share of the month."""
    return K.channel_mix(_lh(spark, data_dir).measured)


def weekday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average requests per observed day for each ISO weekday."""
    lh = _lh(spark, data_dir)
    return K.weekday_volume_profile(lh.volume_daily, lh.dim_date)


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age buckets of the snapshot backlog per agency."""
    lh = _lh(spark, data_dir)
    return K.backlog_aging(lh.measured, lh.clock.snapshot_day)


# -- history -------------------------------------------------------------------------


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated version of each request, numbered in time order, with its status."""
    return H.status_history(_lh(spark, data_dir).parsed).drop("created_at")


def backlog_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open requests per agency for every day of the first half of 2024, by the status that they had on that day."""
    lh = _lh(spark, data_dir)
    return H.backlog_status_history(H.status_history(lh.parsed), lh.silver, HISTORY_START, HISTORY_END)


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between consecutive versions, per (from, to) pair."""
    return H.status_transition_counts(H.status_history(_lh(spark, data_dir).parsed))


def reopened_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with a closed version followed later by an open one."""
    return H.reopened_requests(H.status_history(_lh(spark, data_dir).parsed))


def dim_agency_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity periods of each agency name from when it was first seen."""
    return H.dim_agency_history(_lh(spark, data_dir).agency_reference)


def agency_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency codes seen with two or more names, with the name the dimension chose."""
    lh = _lh(spark, data_dir)
    names = (
        lh.agency_reference.filter(F.col("agency_name").isNotNull())
        .groupBy("agency_code")
        .agg(F.array_sort(F.collect_set("agency_name")).alias("names"))
        .withColumn("name_count", F.size("names").cast("int"))
        .filter(F.col("name_count") >= 2)
    )
    chosen = lh.dim_agency.select("agency_code", F.col("agency_name").alias("chosen_name"))
    return names.join(chosen, "agency_code", "left")


# -- ingest side ---------------------------------------------------------------------


def current_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored extraction cursor for created_date, ignoring unusable values."""
    return CUR.current_cursor(read_source(spark, data_dir, "cursor_log"))


def next_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cursor value that an API ingest stores next, appended to the cursor state and read back."""
    lh = _lh(spark, data_dir)
    kept = lh.api_kept.select(F.col("created_text").alias("value"))
    state = CUR.next_cursor(kept, lh.cursor_value, lh.clock.ingest_ts)
    lh.store.append(schemas.conform(state, schemas.CURSOR_STATE), CURSOR_TABLE)
    return lh.store.read(CURSOR_TABLE)


def cursor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored cursor row: usable or not, and whether it moved the cursor back."""
    return CUR.cursor_audit(read_source(spark, data_dir, "cursor_log"))


def api_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per API run: fetches, failures, pages walked, records returned and why paging stopped."""
    return API.run_outcomes(read_source(spark, data_dir, "api_pages")).drop("first_fetched_at")


def batch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest attempts per run date and source: outcomes, batches, reported rows, retries."""
    return A.batch_run_summary(read_source(spark, data_dir, "ingest_batches"))


def reconcile_batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's logged row count against the lines that landed."""
    return A.reconcile_batch_manifest(
        read_source(spark, data_dir, "request_records"), read_source(spark, data_dir, "ingest_batches")
    )


def _landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from civiclake.functions.jsontext import json_kind

    records = read_source(spark, data_dir, "request_records")
    return records.withColumn("record_kind", json_kind(F.col("record")))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing date: files, lines, repeated registrations, distinct texts and non-object lines."""
    return A.landing_inventory(_landed_lines(spark, data_dir))


def _arrival_ids(records: DataFrame) -> DataFrame:
    fp = B.fingerprint(records, "record")
    parsed = fp.withColumn(
        "_src", F.when(F.col("record_kind") == F.lit("object"), F.from_json("raw_payload", "unique_key string, created_date string"))
    )
    from civiclake.functions.text import clean_text
    from civiclake.functions.times import parse_utc_time

    return parsed.select(
        "*",
        clean_text(F.col("_src.unique_key")).alias("request_id"),
        parse_utc_time(F.col("_src.created_date")).alias("created_at"),
    ).drop("_src")


def approx_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct request ids landed per UTC day (HyperLogLog++, 1% deviation)."""
    landed = _arrival_ids(read_source(spark, data_dir, "request_records").select("record", "landed_at"))
    return A.approx_distinct_requests(landed)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per number of days between creation and first arrival through any source."""
    landed = read_source(spark, data_dir, "request_records").select("record", F.col("landed_at").alias("arrived_at"))
    pulled = API.api_records(read_source(spark, data_dir, "api_pages")).select(
        "record", F.col("pulled_at").alias("arrived_at")
    )
    return A.arrival_delay_profile(_arrival_ids(landed.unionByName(pulled)))


def stale_api_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency: API-first requests, how many a later route superseded, and how many closed since."""
    lh = _lh(spark, data_dir)
    api_versions = S.parse_payload(lh.api_bronze)
    return A.stale_api_versions(api_versions, lh.silver)


# -- quality and reconciliation ---------------------------------------------------------


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-or-blank counts of raw bronze payload and hash and of silver id, creation time and date, and hash."""
    lh = _lh(spark, data_dir)
    return Q.null_report(lh.raw_bronze, lh.silver)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload hashes seen more than once in raw bronze, with their counts."""
    return Q.duplicate_keys(_lh(spark, data_dir).raw_bronze, "record_hash")


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated source record ids in raw bronze: keys, extra rows and their share of all rows."""
    return Q.duplicate_summary(_lh(spark, data_dir).raw_bronze, "source_record_id").drop("_dup", "_rows")


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver key profile: rows, exact distinct ids and null ids."""
    return Q.key_profile(_lh(spark, data_dir).silver)


def payload_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared source field, deduplicated records where it is absent, null or empty."""
    lh = _lh(spark, data_dir)
    return Q.payload_null_counts(lh.dedup_bronze, lh.field_specs)


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per required source field and an overall verdict."""
    lh = _lh(spark, data_dir)
    return Q.required_fields_check(lh.dedup_bronze, lh.field_specs)


def field_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deduplicated object record: required fields missing, undeclared keys, and a verdict."""
    lh = _lh(spark, data_dir)
    return Q.field_conformance(lh.dedup_bronze, lh.field_specs)


def type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared fields whose non-null JSON value has a kind the field spec does not allow."""
    lh = _lh(spark, data_dir)
    return Q.type_conformance(lh.dedup_bronze, lh.field_specs)


def _layer_counts(lh: Lakehouse) -> DataFrame:
    return Q.layer_row_counts({"bronze": lh.raw_bronze, "silver": lh.silver, "gold_fact": lh.fact})


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of raw bronze, silver and the gold fact."""
    return _layer_counts(_lh(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and fact row counts against raw bronze, with signed deltas."""
    return Q.reconcile_counts(_layer_counts(_lh(spark, data_dir)), "bronze", 0)


def distinct_id_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids in raw bronze and in silver, and their difference."""
    lh = _lh(spark, data_dir)
    return Q.distinct_id_delta(lh.raw_bronze, lh.silver)


def missing_in_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty raw bronze rows, in id order, whose id never reached silver."""
    lh = _lh(spark, data_dir)
    return Q.missing_in_silver(lh.raw_bronze, lh.silver, 50)


def partition_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per created year and month across deduplicated versions, silver and the fact."""
    lh = _lh(spark, data_dir)
    versions = lh.parsed.filter(F.col("record_kind") == F.lit("object"))
    return Q.partition_reconciliation(versions, lh.silver, lh.fact)


def quality_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and bronze quality rates against fixed thresholds."""
    lh = _lh(spark, data_dir)
    return Q.quality_thresholds(
        lh.silver,
        S.quarantine_bad_records(lh.dedup_bronze),
        lh.dedup_bronze,
        Q.duplicate_summary(lh.raw_bronze, "source_record_id"),
    )


def validate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze gate report over deduplicated bronze."""
    return Q.validate_bronze(B.bronze_columns(_lh(spark, data_dir).dedup_bronze))


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver gate report over the cleaned table."""
    return Q.validate_silver(_lh(spark, data_dir).silver)


def gold_dimensions(lh: Lakehouse) -> dict:
    """The four non-date dimensions with their business keys, as the gold gate checks them."""
    from civiclake.operators.dimensions import LOCATION_KEYS

    return {
        "dim_agency": (lh.dim_agency, ("agency_code",)),
        "dim_complaint_type": (lh.dim_complaint_type, ("complaint_type", "descriptor")),
        "dim_location": (lh.dim_location, LOCATION_KEYS),
        "dim_status": (lh.dim_status, ("status_name",)),
    }


def validate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold gate report: fact against silver, dimension key uniqueness, mart totals against the fact."""
    lh = _lh(spark, data_dir)
    return Q.validate_gold(
        lh.silver, lh.fact, gold_dimensions(lh), lh.volume_daily, lh.service_performance, lh.backlog, lh.clock.snapshot_day
    )


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, rows out and rows removed by bronze deduplication."""
    lh = _lh(spark, data_dir)
    return B.dedup_summary(lh.raw_bronze, lh.dedup_bronze)


__all__ = [name for name in dir() if not name.startswith("_") and name != "annotations"]


def gate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze, silver and gold gate reports of one snapshot as one table, with the gate name."""
    bronze = validate_bronze(spark, data_dir).select(F.lit("bronze").alias("gate"), "*")
    silver = validate_silver(spark, data_dir).select(F.lit("silver").alias("gate"), "*")
    gold = validate_gold(spark, data_dir).select(F.lit("gold").alias("gate"), "*")
    return bronze.unionByName(silver).unionByName(gold)


def silver_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows that fail a silver gate check, with the source value and the files that delivered them."""
    lh = _lh(spark, data_dir)
    return Q.silver_exceptions(lh.silver, lh.raw_bronze)


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation windows whose extracts are missing or incomplete, as ranges to replay."""
    return A.backfill_plan(read_source(spark, data_dir, "request_records"), read_source(spark, data_dir, "ingest_batches"))


def landed_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the whole landed files, arrays or JSON lines, as a bronze payload with its file's path."""
    files = read_source(spark, data_dir, "landed_files").select("file_path", F.col("content").alias("value"))
    return B.fingerprint(records_of_files(files), "record").select("file_path", "raw_payload", "record_hash")
