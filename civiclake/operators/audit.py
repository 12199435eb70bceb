"""Ingest audits: the landing zone, the batch log, arrival delays and API staleness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.jsontext import KIND_OBJECT
from civiclake.operators.marts import label
from civiclake.operators.silver import is_closed_expr
from civiclake.settings import SOURCE_LANDED

_LANDING_DATE = r"ingest_date=(\d{4}-\d{2}-\d{2})"


def landing_date(path_col: str = "file_path"):
    """The date in a landing path's ``ingest_date=YYYY-MM-DD`` segment."""
    return F.to_date(F.regexp_extract(F.col(path_col), _LANDING_DATE, 1), "yyyy-MM-dd")


def landing_inventory(lines: DataFrame) -> DataFrame:
    """Per landing date: files, lines, repeated registrations, distinct texts, non-object lines.

    ``lines`` carries file_path, line_number, record and record_kind.  Record
    texts are compared through their SHA-256, so the distinct count shuffles
    fixed-size digests instead of whole texts.
    """
    rows = lines.select(
        landing_date().alias("landing_date"),
        "file_path",
        "line_number",
        F.sha2(F.col("record"), 256).alias("_digest"),
        (F.col("record_kind") != F.lit(KIND_OBJECT)).alias("_bad"),
    )
    per_line = rows.groupBy("landing_date", "file_path", "line_number").agg(F.count(F.lit(1)).alias("_n"))
    line_stats = per_line.groupBy("landing_date").agg(
        F.count_distinct("file_path").alias("files"),
        F.sum("_n").alias("lines"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_lines"),
    )
    record_stats = rows.groupBy("landing_date").agg(
        F.count_distinct("_digest").alias("distinct_records"), F.count_if("_bad").alias("malformed_lines")
    )
    return line_stats.join(record_stats, "landing_date").select(
        "landing_date",
        F.col("files").cast("long"),
        F.col("lines").cast("long"),
        F.col("repeated_lines").cast("long"),
        F.col("distinct_records").cast("long"),
        F.col("malformed_lines").cast("long"),
    )


def reconcile_batch_manifest(request_records: DataFrame, ingest_batches: DataFrame) -> DataFrame:
    """Each landed file's logged row count against the lines that actually landed."""
    return _manifest(request_records, ingest_batches).drop("run_date", "window_start", "window_end")


def backfill_plan(request_records: DataFrame, ingest_batches: DataFrame) -> DataFrame:
    """Runs of whole UTC days that no complete extract covers: window_start, window_end, days, bad_files.

    Of the files whose window holds a day, those of the latest run date count;
    the day needs a replay if there are none or any of them is incomplete.
    """
    files = _manifest(request_records, ingest_batches).where("window_start IS NOT NULL AND window_end IS NOT NULL")
    first = F.to_date(F.col("window_start") + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND"))
    after = F.to_date("window_end")
    files = files.select("file_path", "run_date", first.alias("first"), after.alias("after"), (~F.col("outcome").isin("match", "unknown_count")).alias("bad"))
    span = files.agg(F.min("first").alias("low"), F.max("after").alias("high")).where("low < high")
    days = span.select(F.explode(F.sequence("low", F.date_sub("high", 1))).alias("day"))
    covered = files.where("first < after").select("file_path", "run_date", "bad", F.explode(F.sequence("first", F.date_sub("after", 1))).alias("day"))
    latest = covered.groupBy("day").agg(F.max("run_date").alias("run_date"))
    looked_at = covered.join(latest, ["day", "run_date"]).groupBy("day").agg(F.collect_set(F.when(F.col("bad"), F.col("file_path"))).alias("bad_files"))
    gaps = days.join(looked_at, "day", "left").where("bad_files IS NULL OR size(bad_files) > 0")
    # one row per calendar day, so one ordered pass stays small
    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    merged = gaps.withColumn("run", run).groupBy("run").agg(
        F.min("day").alias("a"), F.max("day").alias("b"), F.count("*").alias("days"), F.array_distinct(F.flatten(F.collect_list(F.coalesce("bad_files", F.array().cast("array<string>"))))).alias("files")
    )
    return merged.select(
        F.col("a").cast("timestamp").alias("window_start"), F.date_add("b", 1).cast("timestamp").alias("window_end"), "days", F.size("files").cast("long").alias("bad_files")
    )


def _manifest(request_records: DataFrame, ingest_batches: DataFrame) -> DataFrame:
    """Every landed or logged file with its chosen log row, landed lines and outcome."""
    succeeded = F.col("status") == F.lit("Succeeded")
    log = (
        ingest_batches.filter((F.col("source_system") == F.lit(SOURCE_LANDED)) & F.col("file_path").isNotNull())
        .groupBy("file_path")
        .agg(
            F.max(
                F.struct(
                    succeeded.cast("int").alias("s"),
                    F.when(succeeded, F.col("finished_at")).alias("f"),
                    F.col("started_at").alias("t"),
                    F.col("batch_id"),
                    F.col("status"),
                    F.col("rows_reported"),
                    F.col("run_date"),
                    F.col("window_start"),
                    F.col("window_end"),
                )
            ).alias("w")
        )
        .select(
            "file_path",
            F.col("w.batch_id").alias("batch_id"),
            F.col("w.status").alias("log_status"),
            F.col("w.rows_reported").cast("long").alias("reported_rows"),
            F.lit(True).alias("_logged"),
            *[F.col(f"w.{c}").alias(c) for c in ("run_date", "window_start", "window_end")],
        )
    )
    landed = request_records.groupBy("file_path").agg(F.count_distinct("line_number").alias("landed_lines"))
    both = log.join(landed, "file_path", "full")
    outcome = (
        F.when(F.col("_logged").isNull(), F.lit("not_logged"))
        .when(F.col("landed_lines").isNull(), F.lit("not_landed"))
        .when(F.col("reported_rows").isNull(), F.lit("unknown_count"))
        .when(F.col("reported_rows") == F.col("landed_lines"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "file_path", "batch_id", "log_status", "reported_rows", F.col("landed_lines").cast("long"), outcome.alias("outcome"),
        "run_date", "window_start", "window_end",
    )


def batch_run_summary(ingest_batches: DataFrame) -> DataFrame:
    """Attempts, outcomes, distinct batches, reported rows and retried batches per run date and source."""
    per_batch = ingest_batches.groupBy("run_date", "source_system", "batch_id").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.count_if(F.col("status") == "Succeeded").alias("_ok"),
        F.count_if(F.col("status") == "Failed").alias("_failed"),
        F.count_if(F.col("status") == "InProgress").alias("_running"),
        F.sum(F.when(F.col("status") == "Succeeded", F.col("rows_reported"))).alias("_rows"),
    )
    return per_batch.groupBy("run_date", "source_system").agg(
        F.sum("_attempts").cast("long").alias("attempts"),
        F.sum("_ok").cast("long").alias("succeeded"),
        F.sum("_failed").cast("long").alias("failed"),
        F.sum("_running").cast("long").alias("in_progress"),
        F.count(F.col("batch_id")).cast("long").alias("batches"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("reported_rows"),
        F.count_if(F.col("batch_id").isNotNull() & (F.col("_attempts") > 1)).cast("long").alias("retried_batches"),
    )


def arrival_delay_profile(arrivals: DataFrame) -> DataFrame:
    """Requests per number of days between creation and first arrival through any source.

    ``arrivals`` has request_id, created_at and arrived_at per arrival.  The
    first arrival per id is a ``max`` over (-arrival time, created time):
    the earliest arrival, and the greatest creation time among ties.
    """
    usable = arrivals.filter(F.col("request_id").isNotNull() & F.col("created_at").isNotNull() & F.col("arrived_at").isNotNull())
    first = usable.groupBy("request_id").agg(
        F.max(F.struct((-F.unix_micros("arrived_at")).alias("a"), F.col("created_at").alias("c"), F.col("arrived_at").alias("t"))).alias("w")
    )
    delay = F.datediff(F.to_date(F.col("w.t")), F.to_date(F.col("w.c")))
    return first.groupBy(delay.cast("int").alias("delay_days")).agg(F.count(F.lit(1)).alias("requests"))


def approx_distinct_requests(landed: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct request ids landed per UTC day, from a mergeable HyperLogLog++ sketch.

    ``landed`` has request_id and landed_at.  With a 1% standard deviation
    the 5% tolerance is five deviations wide.
    """
    rows = landed.filter(F.col("request_id").isNotNull())
    return rows.groupBy(F.to_date("landed_at").alias("landing_date")).agg(
        F.approx_count_distinct("request_id", relative_sd).alias("distinct_requests")
    )


def stale_api_versions(api_versions: DataFrame, silver: DataFrame) -> DataFrame:
    """Per agency: requests first seen by the API, how many were later superseded by another route,
    and how many of those closed while every API version was still open.

    ``api_versions`` are parsed API bronze rows (request_id, record_hash,
    closed_at, f_status).
    """
    api = api_versions.filter(F.col("request_id").isNotNull()).select(
        "request_id", "record_hash", is_closed_expr(F.col("closed_at"), F.col("f_status")).alias("_closed")
    )
    per_id = api.groupBy("request_id").agg(F.max(F.col("_closed").cast("int")).alias("_api_closed"))
    api_hashes = api.select(F.col("record_hash").alias("_h")).distinct()
    latest = silver.filter(F.col("request_id").isNotNull()).select("request_id", "record_hash", "is_closed", "agency_code")
    rows = per_id.join(latest, "request_id").join(api_hashes, F.col("record_hash") == F.col("_h"), "left")
    superseded = F.col("_h").isNull()
    return rows.groupBy(label("agency_code").alias("agency_code")).agg(
        F.count(F.lit(1)).alias("api_requests"),
        F.count_if(superseded).alias("superseded"),
        F.count_if(superseded & F.col("is_closed") & (F.col("_api_closed") == 0)).alias("closed_since_pull"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what two of the audits return.

BATCH_RUN_SUMMARY_SQL = """
WITH per_batch AS (
  SELECT run_date, source_system, batch_id, count(*) AS n,
         count(*) FILTER (WHERE status = 'Succeeded') AS ok,
         count(*) FILTER (WHERE status = 'Failed') AS failed,
         count(*) FILTER (WHERE status = 'InProgress') AS running,
         sum(CASE WHEN status = 'Succeeded' THEN rows_reported END) AS reported
  FROM ingest_batches GROUP BY run_date, source_system, batch_id
)
SELECT run_date, source_system, sum(n)::BIGINT AS attempts, sum(ok)::BIGINT AS succeeded,
       sum(failed)::BIGINT AS failed, sum(running)::BIGINT AS in_progress,
       count(batch_id)::BIGINT AS batches, coalesce(sum(reported), 0)::BIGINT AS reported_rows,
       count(*) FILTER (WHERE batch_id IS NOT NULL AND n > 1)::BIGINT AS retried_batches
FROM per_batch GROUP BY run_date, source_system
"""

RECONCILE_BATCH_MANIFEST_SQL = """
WITH log AS (
  SELECT file_path, batch_id, status AS log_status, rows_reported::BIGINT AS reported_rows
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY file_path
      ORDER BY (status = 'Succeeded') DESC,
               CASE WHEN status = 'Succeeded' THEN finished_at END DESC NULLS LAST,
               started_at DESC, batch_id DESC, status DESC, rows_reported DESC NULLS LAST) AS rn
    FROM ingest_batches WHERE source_system = 'landed_file' AND file_path IS NOT NULL
  ) WHERE rn = 1
), landed AS (
  SELECT file_path, count(DISTINCT line_number)::BIGINT AS landed_lines FROM request_records GROUP BY file_path
)
SELECT coalesce(log.file_path, landed.file_path) AS file_path, log.batch_id, log.log_status, log.reported_rows,
       landed.landed_lines,
       CASE WHEN log.file_path IS NULL THEN 'not_logged'
            WHEN landed.file_path IS NULL THEN 'not_landed'
            WHEN log.reported_rows IS NULL THEN 'unknown_count'
            WHEN log.reported_rows = landed.landed_lines THEN 'match'
            ELSE 'mismatch' END AS outcome
FROM log FULL OUTER JOIN landed ON log.file_path = landed.file_path
"""

# DuckDB's JSON reader accepts a trailing comma before a closing bracket,
# which is not valid JSON; the statement rejects that text explicitly.
LANDING_INVENTORY_SQL = r"""
WITH lines AS (
  SELECT CAST(regexp_extract(file_path, 'ingest_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS landing_date,
         file_path, line_number, record,
         NOT coalesce(json_type(TRY_CAST(record AS JSON)) = 'OBJECT' AND NOT regexp_matches(record, ',\s*[}\]]'), false) AS bad
  FROM request_records
)
SELECT landing_date, count(DISTINCT file_path)::BIGINT AS files, count(*)::BIGINT AS lines,
       (count(*) - count(DISTINCT (file_path, line_number)))::BIGINT AS repeated_lines,
       count(DISTINCT record)::BIGINT AS distinct_records, count(*) FILTER (WHERE bad)::BIGINT AS malformed_lines
FROM lines GROUP BY landing_date
"""
