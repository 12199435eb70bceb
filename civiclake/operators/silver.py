"""Silver layer: parse payloads, keep the latest version of each request, clean and derive."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import schemas
from civiclake.functions.jsontext import KIND_MALFORMED, KIND_NOT_OBJECT, KIND_OBJECT, json_kind, quote_decimals
from civiclake.functions.text import clean_text, normalize_borough, trim_unicode
from civiclake.functions.times import floor_div, hundredths_from_seconds, parse_utc_time
from civiclake.settings import CLOSED_STATUSES

# A decimal number as coordinates are written: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def payload_kind(payload: str = "raw_payload") -> Column:
    """``object``, ``not_object`` or ``malformed`` for stored payload text (decoded, not re-serialized)."""
    return json_kind(F.col(payload))


def parse_payload(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the source fields parsed, cleaned text and typed times.

    A payload that is not a JSON object gives null fields; the row survives.
    Adds: ``record_kind``, the cleaned source fields (as ``f_<key>``),
    ``request_id``, ``created_at``, ``closed_at``, ``updated_at`` and ``due_at``.
    """
    kinded = bronze
    if "record_kind" not in bronze.columns:
        kinded = bronze.withColumn("record_kind", F.when(F.col("raw_payload").isNotNull(), payload_kind()))
    parsed = kinded.withColumn(
        "_src",
        F.when(F.col("record_kind") == F.lit(KIND_OBJECT), F.from_json(quote_decimals(F.col("raw_payload")), schemas.SOURCE_RECORD)),
    )
    fields = [clean_text(F.col(f"_src.{name}")).alias(f"f_{name}") for name in schemas.SOURCE_FIELDS]
    out = parsed.select(*[F.col(c) for c in kinded.columns], *fields)
    return out.select(
        "*",
        F.col("f_unique_key").alias("request_id"),
        parse_utc_time("f_created_date").alias("created_at"),
        parse_utc_time("f_closed_date").alias("closed_at"),
        parse_utc_time(F.coalesce("f_resolution_action_updated_date", "f_updated_date")).alias("updated_at"),
        parse_utc_time("f_due_date").alias("due_at"),
    )


#: Bronze columns the cleaned table never reads; they stay out of the winner aggregation
#: so the shuffle carries parsed fields, not whole payload texts.
CARRIED_ONLY_BY_BRONZE = ("raw_payload", "ingest_id", "file_path", "api_pull_timestamp", "ingest_timestamp", "ingest_date")


def latest_versions(parsed: DataFrame) -> DataFrame:
    """One row per non-null ``request_id``, plus every row without one (given unique hashes).

    The latest version has the greatest ``updated_at``, then ``closed_at``,
    then ``created_at`` (nulls last), then the greatest ``record_hash``.  The
    winner is a ``max`` over an ordering struct that carries the whole row, so
    the choice is independent of partitioning and a request with a huge number
    of versions is pre-aggregated on the map side instead of sorted in one task.
    """
    cols = [c for c in parsed.columns if c not in CARRIED_ONLY_BY_BRONZE]
    winner = F.max(
        F.struct(
            F.col("updated_at").alias("k1"),
            F.col("closed_at").alias("k2"),
            F.col("created_at").alias("k3"),
            F.col("record_hash").alias("k4"),
            *[F.col(c).alias(f"v_{c}") for c in cols],
        )
    ).alias("w")
    # A row without a request id is its own group (its payload hash is unique),
    # so keyed and keyless rows share one scan and one aggregation.
    keyless_hash = F.when(F.col("request_id").isNull(), F.col("record_hash"))
    return parsed.groupBy(F.col("request_id").alias("_id"), keyless_hash.alias("_hash")).agg(winner).select(
        [F.col(f"w.v_{c}").alias(c) for c in cols]
    )


def is_closed_expr(closed_at: Column, status: Column) -> Column:
    """Closed when a close time exists or the status is closed or resolved (any case)."""
    closed_status = F.lower(trim_unicode(status)).isin(*CLOSED_STATUSES)
    return closed_at.isNotNull() | F.coalesce(closed_status, F.lit(False))


def resolution_hours_expr(created_at: Column, closed_at: Column) -> Column:
    """Hours from creation to closure, whole seconds half-up to hundredths; null when unknown or negative."""
    seconds = floor_div(F.greatest(F.unix_micros(closed_at) - F.unix_micros(created_at), F.lit(0)), 1_000_000)
    return F.when(
        created_at.isNotNull() & closed_at.isNotNull() & (closed_at >= created_at),
        hundredths_from_seconds(seconds).cast("double") / F.lit(100.0),
    )


def with_request_flags(versions: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """Add ``is_closed``, ``resolution_time_hours`` and ``is_overdue`` to parsed versions.

    Overdue means open, with a due date before the load time; a request closed
    late is not overdue.  Neither flag is ever null.
    """
    closed = is_closed_expr(F.col("closed_at"), F.col("f_status"))
    overdue = (~closed) & F.col("due_at").isNotNull() & (F.col("due_at") < F.lit(load_ts).cast("timestamp"))
    return versions.select(
        "*",
        closed.alias("is_closed"),
        resolution_hours_expr(F.col("created_at"), F.col("closed_at")).alias("resolution_time_hours"),
        F.coalesce(overdue, F.lit(False)).alias("is_overdue"),
    )


def _decimal(c: str) -> Column:
    text = F.col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_silver(flagged: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """The 27-column silver table from flagged latest versions."""
    out = flagged.select(
        F.col("request_id"),
        F.col("created_at"),
        F.col("closed_at"),
        F.col("updated_at"),
        F.col("due_at").alias("due_date"),
        F.col("f_agency").alias("agency_code"),
        F.coalesce("f_agency_name", "f_agency").alias("agency_name"),
        F.col("f_complaint_type").alias("complaint_type"),
        F.col("f_descriptor").alias("descriptor"),
        F.col("f_status").alias("status_name"),
        normalize_borough("f_borough").alias("borough"),
        F.col("f_incident_zip").alias("incident_zip"),
        F.col("f_city").alias("city"),
        _decimal("f_latitude").alias("latitude"),
        _decimal("f_longitude").alias("longitude"),
        F.col("f_location_type").alias("location_type"),
        F.col("f_open_data_channel_type").alias("channel_type"),
        F.col("f_resolution_description").alias("resolution_description"),
        F.col("resolution_time_hours"),
        F.col("is_closed"),
        F.col("is_overdue"),
        F.year("created_at").alias("created_year"),
        F.month("created_at").alias("created_month"),
        F.to_date("created_at").alias("created_date"),
        F.to_date("closed_at").alias("closed_date"),
        F.col("record_hash"),
        F.lit(load_ts).cast("timestamp").alias("load_timestamp"),
    )
    return schemas.conform(out, schemas.SILVER)


def clean_requests(dedup_bronze: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """Deduplicated bronze to the typed silver table: one row per latest request version."""
    return to_silver(with_request_flags(latest_versions(parse_payload(dedup_bronze)), load_ts), load_ts)


def quarantine_bad_records(dedup_bronze: DataFrame) -> DataFrame:
    """Deduplicated bronze rows whose payload is not a JSON object, with the reason.

    ``malformed``: not valid JSON; ``not_object``: valid JSON of another kind.
    """
    if "record_kind" in dedup_bronze.columns:
        kinded = dedup_bronze.withColumn("reason", F.col("record_kind"))
    else:
        kinded = dedup_bronze.withColumn("reason", payload_kind())
    return kinded.filter(F.col("reason").isin(KIND_MALFORMED, KIND_NOT_OBJECT)).select(
        "record_hash", "source_record_id", "file_path", "raw_payload", "reason"
    )


def require_objects(dedup_bronze: DataFrame) -> None:
    """Strict mode: raise when any deduplicated payload is not a JSON object."""
    bad = quarantine_bad_records(dedup_bronze).select("record_hash", "reason").take(5)
    if bad:
        raise ValueError(f"payloads that are not JSON objects, e.g. {[tuple(r) for r in bad]}")
