"""Bronze layer: fingerprint raw records, add lineage, deduplicate by payload hash."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import schemas
from civiclake.functions.jsontext import KIND_OBJECT, canonical_json, quote_decimals
from civiclake.functions.text import clean_text, trim_unicode
from civiclake.settings import LANDING_PREFIX, MISSING_SOURCE_ID, SOURCE_API, SOURCE_LANDED

__all__ = [
    "fingerprint",
    "payload_field",
    "source_record_id",
    "landing_path",
    "to_bronze",
    "bronze_columns",
    "ingest_landed_records",
    "ingest_api_records_from",
    "dedup_bronze",
    "dedup_summary",
    "trim_unicode",
]


def fingerprint(df: DataFrame, text_col: str = "record") -> DataFrame:
    """Add ``raw_payload``, ``record_kind`` and ``record_hash`` for a column of record text.

    ``raw_payload`` is the canonical JSON of an object record (so key order,
    spacing and escaping never change the hash) and the unchanged text of
    anything else.  ``record_hash`` is the hex SHA-256 of its UTF-8 bytes.
    """
    # Spark would parse every record again, in a second worker, for a filter on a deterministic result.
    canon = canonical_json.asNondeterministic()(F.col(text_col))
    return (
        df.withColumn("_canon", canon)
        .withColumn("raw_payload", F.col("_canon.payload"))
        .withColumn("record_kind", F.col("_canon.kind"))
        .drop("_canon")
        .withColumn("record_hash", F.sha2(F.col("raw_payload"), 256))
    )


def payload_field(field: str, payload: str = "raw_payload", kind: str = "record_kind") -> Column:
    """Text of one top-level payload field (a number as it is written); null unless an object."""
    return F.when(F.col(kind) == F.lit(KIND_OBJECT), F.get_json_object(quote_decimals(F.col(payload)), f"$.{field}"))


def source_record_id(payload: str = "raw_payload", kind: str = "record_kind") -> Column:
    """Trimmed ``unique_key``, or the missing-id sentinel when absent, null, blank or not an object."""
    return F.coalesce(clean_text(payload_field("unique_key", payload, kind)), F.lit(MISSING_SOURCE_ID))


def landing_path(batch_id: Column | str, ingest_date: _dt.date, prefix: str = LANDING_PREFIX) -> Column:
    """``<prefix>/ingest_date=<date>/batch_<id>.json`` for a batch id column or literal."""
    batch = F.lit(batch_id) if isinstance(batch_id, str) else batch_id
    return F.concat(F.lit(f"{prefix}/ingest_date={ingest_date.isoformat()}/batch_"), batch, F.lit(".json"))


def to_bronze(
    fingerprinted: DataFrame,
    source_system: str,
    ingest_ts: _dt.datetime,
    file_path: Column,
    pull_ts: Column | None = None,
) -> DataFrame:
    """Lineage columns around fingerprinted records: the bronze schema plus ``record_kind``.

    One ingest time per batch; the pull time defaults to it.  ``ingest_id`` is
    a fresh UUID per row.  ``record_kind`` travels along in flight so silver
    need not classify the payload again; :func:`bronze_columns` drops it.
    """
    ts = F.lit(ingest_ts).cast("timestamp")
    out = fingerprinted.select(
        F.expr("uuid()").alias("ingest_id"),
        F.lit(source_system).alias("source_system"),
        source_record_id().alias("source_record_id"),
        ts.alias("ingest_timestamp"),
        F.lit(ingest_ts.astimezone(_dt.timezone.utc).date()).alias("ingest_date"),
        (pull_ts if pull_ts is not None else ts).cast("timestamp").alias("api_pull_timestamp"),
        F.col("raw_payload"),
        F.col("record_hash"),
        file_path.alias("file_path"),
        F.col("record_kind"),
    )
    return out


def bronze_columns(df: DataFrame) -> DataFrame:
    """Exactly the stored bronze columns, in order."""
    return schemas.conform(df, schemas.BRONZE)


def ingest_landed_records(request_records: DataFrame, ingest_ts: _dt.datetime) -> DataFrame:
    """Every landed extract line as one bronze row, repeats included."""
    lines = request_records.select("file_path", "record")
    return to_bronze(fingerprint(lines, "record"), SOURCE_LANDED, ingest_ts, F.col("file_path"))


def ingest_api_records_from(
    fingerprinted: DataFrame, ingest_ts: _dt.datetime, prefix: str = LANDING_PREFIX
) -> DataFrame:
    """Fingerprinted API records (``run_id``, ``pulled_at``) as bronze rows of the API source.

    The file path names the landing file the run would be stored under.
    """
    ingest_date = ingest_ts.astimezone(_dt.timezone.utc).date()
    return to_bronze(
        fingerprinted,
        SOURCE_API,
        ingest_ts,
        landing_path(F.col("run_id"), ingest_date, prefix),
        pull_ts=F.col("pulled_at"),
    )


def dedup_bronze(raw: DataFrame) -> DataFrame:
    """One row per payload hash: the latest ingest, then latest pull, then greatest id.

    A null hash is its own group per ``ingest_id``.  The winner is taken by a
    ``max`` over an ordering struct, so Spark pre-aggregates on the map side
    and a hash repeated in a third of all rows never lands whole in one task.
    Equal payloads from both sources collapse into one row, and running it on
    its own output returns the same rows.
    """
    cols = list(raw.columns)
    winner = F.max(
        F.struct(
            F.col("ingest_timestamp").alias("k1"),
            F.col("api_pull_timestamp").alias("k2"),
            F.col("ingest_id").alias("k3"),
            *[F.col(c).alias(f"v_{c}") for c in cols],
        )
    ).alias("w")
    grouped = raw.groupBy(F.coalesce(F.col("record_hash"), F.concat(F.lit("\u0000"), F.col("ingest_id"))).alias("_g"))
    return grouped.agg(winner).select([F.col(f"w.v_{c}").alias(c) for c in cols])


def dedup_summary(raw: DataFrame, deduped: DataFrame) -> DataFrame:
    """One row: rows in, rows out and rows removed by deduplication."""
    tagged = raw.select(F.lit(1).alias("i"), F.lit(0).alias("o")).unionByName(
        deduped.select(F.lit(0).alias("i"), F.lit(1).alias("o"))
    )
    sums = tagged.agg(F.sum("i").alias("rows_in"), F.sum("o").alias("rows_out"))
    return sums.select(
        F.coalesce("rows_in", F.lit(0)).cast("long").alias("rows_in"),
        F.coalesce("rows_out", F.lit(0)).cast("long").alias("rows_out"),
        F.coalesce(F.col("rows_in") - F.col("rows_out"), F.lit(0)).cast("long").alias("rows_removed"),
    )
