"""Explicit schemas of every stored table, in DDL column order.

Writers check a DataFrame against these before they touch storage.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _TS, _D, _I, _L, _DB, _B = (
    T.StringType(),
    T.TimestampType(),
    T.DateType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BRONZE = _schema(
    ("ingest_id", _S),
    ("source_system", _S),
    ("source_record_id", _S),
    ("ingest_timestamp", _TS),
    ("ingest_date", _D),
    ("api_pull_timestamp", _TS),
    ("raw_payload", _S),
    ("record_hash", _S),
    ("file_path", _S),
)

SILVER = _schema(
    ("request_id", _S),
    ("created_at", _TS),
    ("closed_at", _TS),
    ("updated_at", _TS),
    ("due_date", _TS),
    ("agency_code", _S),
    ("agency_name", _S),
    ("complaint_type", _S),
    ("descriptor", _S),
    ("status_name", _S),
    ("borough", _S),
    ("incident_zip", _S),
    ("city", _S),
    ("latitude", _DB),
    ("longitude", _DB),
    ("location_type", _S),
    ("channel_type", _S),
    ("resolution_description", _S),
    ("resolution_time_hours", _DB),
    ("is_closed", _B),
    ("is_overdue", _B),
    ("created_year", _I),
    ("created_month", _I),
    ("created_date", _D),
    ("closed_date", _D),
    ("record_hash", _S),
    ("load_timestamp", _TS),
)

AGENCY_REFERENCE = _schema(
    ("agency_code", _S), ("agency_name", _S), ("first_seen_created_date", _D), ("load_timestamp", _TS)
)
COMPLAINT_TYPE_REFERENCE = _schema(
    ("complaint_type", _S), ("descriptor", _S), ("first_seen_created_date", _D), ("load_timestamp", _TS)
)
LOCATION_REFERENCE = _schema(
    ("incident_zip", _S),
    ("borough", _S),
    ("city", _S),
    ("location_type", _S),
    ("latitude", _DB),
    ("longitude", _DB),
    ("load_timestamp", _TS),
)
STATUS_REFERENCE = _schema(
    ("status_name", _S), ("status_group", _S), ("is_closed_status", _B), ("load_timestamp", _TS)
)

DIM_DATE = _schema(
    ("date_key", _I),
    ("calendar_date", _D),
    ("calendar_year", _I),
    ("calendar_quarter", _I),
    ("calendar_month", _I),
    ("month_name", _S),
    ("calendar_day", _I),
    ("day_of_week", _I),
    ("day_name", _S),
    ("is_weekend", _B),
)
DIM_AGENCY = _schema(
    ("agency_sk", _I),
    ("agency_code", _S),
    ("agency_name", _S),
    ("first_seen_created_date", _D),
    ("effective_timestamp", _TS),
)
DIM_COMPLAINT_TYPE = _schema(
    ("complaint_type_sk", _I),
    ("complaint_type", _S),
    ("descriptor", _S),
    ("first_seen_created_date", _D),
    ("effective_timestamp", _TS),
)
DIM_LOCATION = _schema(
    ("location_sk", _I),
    ("incident_zip", _S),
    ("borough", _S),
    ("city", _S),
    ("location_type", _S),
    ("latitude", _DB),
    ("longitude", _DB),
    ("effective_timestamp", _TS),
)
DIM_STATUS = _schema(
    ("status_sk", _I),
    ("status_name", _S),
    ("status_group", _S),
    ("is_closed_status", _B),
    ("effective_timestamp", _TS),
)

FACT = _schema(
    ("request_id", _S),
    ("created_date_key", _I),
    ("closed_date_key", _I),
    ("agency_sk", _I),
    ("complaint_type_sk", _I),
    ("location_sk", _I),
    ("status_sk", _I),
    ("created_at", _TS),
    ("closed_at", _TS),
    ("due_date", _TS),
    ("created_date", _D),
    ("closed_date", _D),
    ("agency_code", _S),
    ("complaint_type", _S),
    ("descriptor", _S),
    ("status_name", _S),
    ("incident_zip", _S),
    ("borough", _S),
    ("city", _S),
    ("location_type", _S),
    ("channel_type", _S),
    ("resolution_time_hours", _DB),
    ("is_closed", _B),
    ("is_overdue", _B),
    ("record_hash", _S),
    ("load_timestamp", _TS),
)

MART_REQUEST_VOLUME_DAILY = _schema(("created_date", _D), ("request_count", _L))
MART_SERVICE_PERFORMANCE = _schema(
    ("agency_code", _S), ("complaint_type", _S), ("closed_requests", _L), ("avg_resolution_time_hours", _DB)
)
MART_BACKLOG_SNAPSHOT = _schema(
    ("snapshot_date", _D), ("status_name", _S), ("agency_code", _S), ("open_request_count", _L)
)

CURSOR_STATE = _schema(("column_name", _S), ("value", _S), ("updated_at", _S))

#: Stored tables by qualified name: (schema, partition columns).
LAYER_TABLES = {
    "bronze.service_requests_raw": (BRONZE, ()),
    "bronze.service_requests_dedup": (BRONZE, ()),
    "silver.service_requests_clean": (SILVER, ("created_year", "created_month")),
    "silver.agency_reference": (AGENCY_REFERENCE, ()),
    "silver.complaint_type_reference": (COMPLAINT_TYPE_REFERENCE, ()),
    "silver.location_reference": (LOCATION_REFERENCE, ()),
    "silver.status_reference": (STATUS_REFERENCE, ()),
    "gold.dim_date": (DIM_DATE, ()),
    "gold.dim_agency": (DIM_AGENCY, ()),
    "gold.dim_complaint_type": (DIM_COMPLAINT_TYPE, ()),
    "gold.dim_location": (DIM_LOCATION, ()),
    "gold.dim_status": (DIM_STATUS, ()),
    "gold.fact_service_requests": (FACT, ()),
    "gold.mart_request_volume_daily": (MART_REQUEST_VOLUME_DAILY, ()),
    "gold.mart_service_performance": (MART_SERVICE_PERFORMANCE, ()),
    "gold.mart_backlog_snapshot": (MART_BACKLOG_SNAPSHOT, ()),
}

#: Source keys that silver reads, in the order they appear in the cleaned table.
SOURCE_FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "resolution_action_updated_date",
    "updated_date",
    "due_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "status",
    "borough",
    "incident_zip",
    "city",
    "latitude",
    "longitude",
    "location_type",
    "open_data_channel_type",
    "resolution_description",
)
SOURCE_RECORD = T.StructType([T.StructField(name, T.StringType(), True) for name in SOURCE_FIELDS])


def conform(df, schema: T.StructType):
    """Select and cast ``df`` to ``schema``'s columns, in order."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def check_schema(df, schema: T.StructType, table: str = "table") -> None:
    """Raise when ``df`` does not carry exactly ``schema``'s names and types, in order."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if got != want:
        raise ValueError(f"{table}: schema {got} does not match the declared {want}")
