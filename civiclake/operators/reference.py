"""Silver reference tables: distinct business keys seen in silver, with first-seen dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake import schemas
from civiclake.settings import CLOSED_STATUSES


def _null_last(c: str):
    """Sort helper: 0 for a value, 1 for null, so a struct ``min`` puts nulls last."""
    return F.col(c).isNull().cast("int")


def agency_reference(silver: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """One row per (agency_code, agency_name) with a code, and the earliest creation date."""
    out = (
        silver.filter(F.col("agency_code").isNotNull())
        .groupBy("agency_code", "agency_name")
        .agg(F.min("created_date").alias("first_seen_created_date"))
        .withColumn("load_timestamp", F.lit(load_ts).cast("timestamp"))
    )
    return schemas.conform(out, schemas.AGENCY_REFERENCE)


def complaint_type_reference(silver: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """One row per (complaint_type, descriptor) with a type, and the earliest creation date."""
    out = (
        silver.filter(F.col("complaint_type").isNotNull())
        .groupBy("complaint_type", "descriptor")
        .agg(F.min("created_date").alias("first_seen_created_date"))
        .withColumn("load_timestamp", F.lit(load_ts).cast("timestamp"))
    )
    return schemas.conform(out, schemas.COMPLAINT_TYPE_REFERENCE)


def location_reference(silver: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """One representative point per (incident_zip, borough, city, location_type).

    Both coordinates come from one row: fewest null coordinates first, then the
    smallest latitude, then the smallest longitude, nulls last.
    """
    nulls = F.col("latitude").isNull().cast("int") + F.col("longitude").isNull().cast("int")
    best = F.min(
        F.struct(
            nulls.alias("n"),
            _null_last("latitude").alias("lat_null"),
            F.col("latitude").alias("lat"),
            _null_last("longitude").alias("lon_null"),
            F.col("longitude").alias("lon"),
        )
    ).alias("p")
    out = (
        silver.filter(F.col("incident_zip").isNotNull())
        .groupBy("incident_zip", "borough", "city", "location_type")
        .agg(best)
        .select(
            "incident_zip",
            "borough",
            "city",
            "location_type",
            F.col("p.lat").alias("latitude"),
            F.col("p.lon").alias("longitude"),
            F.lit(load_ts).cast("timestamp").alias("load_timestamp"),
        )
    )
    return schemas.conform(out, schemas.LOCATION_REFERENCE)


def status_closed_flag(status_col: str = "status_name"):
    return F.lower(F.col(status_col)).isin(*CLOSED_STATUSES)


def status_reference(silver: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """Distinct statuses (case-sensitive) with the closed flag and ``Closed``/``Open`` group."""
    flag = status_closed_flag()
    out = (
        silver.filter(F.col("status_name").isNotNull())
        .select("status_name")
        .distinct()
        .select(
            "status_name",
            F.when(flag, F.lit("Closed")).otherwise(F.lit("Open")).alias("status_group"),
            flag.alias("is_closed_status"),
            F.lit(load_ts).cast("timestamp").alias("load_timestamp"),
        )
    )
    return schemas.conform(out, schemas.STATUS_REFERENCE)
