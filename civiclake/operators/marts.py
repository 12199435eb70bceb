"""Gold marts and the star-schema report queries over the fact."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import schemas
from civiclake.functions.times import floor_div
from civiclake.settings import UNKNOWN_LABEL


def label(c: str) -> Column:
    """A grouping label with null shown as ``<unknown>``."""
    return F.coalesce(F.col(c), F.lit(UNKNOWN_LABEL))


def hours_in_hundredths(c: str = "resolution_time_hours") -> Column:
    """Resolution hours (two decimals) as an exact integer count of hundredths."""
    return F.round(F.col(c) * F.lit(100)).cast("long")


def half_up_mean_hours(sum_hundredths: Column, n: Column) -> Column:
    """Mean of hundredths rounded half-up to hundredths, in integers: floor((2s + n) / 2n) / 100."""
    return F.when(n > 0, floor_div(sum_hundredths * 2 + n, n * 2).cast("double") / F.lit(100.0))


def exact_mean_hours(c: str = "resolution_time_hours", keep: Column | None = None) -> Column:
    """Unrounded mean of hours, summed as exact decimals and divided once."""
    value = F.col(c).cast("decimal(20,2)")
    if keep is not None:
        value = F.when(keep, value)
    total = F.sum(value)
    n = F.count(value)
    return F.when(n > 0, (total.cast("double") / n.cast("double")))


def request_volume_daily(fact: DataFrame) -> DataFrame:
    """Requests created per day; rows without a creation date are left out."""
    out = fact.filter(F.col("created_date").isNotNull()).groupBy("created_date").agg(
        F.count(F.lit(1)).alias("request_count")
    )
    return schemas.conform(out, schemas.MART_REQUEST_VOLUME_DAILY)


def service_performance(fact: DataFrame) -> DataFrame:
    """Closed requests and half-up mean resolution hours per agency and complaint type.

    The count covers every closed request; the mean covers only hours >= 0.
    """
    closed = fact.filter(F.col("is_closed"))
    timed = F.col("resolution_time_hours") >= 0
    agg = closed.groupBy(label("agency_code").alias("agency_code"), label("complaint_type").alias("complaint_type")).agg(
        F.count(F.lit(1)).alias("closed_requests"),
        F.sum(F.when(timed, hours_in_hundredths())).alias("_c"),
        F.count_if(timed).alias("_n"),
    )
    out = agg.select(
        "agency_code",
        "complaint_type",
        "closed_requests",
        half_up_mean_hours(F.col("_c"), F.col("_n")).alias("avg_resolution_time_hours"),
    )
    return schemas.conform(out, schemas.MART_SERVICE_PERFORMANCE)


def is_open_as_of(day: _dt.date) -> Column:
    """Whether a request was open at the end of ``day``: created on or before it and not closed by then.

    Rows closed on the day and closed rows without a close date are not.
    """
    d = F.lit(day)
    rule = (
        F.col("created_date").isNotNull()
        & (F.col("created_date") <= d)
        & ((~F.col("is_closed")) | (F.col("closed_date") > d))
    )
    return F.coalesce(rule, F.lit(False))


def open_as_of(fact: DataFrame, day: _dt.date) -> DataFrame:
    """Rows open at the end of ``day``."""
    return fact.filter(is_open_as_of(day))


def backlog_snapshot(fact: DataFrame, day: _dt.date) -> DataFrame:
    """Open requests on ``day`` per current status and agency."""
    out = (
        open_as_of(fact, day)
        .groupBy(label("status_name").alias("status_name"), label("agency_code").alias("agency_code"))
        .agg(F.count(F.lit(1)).alias("open_request_count"))
        .withColumn("snapshot_date", F.lit(day))
    )
    return schemas.conform(out, schemas.MART_BACKLOG_SNAPSHOT)


def star_request_volume(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily volume through the date dimension, falling back to the fact's own date."""
    dates = dim_date.select(F.col("date_key").alias("_dk"), F.col("calendar_date").alias("_cd"))
    joined = fact.select("created_date_key", "created_date").join(
        dates, F.col("created_date_key") == F.col("_dk"), "left"
    )
    day = F.coalesce(F.col("_cd"), F.col("created_date"))
    return (
        joined.select(day.alias("created_date"))
        .filter(F.col("created_date").isNotNull())
        .groupBy("created_date")
        .agg(F.count(F.lit(1)).alias("request_count"))
        .orderBy("created_date")
    )


def _with_dim_label(fact: DataFrame, dim: DataFrame, sk: str, col: str) -> DataFrame:
    d = dim.select(F.col(sk).alias(f"_sk_{col}"), F.col(col).alias(f"_dim_{col}"))
    joined = fact.join(d, fact[sk] == d[f"_sk_{col}"], "left")
    return joined.withColumn(col, F.coalesce(F.col(f"_dim_{col}"), fact[col])).drop(f"_sk_{col}", f"_dim_{col}")


def star_service_performance(fact: DataFrame, dim_agency: DataFrame, dim_complaint_type: DataFrame) -> DataFrame:
    """Closed requests and unrounded mean hours (>= 0 only), labelled from the dimensions."""
    closed = fact.filter(F.col("is_closed")).select("agency_sk", "complaint_type_sk", "agency_code", "complaint_type", "resolution_time_hours")
    closed = _with_dim_label(closed, dim_agency, "agency_sk", "agency_code")
    closed = _with_dim_label(closed, dim_complaint_type, "complaint_type_sk", "complaint_type")
    return closed.groupBy("agency_code", "complaint_type").agg(
        F.count(F.lit(1)).alias("closed_requests"),
        exact_mean_hours(keep=F.col("resolution_time_hours") >= 0).alias("avg_resolution_time_hours"),
    )


def star_backlog_snapshot(fact: DataFrame, dim_status: DataFrame, dim_agency: DataFrame, day: _dt.date) -> DataFrame:
    """Open backlog on ``day`` per status and agency, labelled from the dimensions."""
    rows = open_as_of(fact, day).select("status_sk", "agency_sk", "status_name", "agency_code")
    rows = _with_dim_label(rows, dim_status, "status_sk", "status_name")
    rows = _with_dim_label(rows, dim_agency, "agency_sk", "agency_code")
    out = (
        rows.groupBy(label("status_name").alias("status_name"), label("agency_code").alias("agency_code"))
        .agg(F.count(F.lit(1)).alias("open_request_count"))
        .withColumn("snapshot_date", F.lit(day))
    )
    return schemas.conform(out, schemas.MART_BACKLOG_SNAPSHOT)


def volume_newest_first(fact: DataFrame) -> DataFrame:
    """Daily counts newest first, with one row for requests without a creation date, last."""
    return (
        fact.groupBy("created_date")
        .agg(F.count(F.lit(1)).alias("request_count"))
        .orderBy(F.col("created_date").desc_nulls_last())
    )


def agency_resolution_ranking(fact: DataFrame) -> DataFrame:
    """Unrounded mean hours of closed requests per agency, fastest first (null means first)."""
    return (
        fact.filter(F.col("is_closed"))
        .groupBy("agency_code")
        .agg(exact_mean_hours().alias("avg_resolution_time_hours"))
        .orderBy(F.col("avg_resolution_time_hours").asc_nulls_first(), F.col("agency_code").asc_nulls_first())
    )
