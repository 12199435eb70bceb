"""Gold dimensions: one row per business key with a surrogate key 1..N in key order."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake import schemas
from civiclake.functions.times import date_key
from civiclake.sources.workspace import new_run_folder


def assign_surrogate_keys(
    df: DataFrame, order: list[Column], sk: str, partition_by: tuple[str, ...] = (), total: str | None = None
) -> DataFrame:
    """Number rows 1..N in ``order`` (a total order), per ``partition_by`` group if given.

    Rows are range-partitioned on (group, order) and numbered inside each
    partition; a row's offset is the number of rows of its group in earlier
    partitions.  No group is ever sorted in one task, so a group holding a
    third of all rows is spread over many partitions.  Without groups the
    offset table has one row per partition and is broadcast; with groups it
    has about one row per group and partition and is joined normally.
    ``total`` names an optional column with the group's row count.

    The partition and position of each row are fixed once by writing them under
    the checkpoint root: range bounds are sampled, and two separately planned
    exchanges could sample differently, so both branches read the same stored
    assignment.
    """
    spark = df.sparkSession
    keys = [F.col(k) for k in partition_by]
    # Position of each row inside its sorted range partition: the low bits of
    # monotonically_increasing_id count rows within the partition.
    positioned = (
        # No fixed count: adaptive execution merges neighbouring ranges of a small input.
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
    )
    # Store the assignment once (one write job, columnar) so both branches read the same rows.
    stored = new_run_folder(spark, "numbering")
    positioned.write.parquet(stored)
    ranged = spark.read.parquet(stored)
    counts = ranged.groupBy("_part", *partition_by).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    by_part = Window.partitionBy(*partition_by).orderBy("_part")
    offsets = counts.select(
        "_part",
        *partition_by,
        "_first",
        F.coalesce(F.sum("_n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*partition_by)).alias("_total"),
    )
    if partition_by:
        renamed = offsets.withColumnsRenamed({k: f"_o_{k}" for k in ("_part", *partition_by)})
        cond = [ranged["_part"] == F.col("_o__part")] + [ranged[k].eqNullSafe(F.col(f"_o_{k}")) for k in partition_by]
        numbered = ranged.join(renamed, cond).drop(*[f"_o_{k}" for k in ("_part", *partition_by)])
    else:
        numbered = ranged.join(F.broadcast(offsets), "_part")
    numbered = numbered.withColumn(sk, (F.col("_pos") - F.col("_first") + 1 + F.col("_offset")).cast("int"))
    if total:
        numbered = numbered.withColumn(total, F.col("_total").cast("int"))
    return numbered.drop("_part", "_pos", "_first", "_offset", "_total")


def observed_dates(silver: DataFrame, cols: tuple[str, ...] = ("created_date", "closed_date")) -> DataFrame:
    """Distinct non-null dates across the given columns, in one scan."""
    return (
        silver.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("calendar_date"))
        .filter(F.col("calendar_date").isNotNull())
        .distinct()
    )


def dim_date(silver: DataFrame) -> DataFrame:
    """Calendar attributes of every observed creation or closure date (no gap filling)."""
    d = F.col("calendar_date")
    iso_weekday = F.weekday(d) + 1
    out = observed_dates(silver).select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("calendar_year"),
        F.quarter(d).alias("calendar_quarter"),
        F.month(d).alias("calendar_month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("calendar_day"),
        iso_weekday.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (iso_weekday >= 6).alias("is_weekend"),
    )
    return schemas.conform(out, schemas.DIM_DATE)


def dim_agency(agency_ref: DataFrame, effective_ts: _dt.datetime) -> DataFrame:
    """One row per agency code: the name first seen earliest (nulls last), then the smallest name."""
    pick = F.min(
        F.struct(
            F.col("first_seen_created_date").isNull().cast("int").alias("d_null"),
            F.col("first_seen_created_date").alias("d"),
            F.col("agency_name").isNull().cast("int").alias("n_null"),
            F.col("agency_name").alias("n"),
        )
    ).alias("p")
    per_code = (
        agency_ref.filter(F.col("agency_code").isNotNull())
        .groupBy("agency_code")
        .agg(pick)
        .select("agency_code", F.col("p.n").alias("agency_name"), F.col("p.d").alias("first_seen_created_date"))
    )
    keyed = assign_surrogate_keys(per_code, [F.col("agency_code").asc()], "agency_sk")
    out = keyed.withColumn("effective_timestamp", F.lit(effective_ts).cast("timestamp"))
    return schemas.conform(out, schemas.DIM_AGENCY)


def dim_complaint_type(complaint_ref: DataFrame, effective_ts: _dt.datetime) -> DataFrame:
    """One row per (complaint_type, descriptor), keyed in type then descriptor order, nulls last."""
    rows = complaint_ref.filter(F.col("complaint_type").isNotNull()).select(
        "complaint_type", "descriptor", "first_seen_created_date"
    )
    keyed = assign_surrogate_keys(
        rows, [F.col("complaint_type").asc_nulls_last(), F.col("descriptor").asc_nulls_last()], "complaint_type_sk"
    )
    out = keyed.withColumn("effective_timestamp", F.lit(effective_ts).cast("timestamp"))
    return schemas.conform(out, schemas.DIM_COMPLAINT_TYPE)


LOCATION_KEYS = ("incident_zip", "borough", "city", "location_type")


def dim_location(location_ref: DataFrame, effective_ts: _dt.datetime) -> DataFrame:
    """One row per location key, coordinates copied, keyed in key order with nulls last."""
    rows = location_ref.filter(F.col("incident_zip").isNotNull()).select(*LOCATION_KEYS, "latitude", "longitude")
    keyed = assign_surrogate_keys(rows, [F.col(k).asc_nulls_last() for k in LOCATION_KEYS], "location_sk")
    out = keyed.withColumn("effective_timestamp", F.lit(effective_ts).cast("timestamp"))
    return schemas.conform(out, schemas.DIM_LOCATION)


def dim_status(status_ref: DataFrame, effective_ts: _dt.datetime) -> DataFrame:
    """One row per status, flag and group copied, keyed in status order."""
    rows = status_ref.filter(F.col("status_name").isNotNull()).select("status_name", "status_group", "is_closed_status")
    keyed = assign_surrogate_keys(rows, [F.col("status_name").asc()], "status_sk")
    out = keyed.withColumn("effective_timestamp", F.lit(effective_ts).cast("timestamp"))
    return schemas.conform(out, schemas.DIM_STATUS)
