"""Gold fact: one row per silver request with date keys and dimension surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake import schemas
from civiclake.functions.times import date_key
from civiclake.operators.dimensions import LOCATION_KEYS


def lookup_surrogate_key(df: DataFrame, dim: DataFrame, keys: tuple[str, ...], sk: str) -> DataFrame:
    """Left lookup of ``sk`` on null-safe equal ``keys``; 0 when nothing matches.

    Dimension keys are unique, so the row count never changes.  Spark plans a
    sort-merge join and adaptive execution turns it into a broadcast join once
    the dimension's measured size is under the broadcast threshold, so the
    broadcast side is size-checked at run time and large dimensions still work.
    """
    renamed = dim.select(*[F.col(k).alias(f"_d_{k}") for k in keys], F.col(sk).alias(f"_d_{sk}"))
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_d_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "left")
    return joined.withColumn(sk, F.coalesce(F.col(f"_d_{sk}"), F.lit(0)).cast("int")).drop(
        *[f"_d_{k}" for k in keys], f"_d_{sk}"
    )


def fact_service_requests(
    silver: DataFrame,
    dim_agency: DataFrame,
    dim_complaint_type: DataFrame,
    dim_location: DataFrame,
    dim_status: DataFrame,
) -> DataFrame:
    """The 26-column request-grain fact."""
    base = silver.select(
        *[c for c in silver.columns if c in {f.name for f in schemas.FACT.fields}],
        date_key("created_date").alias("created_date_key"),
        date_key("closed_date").alias("closed_date_key"),
    )
    base = lookup_surrogate_key(base, dim_agency, ("agency_code",), "agency_sk")
    base = lookup_surrogate_key(base, dim_complaint_type, ("complaint_type", "descriptor"), "complaint_type_sk")
    base = lookup_surrogate_key(base, dim_location, LOCATION_KEYS, "location_sk")
    base = lookup_surrogate_key(base, dim_status, ("status_name",), "status_sk")
    return schemas.conform(base, schemas.FACT)
