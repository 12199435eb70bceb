"""Merging: what new record versions change in silver, and what that changes in the gold marts.

A delta holds the silver rows that a merge adds (sign 1) and those that they
replace (sign -1).  Marts are kept as sums per group, so a delta updates them
without reading silver again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import schemas
from civiclake.operators import marts as M

#: Sums of the three marts: the mart's name, its group, and what is added up over the group's requests.
MART_GROUP = ("mart", "created_date", "agency_code", "complaint_type", "status_name")
MART_SUMS = ("requests", "hundredths", "timed")


def _version(prefix: str = "") -> Column:
    """What makes one version of a request later than another."""
    return F.struct(*[F.col(prefix + c) for c in ("updated_at", "closed_at", "created_at", "record_hash")])


def _key() -> list[Column]:
    """A row's request, or its payload when it names none."""
    return [F.col("request_id").alias("_id"), F.when(F.col("request_id").isNull(), F.col("record_hash")).alias("_hash")]


def _same_key(a: DataFrame, b: DataFrame) -> Column:
    return a["_id"].eqNullSafe(b["_id"]) & a["_hash"].eqNullSafe(b["_hash"])


def held_versions(silver: DataFrame, incoming: DataFrame) -> DataFrame:
    """Silver's rows of the requests that ``incoming`` (one version of each) brings, with ``is_older``."""
    new = incoming.select(*_key(), _version().alias("_new"))
    own = silver.select("*", *_key())
    return own.join(new, _same_key(own, new)).select(*silver.columns, (_version() < F.col("_new")).alias("is_older"))


def silver_delta(incoming: DataFrame, held: DataFrame) -> DataFrame:
    """The delta of a merge: silver columns, sign and change.

    ``change`` tells of an added row whether it is ``inserted`` or ``updated``.
    A version that is not later than the one silver holds changes nothing.
    """
    own, old = incoming.select("*", *_key()), held.select(*_key(), "is_older")
    added = own.join(old, _same_key(own, old), "left").where("is_older IS NULL OR is_older")
    change = F.when(F.col("is_older"), "updated").otherwise("inserted")
    added = added.select(*incoming.columns, F.lit(1).alias("sign"), change.alias("change"))
    gone = held.where("is_older").select(*incoming.columns, F.lit(-1).alias("sign"), F.lit(None).cast("string").alias("change"))
    return added.unionByName(gone)


def mart_sums(rows: DataFrame, snapshot_day: _dt.date) -> DataFrame:
    """Sums per mart group over silver rows with a ``sign``; each request counts in up to three marts."""
    none, zero = F.lit(None).cast("string"), F.lit(0).cast("long")
    timed = F.coalesce(F.col("resolution_time_hours") >= 0, F.lit(False))
    agency, kind, status = M.label("agency_code"), M.label("complaint_type"), M.label("status_name")

    def entry(mart: str, *values: Column) -> Column:
        return F.struct(F.lit(mart).alias("mart"), *[v.alias(c) for v, c in zip(values, (*MART_GROUP[1:], *MART_SUMS[1:]))])

    no_day = F.lit(None).cast("date")
    entries = F.array(
        F.when(F.col("created_date").isNotNull(), entry("request_volume_daily", F.col("created_date"), none, none, none, zero, zero)),
        F.when(F.col("is_closed"), entry("service_performance", no_day, agency, kind, none, F.when(timed, M.hours_in_hundredths()).otherwise(zero), timed.cast("long"))),
        F.when(M.is_open_as_of(snapshot_day), entry("backlog_snapshot", no_day, agency, none, status, zero, zero)),
    )
    one = rows.select("sign", F.inline(F.array_compact(entries)))
    return one.groupBy(*MART_GROUP).agg(F.sum("sign").alias("requests"), *[F.sum(F.col("sign") * F.col(c)).alias(c) for c in MART_SUMS[1:]])


def add_sums(sums: DataFrame, change: DataFrame) -> DataFrame:
    """The sums after a change; groups without requests leave their mart."""
    return sums.unionByName(change).groupBy(*MART_GROUP).agg(*[F.sum(c).alias(c) for c in MART_SUMS]).where("requests > 0")


def _mean_hours(prefix: str = "") -> Column:
    return F.when(F.col("mart") == "service_performance", M.half_up_mean_hours(F.col(f"{prefix}hundredths"), F.col(f"{prefix}timed")))


def changed_groups(sums: DataFrame, change: DataFrame) -> DataFrame:
    """Mart groups whose figures a change moves, with count and mean hours before and after."""
    old = sums.select(*[F.col(c).alias(f"_{c}") for c in MART_GROUP], *[F.col(c).alias(f"old_{c}") for c in MART_SUMS])
    same = [change[c].eqNullSafe(old[f"_{c}"]) for c in MART_GROUP]
    both = change.join(old, same, "left").na.fill(0, [f"old_{c}" for c in MART_SUMS])
    both = both.select(*MART_GROUP, *[f"old_{c}" for c in MART_SUMS], *[(F.col(c) + F.col(f"old_{c}")).alias(c) for c in MART_SUMS])
    found = both.select(*MART_GROUP, F.col("old_requests").alias("count_before"), F.col("requests").alias("count_after"), _mean_hours("old_").alias("hours_before"), _mean_hours().alias("hours_after"))
    return found.where((F.col("count_before") != F.col("count_after")) | ~F.col("hours_before").eqNullSafe(F.col("hours_after")))


def marts_of_sums(sums: DataFrame, snapshot_day: _dt.date) -> dict[str, DataFrame]:
    """The three marts, by table name."""

    def mart(name: str, count: str, schema) -> DataFrame:
        rows = sums.where(F.col("mart") == name).select("*", F.col("requests").alias(count), _mean_hours().alias("avg_resolution_time_hours"), F.lit(snapshot_day).alias("snapshot_date"))
        return schemas.conform(rows, schema)

    return {
        "gold.mart_request_volume_daily": mart("request_volume_daily", "request_count", schemas.MART_REQUEST_VOLUME_DAILY),
        "gold.mart_service_performance": mart("service_performance", "closed_requests", schemas.MART_SERVICE_PERFORMANCE),
        "gold.mart_backlog_snapshot": mart("backlog_snapshot", "open_request_count", schemas.MART_BACKLOG_SNAPSHOT),
    }
