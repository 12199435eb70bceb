"""Request version history: every deduplicated version in time order, transitions, reopenings,
and the slowly changing agency dimension."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.dimensions import assign_surrogate_keys
from civiclake.operators.marts import label
from civiclake.operators.measures import count_per_day
from civiclake.operators.silver import is_closed_expr
from civiclake.settings import NO_STATUS_LABEL


def status_history(parsed: DataFrame) -> DataFrame:
    """Every version of each keyed request, numbered 1..k in time order.

    Order: ``updated_at``, then ``closed_at``, then ``created_at`` (nulls
    first for each), then ``record_hash``, so the last version is the one
    the latest-version rule keeps.  Numbering uses range partitions with
    per-request offsets, so a request with a huge number of versions is
    never sorted in one task.
    """
    keyed = parsed.filter(F.col("request_id").isNotNull()).select(
        "request_id",
        "record_hash",
        F.col("f_status").alias("status_name"),
        "updated_at",
        "closed_at",
        "created_at",
    )
    order = [
        F.col("updated_at").asc_nulls_first(),
        F.col("closed_at").asc_nulls_first(),
        F.col("created_at").asc_nulls_first(),
        F.col("record_hash").asc_nulls_first(),
    ]
    versions = assign_surrogate_keys(keyed, order, "version_number", partition_by=("request_id",), total="_k")
    return versions.select(
        "request_id",
        "version_number",
        "record_hash",
        "status_name",
        "updated_at",
        "closed_at",
        (F.col("version_number") == F.col("_k")).alias("is_latest"),
        "created_at",
    )


def consecutive_versions(history: DataFrame) -> DataFrame:
    """Pairs of versions (n, n+1) of the same request, as an equi-join on (id, number).

    Joining on both columns spreads a request with many versions over many
    tasks, which a window over the request could not.
    """
    cur = history.select("request_id", "version_number", "status_name")
    nxt = history.select(
        F.col("request_id").alias("_nid"),
        (F.col("version_number") - 1).alias("_nv"),
        F.col("status_name").alias("_next_status"),
    )
    return cur.join(nxt, (cur["request_id"] == nxt["_nid"]) & (cur["version_number"] == nxt["_nv"])).drop("_nid", "_nv")


def status_transition_counts(history: DataFrame) -> DataFrame:
    """Status changes between consecutive versions, counted per (from, to) pair."""
    pairs = consecutive_versions(history)
    changed = pairs.filter(~F.col("status_name").eqNullSafe(F.col("_next_status")))
    return changed.groupBy(
        F.coalesce("status_name", F.lit(NO_STATUS_LABEL)).alias("from_status"),
        F.coalesce("_next_status", F.lit(NO_STATUS_LABEL)).alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("request_id").alias("requests"))


def reopened_requests(history: DataFrame) -> DataFrame:
    """Requests with a closed version followed later by a not-closed one.

    ``first_reopened_version`` is the least not-closed version after the
    first closed one; computed with one aggregation per request.
    """
    closed = is_closed_expr(F.col("closed_at"), F.col("status_name"))
    flagged = history.select("request_id", "version_number", closed.alias("_closed"))
    first_closed = flagged.groupBy("request_id").agg(
        F.min(F.when(F.col("_closed"), F.col("version_number"))).alias("_first_closed"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )
    joined = flagged.join(first_closed, "request_id")
    reopened = joined.filter(
        (~F.col("_closed")) & F.col("_first_closed").isNotNull() & (F.col("version_number") > F.col("_first_closed"))
    )
    return reopened.groupBy("request_id", "versions").agg(
        F.min("version_number").cast("int").alias("first_reopened_version")
    ).select("request_id", "first_reopened_version", "versions")


def backlog_status_history(history: DataFrame, requests: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Open requests per day, agency and the status in force on that day, from ``start`` to ``end``.

    A version takes effect on the day of its update, else closure, else
    creation; on any day, the highest version in effect is in force.  A request
    is open from its creation until a closed version is in force, and again
    once an open one follows.  Its creation date and agency are those of its
    row in ``requests``.  Versions are first reduced to the highest of each day,
    so a request has no more rows than the period has days.
    """
    effective = F.to_date(F.coalesce("updated_at", "closed_at", "created_at"))
    is_open = ~is_closed_expr(F.col("closed_at"), F.col("status_name"))
    state = F.struct("version_number", is_open.alias("is_open"), "status_name")
    changes = history.where(effective <= F.lit(end)).groupBy("request_id", F.greatest(effective, F.lit(start)).alias("day")).agg(F.max(state).alias("state"))
    known = requests.where(F.col("request_id").isNotNull() & (F.col("created_date") <= F.lit(end))).select(
        "request_id", "agency_code", F.greatest("created_date", F.lit(start)).alias("_first")
    )
    unversioned = F.struct(F.lit(0).alias("version_number"), F.lit(True).alias("is_open"), F.lit(None).cast("string").alias("status_name"))
    days = known.select("*", F.col("_first").alias("day"), unversioned.alias("state")).unionByName(
        known.join(changes, "request_id").select(*known.columns, F.greatest("day", "_first").alias("day"), "state")
    )
    winners = days.groupBy("request_id", "agency_code", "day").agg(F.max("state").alias("state"))
    by_day = Window.partitionBy("request_id").orderBy("day")
    in_force = winners.select(
        "agency_code",
        F.max("state").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("state"),
        F.col("day").alias("_from"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(end)).alias("_to"),
    )
    spans = in_force.where("state.is_open").select(F.col("state.status_name").alias("status_name"), "agency_code", "_from", "_to")
    return count_per_day(spans.withColumns({c: label(c) for c in ("status_name", "agency_code")}), ("status_name", "agency_code"), end)


def dim_agency_history(agency_ref: DataFrame) -> DataFrame:
    """Validity periods of each agency name from when it was first seen (type-2 style).

    Rows of one code are ordered by first-seen date, then name (nulls last);
    a row is valid until the next row starts, and the last row is current.
    """
    rows = agency_ref.filter(F.col("first_seen_created_date").isNotNull()).select(
        "agency_code", "agency_name", F.col("first_seen_created_date").alias("valid_from")
    )
    order = Window.partitionBy("agency_code").orderBy(
        F.col("valid_from").asc(), F.col("agency_name").asc_nulls_last()
    )
    with_next = rows.withColumn("valid_to", F.lead("valid_from").over(order))
    return with_next.select(
        "agency_code", "agency_name", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )
