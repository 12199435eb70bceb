"""Report measures over the marts and the fact: periods, rankings, backlog views and trends.

Averages are never re-averaged: roll-ups go back to numerators and
denominators, or to the fact.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.times import floor_div
from civiclake.operators.marts import label, open_as_of

_GRAINS = {"day": "day", "week": "week", "month": "month"}


def period_start(c: Column, grain: str) -> Column:
    """First day of the period holding date ``c``; weeks start on Monday."""
    if grain not in _GRAINS:
        raise ValueError(f"unknown grain {grain!r}; use day, week or month")
    return F.to_date(F.date_trunc(_GRAINS[grain], c.cast("timestamp")))


def period_request_volume(volume: DataFrame, start: _dt.date, end: _dt.date, grain: str = "week") -> DataFrame:
    """Request volume between two dates (inclusive) summed per period of the grain."""
    rows = volume.filter(F.col("created_date").between(F.lit(start), F.lit(end)))
    return (
        rows.groupBy(period_start(F.col("created_date"), grain).alias("period_start"))
        .agg(F.sum("request_count").cast("long").alias("request_count"))
        .orderBy("period_start")
    )


def volume_period_over_period(volume: DataFrame) -> DataFrame:
    """Each calendar month's volume against the immediately preceding month's.

    The previous month is found by an equi-join on the month start, so gaps
    are never bridged and no window over the whole history is needed.
    """
    monthly = volume.groupBy(period_start(F.col("created_date"), "month").alias("period_start")).agg(
        F.sum("request_count").cast("long").alias("request_count")
    )
    prev = monthly.select(
        F.add_months(F.col("period_start"), 1).alias("_next"), F.col("request_count").alias("previous_count")
    )
    joined = monthly.join(prev, monthly["period_start"] == prev["_next"], "left").drop("_next")
    change = F.col("request_count") - F.col("previous_count")
    return joined.select(
        "period_start",
        "request_count",
        "previous_count",
        change.alias("change"),
        F.try_divide(change.cast("double"), F.col("previous_count").cast("double")).alias("change_ratio"),
    ).orderBy("period_start")


def top_closed_requests(performance: DataFrame, n: int = 5, by: tuple[str, ...] = ("agency_code",)) -> DataFrame:
    """Top ``n`` groups by summed closed requests; ties go to the smaller key."""
    totals = performance.groupBy(*by).agg(F.sum("closed_requests").cast("long").alias("total_closed"))
    ranked = totals.orderBy(F.col("total_closed").desc(), *[F.col(k).asc() for k in by]).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_closed").desc(), *[F.col(k).asc() for k in by]))
    return ranked.select(rank.cast("int").alias("rank"), *by, "total_closed")


def slowest_groups(performance: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` mart groups with the highest average hours (nulls last), at mart grain."""
    order = [
        F.col("avg_resolution_time_hours").desc_nulls_last(),
        F.col("agency_code").asc(),
        F.col("complaint_type").asc(),
    ]
    top = performance.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "agency_code",
        "complaint_type",
        "closed_requests",
        "avg_resolution_time_hours",
    )


def open_backlog_breakdown(backlog: DataFrame, day: _dt.date) -> DataFrame:
    """Total, per-status and per-agency open requests of one snapshot, as grouping sets."""
    snap = backlog.filter(F.col("snapshot_date") == F.lit(day))
    sets = snap.groupingSets([[], ["status_name"], ["agency_code"]], "status_name", "agency_code").agg(
        F.sum("open_request_count").cast("long").alias("open_requests"),
        F.grouping_id("status_name", "agency_code").alias("_gid"),
    )
    level = F.when(F.col("_gid") == 3, F.lit("total")).when(F.col("_gid") == 1, F.lit("status")).otherwise(F.lit("agency"))
    return sets.select(
        level.alias("level"), "status_name", "agency_code", F.coalesce("open_requests", F.lit(0)).alias("open_requests")
    )


def borough_volume_mart(fact: DataFrame) -> DataFrame:
    """Requests created and closed per day and normalized borough."""
    return fact.filter(F.col("created_date").isNotNull()).groupBy("created_date", "borough").agg(
        F.count(F.lit(1)).alias("request_count"), F.count_if(F.col("is_closed")).alias("closed_count")
    )


def overdue_backlog(fact: DataFrame) -> DataFrame:
    """Overdue open requests per agency with the oldest missed due date."""
    return fact.filter(F.col("is_overdue")).groupBy(label("agency_code").alias("agency_code")).agg(
        F.count(F.lit(1)).alias("overdue_requests"), F.min("due_date").alias("oldest_due_date")
    )


def sla_attainment(fact: DataFrame) -> DataFrame:
    """Share of closed requests with a due date that closed by it, per agency and creation month."""
    rows = fact.filter(
        F.col("is_closed")
        & F.col("created_date").isNotNull()
        & F.col("closed_at").isNotNull()
        & F.col("due_date").isNotNull()
        & (F.col("closed_at") >= F.col("created_at"))
    )
    agg = rows.groupBy(
        label("agency_code").alias("agency_code"), period_start(F.col("created_date"), "month").alias("month_start")
    ).agg(F.count(F.lit(1)).alias("with_due"), F.count_if(F.col("closed_at") <= F.col("due_date")).alias("met"))
    return agg.withColumn("attainment", F.col("met").cast("double") / F.col("with_due").cast("double"))


def _timed_closed(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("is_closed") & F.col("resolution_time_hours").isNotNull())


def resolution_time_percentiles(fact: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of resolution hours per agency.

    Requests are first counted per agency and hours value, so that the running
    count behind the ranks passes over distinct values, not over requests.
    """
    counts = _timed_closed(fact).groupBy(label("agency_code").alias("agency_code"), "resolution_time_hours").agg(F.count("*").alias("_rows"))
    agency = Window.partitionBy("agency_code")
    ranked = counts.withColumns({"_n": F.sum("_rows").over(agency), "_upto": F.sum("_rows").over(agency.orderBy("resolution_time_hours"))})

    def at_rank(rank) -> Column:
        return F.min(F.when(F.col("_upto") >= rank, F.col("resolution_time_hours")))

    return ranked.groupBy("agency_code").agg(
        F.first("_n").alias("timed_requests"),
        at_rank(floor_div(F.col("_n") + 1, 2)).alias("p50_hours"),
        at_rank(floor_div(F.col("_n") * 9 + 9, 10)).alias("p90_hours"),
    )


def approx_resolution_percentiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per agency and complaint type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregate is partial on the map side.  With ``accuracy`` a the rank error
    is at most n / a, within one percent of n for the default.  The returned
    value is always one of the group's own values.
    """
    rows = _timed_closed(fact)
    return rows.groupBy(
        label("agency_code").alias("agency_code"), label("complaint_type").alias("complaint_type")
    ).agg(
        F.count(F.lit(1)).alias("timed_requests"),
        F.percentile_approx("resolution_time_hours", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("resolution_time_hours", 0.9, accuracy).alias("p90_hours"),
    )


def weighted_performance_rollup(fact: DataFrame) -> DataFrame:
    """Agency-level resolution time from numerator and denominator, never from mart averages."""
    timed = F.col("resolution_time_hours") >= 0
    agg = fact.filter(F.col("is_closed")).groupBy(label("agency_code").alias("agency_code")).agg(
        F.count(F.lit(1)).alias("closed_requests"),
        F.count_if(timed).alias("timed_requests"),
        F.sum(F.when(timed, F.col("resolution_time_hours").cast("decimal(20,2)"))).alias("_total"),
    )
    return agg.select(
        "agency_code",
        "closed_requests",
        "timed_requests",
        F.col("_total").cast("double").alias("total_resolution_hours"),
        F.when(F.col("timed_requests") > 0, F.col("_total").cast("double") / F.col("timed_requests").cast("double")).alias(
            "avg_resolution_time_hours"
        ),
    )


def backlog_history(fact: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Open requests per agency for every day from ``start`` to ``end``.

    Instead of re-filtering the fact once per day, each request becomes one
    open interval of days; +1/-1 events are summed per (agency, day) with a
    map-side partial aggregate, a running sum over an agency's event days
    gives its backlog, and each constant stretch is expanded to its days.
    Work grows with requests plus output rows, not requests times days.
    """
    open_from = F.greatest(F.col("created_date"), F.lit(start))
    # Open through the day before closure; closed rows without a close date are never open.
    last_open = F.when(~F.col("is_closed"), F.lit(end)).otherwise(F.date_sub(F.col("closed_date"), 1))
    # least() skips nulls, so keep "never open" explicit.
    open_to = F.when(last_open.isNotNull(), F.least(last_open, F.lit(end)))
    spans = (
        fact.filter(F.col("created_date").isNotNull())
        .select(label("agency_code").alias("agency_code"), open_from.alias("_from"), open_to.alias("_to"))
        .filter(F.col("_to").isNotNull() & (F.col("_from") <= F.col("_to")))
    )
    return count_per_day(spans, ("agency_code",), end)


def count_per_day(spans: DataFrame, keys: tuple[str, ...], end: _dt.date) -> DataFrame:
    """How many spans of days (``_from`` to ``_to``) cover each day up to ``end``, per key; days without any have no row."""
    events = spans.select(*keys, F.col("_from").alias("day"), F.lit(1).alias("delta")).unionByName(
        spans.filter(F.col("_to") < F.lit(end)).select(*keys, F.date_add(F.col("_to"), 1).alias("day"), F.lit(-1).alias("delta"))
    )
    daily = events.groupBy(*keys, "day").agg(F.sum("delta").alias("delta"))
    by_day = Window.partitionBy(*keys).orderBy("day")
    stretches = daily.select(
        *keys,
        "day",
        F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("open_request_count"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(end)).alias("_until"),
    ).filter((F.col("open_request_count") > 0) & (F.col("day") <= F.lit(end)))
    return stretches.select(
        F.explode(F.sequence(F.col("day"), F.col("_until"))).alias("snapshot_date"),
        *keys,
        F.col("open_request_count").cast("long").alias("open_request_count"),
    )


def agency_complaint_trends(fact: DataFrame) -> DataFrame:
    """Weekly counts per agency and complaint type with the previous week's count (0 if none).

    The previous week is an equi-join on (agency, type, week - 7 days).
    """
    weekly = fact.filter(F.col("created_date").isNotNull()).groupBy(
        period_start(F.col("created_date"), "week").alias("week_start"), "agency_code", "complaint_type"
    ).agg(F.count(F.lit(1)).alias("request_count"))
    prev = weekly.select(
        F.date_add(F.col("week_start"), 7).alias("_wk"),
        F.col("agency_code").alias("_ag"),
        F.col("complaint_type").alias("_ct"),
        F.col("request_count").alias("_prev"),
    )
    cond = (
        (weekly["week_start"] == prev["_wk"])
        & weekly["agency_code"].eqNullSafe(prev["_ag"])
        & weekly["complaint_type"].eqNullSafe(prev["_ct"])
    )
    joined = weekly.join(prev, cond, "left")
    previous = F.coalesce(F.col("_prev"), F.lit(0)).cast("long")
    return joined.select(
        "week_start",
        "agency_code",
        "complaint_type",
        "request_count",
        previous.alias("previous_week_count"),
        (F.col("request_count") - previous).alias("change"),
    )


def top_complaints_per_borough(fact: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent complaint types per borough; ties go to the smaller type.

    Counting first leaves one row per (borough, type), so the ranking window
    only sees distinct pairs.
    """
    counts = fact.filter(F.col("borough").isNotNull() & F.col("complaint_type").isNotNull()).groupBy(
        "borough", "complaint_type"
    ).agg(F.count(F.lit(1)).alias("request_count"))
    rank = F.row_number().over(
        Window.partitionBy("borough").orderBy(F.col("request_count").desc(), F.col("complaint_type").asc())
    )
    return (
        counts.withColumn("rank", rank.cast("int"))
        .filter(F.col("rank") <= n)
        .select("borough", "rank", "complaint_type", "request_count")
    )


def channel_mix(fact: DataFrame) -> DataFrame:
    """Requests per intake channel and creation month, with each channel's share of the month."""
    counts = fact.filter(F.col("created_date").isNotNull()).groupBy(
        period_start(F.col("created_date"), "month").alias("month_start"), "channel_type"
    ).agg(F.count(F.lit(1)).alias("request_count"))
    month_total = F.sum("request_count").over(Window.partitionBy("month_start"))
    return counts.withColumn("share", F.col("request_count").cast("double") / month_total.cast("double"))


def weekday_volume_profile(volume: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Average requests per observed day for each ISO weekday, through the date dimension."""
    joined = volume.join(
        dim_date.select("calendar_date", "day_of_week", "day_name", "is_weekend"),
        volume["created_date"] == dim_date["calendar_date"],
    )
    agg = joined.groupBy("day_of_week", "day_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("days"), F.sum("request_count").cast("long").alias("requests")
    )
    return agg.withColumn("avg_per_day", F.col("requests").cast("double") / F.col("days").cast("double")).orderBy(
        "day_of_week"
    )


def backlog_aging(fact: DataFrame, day: _dt.date) -> DataFrame:
    """Age profile of the open backlog on ``day`` per agency, in day buckets."""
    age = F.datediff(F.lit(day), F.col("created_date"))
    bucket = (
        F.when(age <= 1, F.lit("0-1"))
        .when(age <= 7, F.lit("2-7"))
        .when(age <= 30, F.lit("8-30"))
        .otherwise(F.lit("31+"))
    )
    return open_as_of(fact, day).groupBy(label("agency_code").alias("agency_code"), bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("open_request_count")
    )

