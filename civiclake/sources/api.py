"""Paged API extracts: walk stored page fetches the way the paging client reads them.

A run fetches ``$offset`` = 0, limit, 2*limit ... and stops after a short or
empty page, after the page cap, or when a page is missing.  Failed fetches
(non-200) are followed by retries, so only the latest 200 response of each
offset counts.  All of this is page-level metadata work: one small window per
run over at most a handful of rows, never over the records themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.jsontext import split_json_array
from civiclake.settings import MAX_API_PAGES

STOP_NOT_A_LIST = "not_a_list"
STOP_EMPTY = "empty_page"
STOP_SHORT = "short_page"
STOP_CAP = "page_cap"
STOP_MISSING = "missing_page"


def latest_ok_pages(api_pages: DataFrame) -> DataFrame:
    """The latest 200 response per (run, offset), with its elements and page index."""
    ok = api_pages.filter(F.col("http_status") == 200).select(
        "run_id", "page_offset", "page_limit", "fetched_at", "body"
    )
    latest = Window.partitionBy("run_id", "page_offset").orderBy(F.desc("fetched_at"), F.desc("body"))
    pages = ok.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1).drop("_rn")
    pages = pages.withColumn("elements", split_json_array(F.col("body"))).drop("body")
    aligned = (F.col("page_limit") > 0) & (F.pmod(F.col("page_offset"), F.col("page_limit")) == 0)
    return pages.withColumn(
        "page_index",
        F.when(aligned & (F.col("page_offset") >= 0), (F.col("page_offset") / F.col("page_limit")).cast("int")),
    ).withColumn("element_count", F.when(F.col("elements").isNotNull(), F.size("elements")))


def walk_pages(api_pages: DataFrame, max_pages: int = MAX_API_PAGES) -> DataFrame:
    """Pages each run walks, in order, with their elements.

    Page k is walked when pages 0..k-1 were walked and full, page k has a 200
    response, and k is below the page cap.  Columns: run_id, page_index,
    page_offset, page_limit, fetched_at, elements, element_count, is_list,
    run_rejected (some walked page of the run is not a list) and
    records_before (elements on the run's earlier walked pages).
    """
    pages = latest_ok_pages(api_pages).filter(F.col("page_index").isNotNull() & (F.col("page_index") < max_pages))
    order = Window.partitionBy("run_id").orderBy("page_index")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    stops_here = F.col("elements").isNull() | (F.col("element_count") < F.col("page_limit"))
    walked = (
        pages.withColumn("_contiguous", F.col("page_index") == F.row_number().over(order) - 1)
        .withColumn("_stops", stops_here.cast("int"))
        .withColumn("_stopped_before", F.coalesce(F.sum("_stops").over(before), F.lit(0)))
        .withColumn("_gap_before", F.coalesce(F.sum((~F.col("_contiguous")).cast("int")).over(before), F.lit(0)))
        .filter(F.col("_contiguous") & (F.col("_stopped_before") == 0) & (F.col("_gap_before") == 0))
    )
    run = Window.partitionBy("run_id")
    return walked.select(
        "run_id",
        "page_index",
        "page_offset",
        "page_limit",
        "fetched_at",
        "elements",
        "element_count",
        F.col("elements").isNotNull().alias("is_list"),
        (F.max(F.col("elements").isNull().cast("int")).over(run) > 0).alias("run_rejected"),
        F.coalesce(F.sum("element_count").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "records_before"
        ),
    )


def run_outcomes(api_pages: DataFrame, max_pages: int = MAX_API_PAGES) -> DataFrame:
    """One row per run: fetch counts, pages walked, records returned and why paging stopped."""
    fetches = api_pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("http_status") != 200).alias("failed_fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    walked = walk_pages(api_pages, max_pages).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("pages_walked"),
        F.coalesce(F.sum("element_count"), F.lit(0)).cast("long").alias("records_returned"),
        F.count_if(~F.col("is_list")).alias("_not_lists"),
        F.max(F.struct("page_index", "element_count", "page_limit")).alias("_last"),
    )
    runs = fetches.join(walked, "run_id", "left")
    last_n = F.col("_last.element_count")
    reason = (
        F.when(F.coalesce(F.col("_not_lists"), F.lit(0)) > 0, F.lit(STOP_NOT_A_LIST))
        .when(last_n == 0, F.lit(STOP_EMPTY))
        .when(last_n < F.col("_last.page_limit"), F.lit(STOP_SHORT))
        .when(F.coalesce(F.col("pages_walked"), F.lit(0)) >= max_pages, F.lit(STOP_CAP))
        .otherwise(F.lit(STOP_MISSING))
    )
    return runs.select(
        "run_id",
        F.col("fetches").cast("long").alias("fetches"),
        F.col("failed_fetches").cast("long").alias("failed_fetches"),
        F.coalesce("pages_walked", F.lit(0)).cast("int").alias("pages_walked"),
        F.coalesce("records_returned", F.lit(0)).cast("long").alias("records_returned"),
        reason.alias("stop_reason"),
        reason.isin(STOP_SHORT, STOP_EMPTY).alias("run_ok"),
        "first_fetched_at",
    )


def api_records(api_pages: DataFrame, max_pages: int = MAX_API_PAGES) -> DataFrame:
    """Every record of the walked pages of runs whose pages were all lists.

    Columns: run_id, page_index, position (0-based in the page), line_number
    (1-based in the run, page then array order), record (exact element text),
    pulled_at (the page's fetch time).  A record fetched twice gives two rows.
    """
    return records_of_walk(walk_pages(api_pages, max_pages))


def records_of_walk(walked: DataFrame) -> DataFrame:
    """The records of walked pages (from :func:`walk_pages`) of runs that were not rejected."""
    good = walked.filter(~F.col("run_rejected"))
    exploded = good.select(
        "run_id", "page_index", "records_before", F.col("fetched_at").alias("pulled_at"), F.posexplode("elements")
    )
    return exploded.select(
        "run_id",
        "page_index",
        F.col("pos").alias("position"),
        (F.col("records_before") + F.col("pos") + 1).cast("int").alias("line_number"),
        F.col("col").alias("record"),
        "pulled_at",
    )


# Reference SQL (DuckDB, raw tables as views) stating the page audit: the
# latest 200 response per offset, pages walked while contiguous and full,
# and the reason paging stopped.
API_PAGE_AUDIT_SQL = """
WITH ok AS (
  SELECT run_id, page_offset, page_limit, body,
         row_number() OVER (PARTITION BY run_id, page_offset ORDER BY fetched_at DESC, body DESC) AS rn
  FROM api_pages WHERE http_status = 200
), pages AS (
  SELECT run_id, page_limit,
         CASE WHEN page_limit > 0 AND page_offset >= 0 AND page_offset % page_limit = 0 THEN page_offset // page_limit END AS k,
         CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN json_array_length(TRY_CAST(body AS JSON)) END AS n
  FROM ok WHERE rn = 1
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY k) - 1 AS pos,
         coalesce(sum(CASE WHEN n IS NULL OR n < page_limit THEN 1 ELSE 0 END)
                  OVER (PARTITION BY run_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stopped_before
  FROM pages WHERE k IS NOT NULL AND k < 10
), walked AS (
  SELECT * FROM ordered WHERE k = pos AND stopped_before = 0
), walk AS (
  SELECT run_id, count(*) AS pages_walked, coalesce(sum(n), 0) AS records_returned,
         count(*) FILTER (WHERE n IS NULL) AS not_lists, arg_max(n, k) AS last_n, arg_max(page_limit, k) AS last_limit
  FROM walked GROUP BY run_id
), runs AS (
  SELECT run_id, count(*) AS fetches, count(*) FILTER (WHERE http_status <> 200) AS failed_fetches
  FROM api_pages GROUP BY run_id
), reasons AS (
  SELECT runs.run_id, runs.fetches, runs.failed_fetches, coalesce(walk.pages_walked, 0) AS pages_walked,
         coalesce(walk.records_returned, 0) AS records_returned,
         CASE WHEN coalesce(walk.not_lists, 0) > 0 THEN 'not_a_list'
              WHEN walk.last_n = 0 THEN 'empty_page'
              WHEN walk.last_n < walk.last_limit THEN 'short_page'
              WHEN coalesce(walk.pages_walked, 0) >= 10 THEN 'page_cap'
              ELSE 'missing_page' END AS stop_reason
  FROM runs LEFT JOIN walk ON runs.run_id = walk.run_id
)
SELECT run_id, fetches::BIGINT AS fetches, failed_fetches::BIGINT AS failed_fetches, pages_walked::INT AS pages_walked,
       records_returned::BIGINT AS records_returned, stop_reason, stop_reason IN ('short_page', 'empty_page') AS run_ok
FROM reasons
"""
