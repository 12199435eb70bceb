"""Extraction cursor state: a small append-only table of (column_name, value, updated_at).

The cursor is a batch high-water mark on a source time field, not an
event-time watermark.  Only values that follow the source time grammar count,
so junk text can never win, and a new value never moves the cursor back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake import schemas
from civiclake.functions.text import trim_unicode
from civiclake.functions.times import is_usable_time, parse_utc_time

CURSOR_FIELD = "created_date"


def format_state_time(ts: _dt.datetime) -> str:
    """ISO text with an explicit +00:00 offset, the form the state table stores."""
    return ts.astimezone(_dt.timezone.utc).isoformat()


def current_cursor(cursor_log: DataFrame, column_name: str = CURSOR_FIELD) -> DataFrame:
    """The stored cursor: the usable row with the latest ``updated_at`` (ties: greater value).

    Zero rows mean a first run.  Value and update time are returned as stored.
    """
    usable = cursor_log.filter((F.col("column_name") == F.lit(column_name)) & is_usable_time("value"))
    best = usable.agg(
        F.max(F.struct(parse_utc_time("updated_at").alias("at"), F.col("value"), F.col("updated_at"))).alias("w")
    )
    return best.filter(F.col("w").isNotNull()).select(
        F.lit(column_name).alias("column_name"), F.col("w.value").alias("value"), F.col("w.updated_at").alias("updated_at")
    )


def read_cursor_value(cursor_log: DataFrame, column_name: str = CURSOR_FIELD) -> str | None:
    """The cursor value as a driver-side scalar (one row at most), or None on a first run."""
    rows = current_cursor(cursor_log, column_name).select("value").take(1)
    return rows[0]["value"] if rows else None


def next_cursor(
    kept_values: DataFrame,
    current_value: str | None,
    updated_at: _dt.datetime,
    column_name: str = CURSOR_FIELD,
) -> DataFrame:
    """The cursor row to store after an ingest; it never moves back.

    ``kept_values`` has one ``value`` column: the cursor field of each record
    the ingest kept.  The winner is the greatest instant among usable values
    and the current cursor; equal instants go to the greater text.
    """
    spark = kept_values.sparkSession
    candidates = kept_values.select(trim_unicode("value").alias("value"))
    if current_value is not None:
        candidates = candidates.unionByName(spark.createDataFrame([(current_value,)], "value string"))
    best = candidates.filter(is_usable_time("value")).agg(
        F.max(F.struct(parse_utc_time("value").alias("at"), F.col("value"))).alias("w")
    )
    return best.filter(F.col("w").isNotNull()).select(
        F.lit(column_name).alias("column_name"),
        F.col("w.value").alias("value"),
        F.lit(format_state_time(updated_at)).alias("updated_at"),
    )


def cursor_audit(cursor_log: DataFrame, column_name: str = CURSOR_FIELD) -> DataFrame:
    """Each stored cursor row with whether it is usable and whether it moved the cursor back.

    A usable value moved back when its instant is earlier than the greatest
    usable value among rows written strictly earlier.  The history holds one
    row per run, so one ordered window over it stays small.
    """
    rows = cursor_log.filter(F.col("column_name") == F.lit(column_name)).select(
        "updated_at",
        "value",
        is_usable_time("value").alias("usable"),
        F.unix_micros(parse_utc_time("updated_at")).alias("_written"),
        F.unix_micros(parse_utc_time("value")).alias("_at"),
    )
    earlier = Window.orderBy("_written").rangeBetween(Window.unboundedPreceding, -1)
    prior_max = F.max(F.when(F.col("usable"), F.col("_at"))).over(earlier)
    return rows.select(
        "updated_at",
        "value",
        "usable",
        F.coalesce(F.col("usable") & (F.col("_at") < prior_max), F.lit(False)).alias("moved_back"),
        "_written",
    ).orderBy("_written", "value").drop("_written")


def empty_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.CURSOR_STATE)


# Reference SQL (DuckDB, raw tables as views): the stored cursor.  A usable
# value follows the time grammar and names a real instant.
CURRENT_CURSOR_SQL = r"""
WITH usable AS (
  SELECT column_name, value, updated_at,
         try_cast(replace(regexp_replace(trim(updated_at), ' ', 'T'), 'Z', '+00:00') AS TIMESTAMPTZ) AS written
  FROM cursor_log
  WHERE column_name = 'created_date'
    AND regexp_full_match(trim(value), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
    AND try_cast(CASE WHEN regexp_matches(trim(value), '(Z|[+-]\d{2}:\d{2})$') THEN trim(value)
                      ELSE trim(value) || '+00:00' END AS TIMESTAMPTZ) IS NOT NULL
)
SELECT column_name, value, updated_at FROM usable
ORDER BY written DESC NULLS LAST, value DESC LIMIT 1
"""

# Reference SQL (DuckDB): each created_date cursor row, whether it is usable,
# and whether it moved the cursor back against rows written strictly earlier.
CURSOR_AUDIT_SQL = r"""
WITH history AS (
  SELECT updated_at, value,
         regexp_full_match(coalesce(trim(value), ''), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
           AND try_cast(CASE WHEN regexp_matches(trim(value), '(Z|[+-]\d{2}:\d{2})$') THEN trim(value)
                             ELSE trim(value) || '+00:00' END AS TIMESTAMPTZ) IS NOT NULL AS usable,
         epoch_us(try_cast(replace(regexp_replace(trim(updated_at), ' ', 'T'), 'Z', '+00:00') AS TIMESTAMPTZ)) AS written,
         epoch_us(try_cast(CASE WHEN regexp_matches(trim(value), '(Z|[+-]\d{2}:\d{2})$') THEN trim(value)
                                ELSE trim(value) || '+00:00' END AS TIMESTAMPTZ)) AS value_us
  FROM cursor_log WHERE column_name = 'created_date'
)
SELECT updated_at, value, coalesce(usable, false) AS usable,
       coalesce(usable AND value_us < (SELECT max(p.value_us) FROM history p WHERE p.usable AND p.written < history.written), false) AS moved_back
FROM history
"""
