"""Jobs that bring an existing lakehouse up to date instead of rebuilding it."""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake import schemas
from civiclake.operators import bronze as B
from civiclake.operators import merges as G
from civiclake.operators import quality as Q
from civiclake.operators import silver as S
from civiclake.plans.jobs import RAW, SILVER
from civiclake.plans.lakehouse import Lakehouse, use_utc
from civiclake.settings import DEFAULT_CLOCK, MISSING_SOURCE_ID, utc
from civiclake.sources.layers import LayerStore
from civiclake.sources.tables import read_source
from civiclake.sources.workspace import new_run_folder, path_exists

LOG = logging.getLogger("civiclake.updates")

#: Lines that landed before this time make up the existing silver of the reproducible merge.
MERGE_FROM = utc(2024, 6, 1)
#: The same for the marts, which are then updated month by month.
UPDATE_FROM = utc(2024, 4, 1)

SILVER_COLUMNS = [f.name for f in schemas.SILVER.fields]


def _aside(df: DataFrame, label: str) -> DataFrame:
    """A table that a job reads more than once, stored in the run's own folder."""
    path = f"{new_run_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_silver(store: LayerStore, bronze: DataFrame, load_ts: _dt.datetime, announce: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Merge new bronze rows into stored silver; returns the delta (see :mod:`civiclake.operators.merges`).

    Only the creation months that gain, lose or replace a row are written
    again, also the month that a request leaves because its creation time was
    corrected.  Merging the same rows again changes nothing.  Rows that stay
    keep the overdue flag of their own load time.  ``announce`` gets the delta
    before silver is written.
    """
    incoming = _aside(S.clean_requests(bronze, load_ts), "incoming")
    silver = store.read(SILVER)
    held = _aside(G.held_versions(silver, incoming), "held-versions")
    delta = _aside(G.silver_delta(incoming, held), "silver-delta")
    if announce:
        announce(delta)
    touched = [tuple(r) for r in delta.select("created_year", "created_month").distinct().collect()]
    if touched:
        in_month = [F.col("created_year").eqNullSafe(F.lit(y)) & F.col("created_month").eqNullSafe(F.lit(m)) for y, m in touched]
        gone = delta.where("sign = -1").select("request_id", "record_hash")
        kept = silver.where(reduce(lambda a, b: a | b, in_month)).join(gone, ["request_id", "record_hash"], "left_anti")
        merged = kept.select(SILVER_COLUMNS).unionByName(delta.where("sign = 1").select(SILVER_COLUMNS))
        store.replace_partitions(schemas.conform(merged, schemas.SILVER), SILVER, touched)
    return delta


def report_gate(store: LayerStore) -> list:
    """Run the silver gate on the stored table and log its report."""
    report = Q.validate_silver(store.read(SILVER)).collect()
    LOG.info("silver gate: %s", [(r["check"], r["observed"], r["passed"]) for r in report])
    return report


def silver_before(spark: SparkSession, data_dir: str, label: str, before: _dt.datetime) -> tuple[LayerStore, DataFrame]:
    """A store with silver made from all API records and the lines landed before a time, and the lines that came later."""
    use_utc(spark)
    store = LayerStore(spark, new_run_folder(spark, label))
    lines = read_source(spark, data_dir, "request_records")
    old = B.ingest_landed_records(lines.where(F.col("landed_at") < before), DEFAULT_CLOCK.ingest_ts)
    rows = old.unionByName(Lakehouse(spark, data_dir, stage=False).api_bronze)
    store.overwrite(S.clean_requests(rows, DEFAULT_CLOCK.load_ts), SILVER)
    return store, lines.where(F.col("landed_at") >= before)


def merge_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracts that landed since June into silver; one row per request that this adds or changes."""
    store, lines = silver_before(spark, data_dir, "merge", MERGE_FROM)
    delta = merge_silver(store, B.ingest_landed_records(lines, DEFAULT_CLOCK.ingest_ts), DEFAULT_CLOCK.load_ts)
    report_gate(store)
    return delta.where("sign = 1").select("record_hash", "request_id", "change")


# -- marts -----------------------------------------------------------------------------------


def write_marts(store: LayerStore, sums: DataFrame, snapshot_day: _dt.date) -> None:
    for table, mart in G.marts_of_sums(sums, snapshot_day).items():
        store.overwrite(mart, table)


def start_marts(store: LayerStore, snapshot_day: _dt.date) -> DataFrame:
    """Build the marts from stored silver; returns the sums from which :func:`update_marts` goes on."""
    sums = _aside(G.mart_sums(store.read(SILVER).withColumn("sign", F.lit(1)), snapshot_day), "mart-sums")
    write_marts(store, sums, snapshot_day)
    return sums


def update_marts(store: LayerStore, sums: DataFrame, delta: DataFrame, snapshot_day: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Apply a silver delta to the stored marts; returns their new sums and the groups that changed."""
    change = _aside(G.mart_sums(delta, snapshot_day), "mart-delta")
    changed = _aside(G.changed_groups(sums, change), "changed-groups")
    if not changed.isEmpty():
        sums = _aside(G.add_sums(sums, change), "mart-sums")
        write_marts(store, sums, snapshot_day)
    return sums, changed


def update_gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracts since April month by month, updating the marts each time; one row per changed mart group."""
    day = DEFAULT_CLOCK.snapshot_day
    store, lines = silver_before(spark, data_dir, "marts", UPDATE_FROM)
    sums = start_marts(store, day)
    month = F.to_date(F.date_trunc("month", "landed_at"))
    found = None
    for row in lines.select(month.alias("month")).distinct().orderBy("month").collect():
        bronze = B.ingest_landed_records(lines.where(month == row["month"]), DEFAULT_CLOCK.ingest_ts)
        sums, changed = update_marts(store, sums, merge_silver(store, bronze, DEFAULT_CLOCK.load_ts), day)
        own = changed.select(F.lit(row["month"]).alias("landed_month"), "*")
        found = own if found is None else found.unionByName(own)
    if found is None:
        found = G.changed_groups(sums, sums.limit(0)).select(F.lit(None).cast("date").alias("landed_month"), "*")
    return found


# -- batches ---------------------------------------------------------------------------------

BATCH = ["source_system", "file_path"]


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the copies of each record within its batch."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy(*BATCH, "record_hash").orderBy("record_hash")))


def read_ledger(store: LayerStore) -> DataFrame:
    """The batches loaded so far: source_system, file_path, row_count, distinct_records."""
    schema, path = "source_system string, file_path string, row_count long, distinct_records long", f"{store.root}/state/batch_ledger"
    return store.spark.read.schema(schema).parquet(path) if path_exists(store.spark, path) else store.spark.createDataFrame([], schema)


def append_batches(store: LayerStore, rows: DataFrame, enter: bool = True) -> list[tuple[str, str]]:
    """Append bronze rows of whole batches to raw bronze, each batch once; returns the batches that were skipped.

    A batch that the ledger lists is skipped.  Of the others, only the rows
    that raw bronze lacks are appended, so a load that stopped at any point,
    also before its ledger entries, is completed by sending it again.
    ``enter=False`` stops there, before the ledger.
    """
    ledger = read_ledger(store)
    sent = _aside(rows.join(ledger.select(*BATCH, F.lit(True).alias("known")), BATCH, "left"), "sent-batches")
    skipped = [tuple(r) for r in sent.where("known").select(*BATCH).distinct().collect()]
    if skipped:
        LOG.info("batches already loaded: %s", len(skipped))
    new = sent.where("known IS NULL").drop("known")
    if store.exists(RAW):
        stored = store.read(RAW).join(new.select(*BATCH).distinct(), BATCH, "left_semi")
        have = _numbered(stored.select(*BATCH, "record_hash"))
        new = _numbered(new).join(have, [*BATCH, "record_hash", "copy"], "left_anti").drop("copy")
    if not new.isEmpty():
        store.append(B.bronze_columns(new), RAW)
    if enter:
        loaded = store.read(RAW).join(sent.where("known IS NULL").select(*BATCH).distinct(), BATCH, "left_semi") if store.exists(RAW) else new
        entries = loaded.groupBy(*BATCH).agg(F.count("*").alias("row_count"), F.countDistinct("record_hash").alias("distinct_records"))
        entries.write.mode("append").parquet(f"{store.root}/state/batch_ledger")
    return skipped


def ingest_batches_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every landed file and API run twice, the first time stopping before the ledger; returns the ledger."""
    use_utc(spark)
    store = LayerStore(spark, new_run_folder(spark, "batches"))
    lines = read_source(spark, data_dir, "request_records").dropDuplicates(["file_path", "line_number"])
    rows = B.ingest_landed_records(lines, DEFAULT_CLOCK.ingest_ts).unionByName(Lakehouse(spark, data_dir, stage=False).api_bronze)
    append_batches(store, rows, enter=False)
    append_batches(store, rows)
    return read_ledger(store)


# -- distinct requests -----------------------------------------------------------------------

#: Logarithm of the size of a month's sketch; the estimates then lie within 2 % of the exact count, nearly always.
SKETCH_SIZE = 14


def add_month_summaries(path: str, ids: DataFrame) -> None:
    """Add request ids (month, request_id) to the stored sketches, one per month; other months keep their files."""
    new = ids.groupBy("month").agg(F.hll_sketch_agg("request_id", F.lit(SKETCH_SIZE)).alias("ids"))
    spark = ids.sparkSession
    if path_exists(spark, path):
        stored = spark.read.schema("ids binary, month date").parquet(path)
        known = stored.join(F.broadcast(new.select("month")), "month", "left_semi")
        new = new.unionByName(known).groupBy("month").agg(F.hll_union_agg("ids").alias("ids"))
    _aside(new, "month-summaries").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def distinct_in_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Distinct requests in every range of stored months, from the sketches alone: first_month, last_month, distinct_requests."""
    stored = spark.read.schema("ids binary, month date").parquet(path)
    months = F.array(*[F.lit(r["month"]) for r in stored.select("month").distinct().orderBy("month").collect()]).cast("array<date>")
    starts = stored.select("month", "ids", F.explode(F.filter(months, lambda m: m <= F.col("month"))).alias("first_month"))
    ranges = starts.select("first_month", "ids", F.explode(F.filter(months, lambda m: m >= F.col("month"))).alias("last_month"))
    return ranges.groupBy("first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("distinct_requests"))


def distinct_requests_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct requests landed in every range of months."""
    use_utc(spark)
    lines = B.fingerprint(read_source(spark, data_dir, "request_records").select("record", "landed_at"), "record")
    ids = lines.select(F.to_date(F.date_trunc("month", "landed_at")).alias("month"), B.source_record_id().alias("request_id"))
    path = f"{new_run_folder(spark, 'distinct-requests')}/months"
    add_month_summaries(path, ids.where(F.col("request_id") != MISSING_SOURCE_ID))
    return distinct_in_ranges(spark, path)
