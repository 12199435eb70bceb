"""The lakehouse as one lazily built set of layers over the raw source tables.

:class:`Lakehouse` wires the operators together: landed lines and stored API
pages become raw bronze, which is deduplicated, cleaned into silver and
published as reference tables, dimensions, the fact and the marts.  Each layer
is built once per instance and shared by everything that reads it, so one
query plan never re-derives a layer twice.  Nothing is collected except the
one-row extraction cursor, which the API ingest needs as a filter literal.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.text import trim_unicode
from civiclake.operators import bronze as B
from civiclake.operators import dimensions as D
from civiclake.operators import facts as FT
from civiclake.operators import marts as M
from civiclake.operators import reference as R
from civiclake.operators import quality as Q
from civiclake.operators import silver as S
from civiclake.settings import DEFAULT_CLOCK, RunClock
from civiclake.sources import api as API
from civiclake.sources import cursor as CUR
from civiclake import schemas
from civiclake.sources.layers import LayerStore
from civiclake.sources.tables import read_source
from civiclake.sources.workspace import new_run_folder

def use_utc(spark: SparkSession) -> None:
    """Dates and hours are UTC; pin the session zone so date parts never shift."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


class Lakehouse:
    """All layers of one refresh, built lazily from the source tables in ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        clock: RunClock = DEFAULT_CLOCK,
        stage: bool = True,
    ):
        """``stage``: store each layer the first time it is needed, in a folder of this
        instance alone, and read it back, so that later branches start from stored
        columns.  Another instance builds its own layers from the raw tables.  The
        folder goes when the application ends.
        """
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.clock = clock
        self.store = LayerStore(spark, new_run_folder(spark, "lakehouse")) if stage else None
        #: Gate reports computed while building, by gate name.
        self.gate_reports: dict[str, list] = {}

    def _staged(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """An intermediate layer, stored and read back."""
        if self.store is None:
            return build()
        path = f"{self.store.root}/{name}"
        build().write.parquet(path)
        return self.spark.read.parquet(path)

    def _table(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A declared layer table: written through the checked writer (declared schema
        and partitioning), then read in declared column order."""
        if self.store is None:
            return build()
        self.store.overwrite(build(), table)
        schema, _ = schemas.LAYER_TABLES[table]
        return schemas.conform(self.store.read(table), schema)

    def silver_gate(self) -> list:
        """The silver gate's report, computed once; gold builds run it first (report mode)."""
        if "silver" not in self.gate_reports:
            self.gate_reports["silver"] = Q.validate_silver(self.silver).collect()
        return self.gate_reports["silver"]

    def _gold(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        def gated() -> DataFrame:
            self.silver_gate()
            return build()

        return self._table(table, gated)

    # -- sources ---------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    @cached_property
    def request_records(self) -> DataFrame:
        return self.source("request_records")

    @cached_property
    def api_pages(self) -> DataFrame:
        return self.source("api_pages")

    @cached_property
    def cursor_log(self) -> DataFrame:
        return self.source("cursor_log")

    @cached_property
    def field_specs(self) -> DataFrame:
        return self.source("field_specs")

    @cached_property
    def ingest_batches(self) -> DataFrame:
        return self.source("ingest_batches")

    # -- bronze ----------------------------------------------------------
    @cached_property
    def cursor_value(self) -> str | None:
        return CUR.read_cursor_value(self.cursor_log)

    @cached_property
    def api_records(self) -> DataFrame:
        """Records of the walked pages of accepted API runs (no cursor filter)."""
        return API.api_records(self.api_pages)

    @cached_property
    def landed_bronze(self) -> DataFrame:
        return B.ingest_landed_records(self.request_records, self.clock.ingest_ts)

    @cached_property
    def api_kept(self) -> DataFrame:
        """API records at or after the stored cursor, fingerprinted, with their created_date text."""
        fp = B.fingerprint(self.api_records, "record").withColumn(
            "created_text", trim_unicode(B.payload_field("created_date"))
        )
        if self.cursor_value is not None:
            fp = fp.filter(F.col("created_text") >= F.lit(self.cursor_value))
        return fp

    @cached_property
    def api_bronze(self) -> DataFrame:
        return B.ingest_api_records_from(self.api_kept, self.clock.ingest_ts)

    @cached_property
    def raw_bronze(self) -> DataFrame:
        """Both ingests together, with ``record_kind`` in flight."""
        return self._staged("raw_bronze", lambda: self.landed_bronze.unionByName(self.api_bronze))

    @cached_property
    def dedup_bronze(self) -> DataFrame:
        return self._staged("dedup_bronze", lambda: B.dedup_bronze(self.raw_bronze))

    # -- silver ----------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        return S.parse_payload(self.dedup_bronze)

    @cached_property
    def latest(self) -> DataFrame:
        """Latest version of each request, from raw bronze: equal payloads meet in the same group."""
        return S.latest_versions(S.parse_payload(self.raw_bronze))

    @cached_property
    def flagged(self) -> DataFrame:
        return S.with_request_flags(self.latest, self.clock.load_ts)

    @cached_property
    def silver(self) -> DataFrame:
        return self._table("silver.service_requests_clean", lambda: S.to_silver(self.flagged, self.clock.load_ts))

    @cached_property
    def agency_reference(self) -> DataFrame:
        return self._table("silver.agency_reference", lambda: R.agency_reference(self.silver, self.clock.load_ts))

    @cached_property
    def complaint_type_reference(self) -> DataFrame:
        return self._table("silver.complaint_type_reference", lambda: R.complaint_type_reference(self.silver, self.clock.load_ts))

    @cached_property
    def location_reference(self) -> DataFrame:
        return self._table("silver.location_reference", lambda: R.location_reference(self.silver, self.clock.load_ts))

    @cached_property
    def status_reference(self) -> DataFrame:
        return self._table("silver.status_reference", lambda: R.status_reference(self.silver, self.clock.load_ts))

    # -- gold ------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return self._gold("gold.dim_date", lambda: D.dim_date(self.silver))

    @cached_property
    def dim_agency(self) -> DataFrame:
        return self._gold("gold.dim_agency", lambda: D.dim_agency(self.agency_reference, self.clock.load_ts))

    @cached_property
    def dim_complaint_type(self) -> DataFrame:
        return self._gold("gold.dim_complaint_type", lambda: D.dim_complaint_type(self.complaint_type_reference, self.clock.load_ts))

    @cached_property
    def dim_location(self) -> DataFrame:
        return self._gold("gold.dim_location", lambda: D.dim_location(self.location_reference, self.clock.load_ts))

    @cached_property
    def dim_status(self) -> DataFrame:
        return self._gold("gold.dim_status", lambda: D.dim_status(self.status_reference, self.clock.load_ts))

    def _build_dimensions(self) -> None:
        """Build the fact's four dimensions at the same time; each needs only silver."""
        self.silver_gate()
        names = ("dim_agency", "dim_complaint_type", "dim_location", "dim_status")
        with ThreadPoolExecutor(len(names)) as pool:
            list(pool.map(lambda name: getattr(self, name), names))

    @cached_property
    def measured(self) -> DataFrame:
        """The rows of marts and measures that use no surrogate key: silver, once its gate has run.

        The fact has the same rows and values, but needs all dimensions first.
        """
        self.silver_gate()
        return self.silver

    @cached_property
    def fact(self) -> DataFrame:
        self._build_dimensions()
        return self._gold(
            "gold.fact_service_requests",
            lambda: FT.fact_service_requests(
                self.silver, self.dim_agency, self.dim_complaint_type, self.dim_location, self.dim_status
            ),
        )

    @cached_property
    def volume_daily(self) -> DataFrame:
        return self._table("gold.mart_request_volume_daily", lambda: M.request_volume_daily(self.measured))

    @cached_property
    def service_performance(self) -> DataFrame:
        return self._table("gold.mart_service_performance", lambda: M.service_performance(self.measured))

    @cached_property
    def backlog(self) -> DataFrame:
        return self._table("gold.mart_backlog_snapshot", lambda: M.backlog_snapshot(self.measured, self.clock.snapshot_day))
