"""The end-to-end refresh: table counts, repeatability and gates."""

import pytest

from civiclake.operators.quality import QualityGateError
from civiclake.plans import jobs
from civiclake.plans.lakehouse import Lakehouse
from civiclake.sources.layers import LayerStore
from tables import landed, record, write_tables


def test_refresh_counts_match_the_layers_and_repeat(spark, small_dir):
    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_lakehouse(spark, small_dir).collect()}
    lh = Lakehouse(spark, small_dir)
    assert counts["bronze.service_requests_raw"] == lh.raw_bronze.count()
    assert counts["bronze.service_requests_dedup"] == lh.dedup_bronze.count()
    assert counts["silver.service_requests_clean"] == lh.silver.count()
    assert counts["gold.fact_service_requests"] == counts["silver.service_requests_clean"]
    assert counts["gold.dim_agency"] == lh.dim_agency.count()
    assert len(counts) == 16
    again = {r["table_name"]: r["row_count"] for r in jobs.refresh_lakehouse(spark, small_dir).collect()}
    assert again == counts


def test_enforced_silver_gate_stops_before_gold(spark, small_dir, tmp_path):
    root = str(tmp_path / "lake")
    with pytest.raises(QualityGateError, match="silver gate"):
        jobs.refresh(spark, small_dir, root=root, enforce_gates=True)
    assert not (tmp_path / "lake" / "gold").exists()


def test_clean_input_passes_every_gate(spark, tmp_path):
    records = [
        record(unique_key=str(i), created_date=f"2024-05-{10 + i:02d}T08:00:00", agency="DEP", agency_name="Environment",
               complaint_type="Noise", descriptor="Loud", status="Closed" if i % 2 else "Open",
               closed_date=f"2024-05-{11 + i:02d}T08:00:00" if i % 2 else None, borough="BK", incident_zip="11201")
        for i in range(6)
    ]
    data = write_tables(str(tmp_path / "data"), request_records=landed(*records))
    counts, reports = jobs.refresh(spark, data, root=str(tmp_path / "lake"), enforce_gates=True)
    assert {r["table_name"]: r["row_count"] for r in counts.collect()}["gold.fact_service_requests"] == 6
    assert all(row["passed"] for gate in reports.values() for row in gate)


@pytest.fixture
def free_names(spark):
    """Names of the lakehouse's tables that a test may register; they are given back afterwards."""

    def drop():
        for layer in ("bronze", "silver", "gold", "state"):
            spark.sql(f"DROP DATABASE IF EXISTS {layer} CASCADE")

    drop()
    yield
    drop()


def test_catalog_refresh_repeats_and_refuses_names_of_others(spark, small_dir, tmp_path, free_names, monkeypatch):
    from civiclake import schemas

    first = jobs.refresh_catalog(spark, small_dir).collect()
    counts = {r["table_name"]: r["row_count"] for r in first}
    assert len(counts) == 16 and counts["silver.service_requests_clean"] == counts["gold.fact_service_requests"] > 0
    assert sorted(jobs.refresh_catalog(spark, small_dir).collect()) == sorted(first)

    # a changed schema replaces the old one under the same name
    table, wider = "silver.status_reference", schemas._schema(*[(f.name, f.dataType) for f in schemas.STATUS_REFERENCE], ("note", schemas._S))
    store = LayerStore(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/civiclake", register=True)
    monkeypatch.setitem(schemas.LAYER_TABLES, table, (wider, ()))
    held = spark.table(table)
    assert held.count() == counts[table]
    store.overwrite(spark.createDataFrame([("Open", "Open", False, None, "new")], wider), table)
    assert [r["note"] for r in spark.table(table).collect()] == ["new"]
    assert held.count() == counts[table]  # who reads the old version can finish

    monkeypatch.undo()
    spark.sql(f"DROP TABLE {table}")
    spark.range(3).write.parquet(str(tmp_path / "own"))
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{tmp_path / 'own'}'")
    with pytest.raises(ValueError, match="registered at"):
        store.create_layer_tables()
        store.overwrite(spark.createDataFrame([], schemas.STATUS_REFERENCE), table)
    assert spark.table(table).count() == 3


def test_layer_store_checks_schema_refuses_self_overwrite_and_registers(spark, tmp_path, free_names):
    from civiclake import schemas

    store = LayerStore(spark, str(tmp_path / "lake"), register=True)
    created = store.create_layer_tables()
    assert len(created) == len(schemas.LAYER_TABLES)
    assert store.create_layer_tables() == []
    status = spark.createDataFrame([("Open", "Open", False, None)], schemas.STATUS_REFERENCE)
    assert store.overwrite(status, "silver.status_reference") == 1
    with pytest.raises(ValueError, match="reads from it"):
        store.overwrite(store.read("silver.status_reference"), "silver.status_reference")
    with pytest.raises(ValueError, match="schema"):
        store.overwrite(status.drop("load_timestamp"), "silver.status_reference")
    assert spark.table("silver.status_reference").count() == 1
    other = LayerStore(spark, str(tmp_path / "elsewhere"), register=True)
    with pytest.raises(ValueError, match="registered at"):
        other.overwrite(status, "silver.status_reference")
    with pytest.raises(FileNotFoundError):
        LayerStore(spark, str(tmp_path / "empty")).read("gold.dim_date")


def test_empty_tables_give_empty_or_zero_results(spark, tmp_path):
    from civiclake.plans import queries

    data = write_tables(str(tmp_path / "empty"))
    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_lakehouse(spark, data).collect()}
    assert len(counts) == 16 and set(counts.values()) == {0}
    assert jobs.land_api_extract(spark, data).count() == 0
    assert queries.type_conformance(spark, data).count() == 0
    assert queries.payload_null_counts(spark, data).count() == 0
    assert [tuple(r) for r in queries.key_profile(spark, data).collect()] == [(0, 0, 0)]
    assert all(r["passed"] for r in queries.quality_thresholds(spark, data).collect())
    assert queries.current_cursor(spark, data).count() == 0
