"""Silver, reference tables, dimensions, fact and marts on small records built here.

All records are made up for the tests.
"""

import datetime as dt

import pytest

from civiclake.plans import queries
from civiclake.plans.lakehouse import Lakehouse
from tables import landed, record, write_tables

pytestmark = pytest.mark.usefixtures("shared_layers")


@pytest.fixture()
def folder(tmp_path):
    def make(*records):
        return write_tables(str(tmp_path / "data"), request_records=landed(*records))

    return make


def test_latest_version_wins_and_keyless_rows_survive(spark, folder):
    data = folder(
        record(unique_key="1001", created_date="2024-01-01T08:00:00", updated_date="2024-01-01T11:00:00", status="Open"),
        record(unique_key="1001", created_date="2024-01-01T08:00:00", updated_date="2024-01-01T13:00:00", status="Closed"),
        record(unique_key=None, created_date="2024-01-01T08:00:00", status="Open", descriptor="a"),
        record(created_date="2024-01-01T08:00:00", status="Open", descriptor="b"),
        record(unique_key="  ", status="Open", descriptor="c"),
        # same id and times, different payloads: the greater hash wins
        record(unique_key="2002", created_date="2024-01-02T08:00:00", status="Open", descriptor="x"),
        record(unique_key="2002", created_date="2024-01-02T08:00:00", status="Open", descriptor="y"),
        # an empty first update time falls back to the second
        record(unique_key="3003", created_date="2024-01-03T08:00:00", resolution_action_updated_date="", updated_date="2024-01-03T09:00:00", status="A"),
        record(unique_key="3003", created_date="2024-01-03T08:00:00", updated_date="2024-01-03T08:30:00", status="B"),
    )
    silver = Lakehouse(spark, data).silver.collect()
    by_id = {}
    for r in silver:
        by_id.setdefault(r["request_id"], []).append(r)
    assert [r["status_name"] for r in by_id["1001"]] == ["Closed"]
    assert len(by_id[None]) == 3
    hashes = [r["record_hash"] for r in queries.dedup_latest_requests(spark, data).collect() if r["request_id"] == "2002"]
    assert len(hashes) == 1
    assert by_id["3003"][0]["status_name"] == "A"
    gate = {r["check"]: r["observed"] for r in queries.validate_silver(spark, data).collect()}
    assert gate["missing_request_id"] == 3 and gate["duplicate_request_id"] == 0


def test_clean_request_fields(spark, folder):
    data = folder(
        record(unique_key="1", created_date="2024-01-01T10:00:00", closed_date="2024-01-01T12:00:00", borough="BKLYN",
               status=" closed ", latitude="n/a", longitude="-73.9", agency=" DEP ", agency_name="  "),
        record(unique_key="2", created_date="2024-01-01T10:00:00", due_date="2024-01-01T10:00:00", status="Open"),
        record(unique_key="3", created_date="2024-01-01T10:00:00", closed_date="2024-01-01T09:00:00", status="Closed",
               due_date="2024-01-01T09:30:00"),
        record(unique_key="4", created_date="2024-01-02T10:00:00"),
    )
    rows = {r["request_id"]: r for r in Lakehouse(spark, data).silver.collect()}
    one = rows["1"]
    assert (one["is_closed"], one["resolution_time_hours"], one["borough"], one["created_year"], one["created_month"]) == (True, 2.0, "BROOKLYN", 2024, 1)
    assert (one["latitude"], one["longitude"], one["agency_code"], one["agency_name"], one["status_name"]) == (None, -73.9, "DEP", "DEP", "closed")
    assert (rows["2"]["is_closed"], rows["2"]["is_overdue"]) == (False, True)
    assert (rows["3"]["is_closed"], rows["3"]["resolution_time_hours"], rows["3"]["is_overdue"]) == (True, None, False)
    assert (rows["4"]["is_closed"], rows["4"]["is_overdue"]) == (False, False)


def test_reference_tables_and_dimensions(spark, folder):
    data = folder(
        record(unique_key="1", created_date="2024-01-03T00:00:00", agency="DSNY", agency_name="Sanitation",
               complaint_type="Water System", descriptor="Leak", status="Open", incident_zip="11101"),
        record(unique_key="2", created_date="2024-01-01T00:00:00", agency="DSNY", agency_name="Sanitation Dept",
               complaint_type="Noise", status="Closed", closed_date="2024-01-06T00:00:00", incident_zip="11101",
               latitude="40.5", longitude="-73.5"),
        record(unique_key="3", created_date="2024-01-02T00:00:00", agency="DEP", complaint_type="Noise",
               descriptor="Loud", status="CLOSED", incident_zip="11101", latitude="40.1"),
        record(unique_key="4", created_date="2024-01-02T00:00:00", agency="DEP", complaint_type="Noise",
               descriptor="Loud", status="Resolved", incident_zip="11101", latitude="40.0", longitude="-74.0"),
    )
    lh = Lakehouse(spark, data)
    agency_ref = {(r["agency_code"], r["agency_name"]): r["first_seen_created_date"] for r in lh.agency_reference.collect()}
    assert agency_ref == {("DSNY", "Sanitation"): dt.date(2024, 1, 3), ("DSNY", "Sanitation Dept"): dt.date(2024, 1, 1), ("DEP", "DEP"): dt.date(2024, 1, 2)}
    dim_agency = {r["agency_code"]: (r["agency_sk"], r["agency_name"]) for r in lh.dim_agency.collect()}
    assert dim_agency == {"DEP": (1, "DEP"), "DSNY": (2, "Sanitation Dept")}
    ct = {(r["complaint_type"], r["descriptor"]): r["complaint_type_sk"] for r in lh.dim_complaint_type.collect()}
    assert ct == {("Noise", "Loud"): 1, ("Noise", None): 2, ("Water System", "Leak"): 3}
    status = {r["status_name"]: (r["status_sk"], r["status_group"], r["is_closed_status"]) for r in lh.dim_status.collect()}
    assert status == {"CLOSED": (1, "Closed", True), "Closed": (2, "Closed", True), "Open": (3, "Open", False), "Resolved": (4, "Closed", True)}
    loc = lh.location_reference.collect()
    assert [(r["latitude"], r["longitude"]) for r in loc] == [(40.0, -74.0)]
    dates = {r["calendar_date"]: r for r in lh.dim_date.collect()}
    sat = dates[dt.date(2024, 1, 6)]
    assert (sat["date_key"], sat["calendar_quarter"], sat["month_name"], sat["day_of_week"], sat["day_name"], sat["is_weekend"]) == (
        20240106, 1, "January", 6, "Saturday", True)
    assert sorted(dates) == [dt.date(2024, 1, d) for d in (1, 2, 3, 6)]
    fact = {r["request_id"]: r for r in lh.fact.collect()}
    assert len(fact) == 4
    assert (fact["2"]["agency_sk"], fact["2"]["complaint_type_sk"], fact["2"]["created_date_key"], fact["2"]["closed_date_key"]) == (2, 2, 20240101, 20240106)
    assert fact["1"]["closed_date_key"] is None
    assert all(r["location_sk"] == 1 for r in fact.values())
    history = {(r["agency_code"], r["agency_name"]): (r["valid_from"], r["valid_to"], r["is_current"]) for r in queries.dim_agency_history(spark, data).collect()}
    assert history[("DSNY", "Sanitation Dept")] == (dt.date(2024, 1, 1), dt.date(2024, 1, 3), False)
    assert history[("DSNY", "Sanitation")] == (dt.date(2024, 1, 3), None, True)
    conflicts = queries.agency_name_conflicts(spark, data).collect()
    assert [(r["agency_code"], r["names"], r["name_count"], r["chosen_name"]) for r in conflicts] == [
        ("DSNY", ["Sanitation", "Sanitation Dept"], 2, "Sanitation Dept")]
    gold = {r["check"]: r["passed"] for r in queries.validate_gold(spark, data).collect()}
    assert all(gold.values())


def test_unmatched_dimension_keys_are_zero(spark):
    from civiclake.operators import facts

    cols = "agency_code string, complaint_type string, descriptor string, incident_zip string, borough string, city string, location_type string, status_name string"
    df = spark.createDataFrame([("DEP", "Noise", None, None, None, None, None, "Open")], cols)
    empty = spark.createDataFrame([], "agency_code string, agency_sk int")
    out = facts.lookup_surrogate_key(df, empty, ("agency_code",), "agency_sk").first()
    assert out["agency_sk"] == 0
    dim = spark.createDataFrame([("Noise", None, 5)], "complaint_type string, descriptor string, complaint_type_sk int")
    assert facts.lookup_surrogate_key(df, dim, ("complaint_type", "descriptor"), "complaint_type_sk").first()["complaint_type_sk"] == 5


def test_marts_on_pinned_cases(spark, folder):
    data = folder(
        record(unique_key="1", created_date="2024-01-01T00:00:00", closed_date="2024-01-01T02:00:00", agency="DEP", complaint_type="Noise", status="Closed"),
        record(unique_key="2", created_date="2024-01-01T00:00:00", closed_date="2024-01-01T04:00:00", agency="DEP", complaint_type="Noise", status="Closed"),
        record(unique_key="3", created_date="2024-01-02T00:00:00", closed_date="2024-01-01T23:00:00", agency="DEP", complaint_type="Noise", status="Closed"),
        record(unique_key="4", created_date="2024-01-02T00:00:00", agency="DEP", complaint_type="Noise", status="Open"),
        record(unique_key="5", agency="DSNY", status="Open"),
        record(unique_key="6", created_date="2024-05-01T00:00:00", closed_date="2024-05-15T10:00:00", agency="DSNY", status="Closed"),
        record(unique_key="7", created_date="2024-05-01T00:00:00", closed_date="2024-05-16T10:00:00", agency="DSNY", status="Closed"),
        record(unique_key="8", created_date="2024-05-16T00:00:00", agency="DEP", status="Open"),
        record(unique_key="9", created_date="2024-05-01T00:00:00", agency="DOB", status="Closed"),
        record(unique_key="10", created_date="2024-05-01T00:00:00", status="Closed"),
    )
    perf = {(r["agency_code"], r["complaint_type"]): (r["closed_requests"], r["avg_resolution_time_hours"]) for r in queries.service_performance(spark, data).collect()}
    assert perf[("DEP", "Noise")] == (3, 3.0)
    assert perf[("<unknown>", "<unknown>")] == (1, None)
    backlog = {(r["status_name"], r["agency_code"]): r["open_request_count"] for r in queries.backlog_snapshot(spark, data).collect()}
    assert backlog == {("Open", "DEP"): 1, ("Closed", "DSNY"): 1}
    volume = {r["created_date"]: r["request_count"] for r in queries.request_volume_daily(spark, data).collect()}
    assert volume[dt.date(2024, 1, 1)] == 2 and None not in volume
    newest = [r["created_date"] for r in queries.volume_newest_first(spark, data).collect()]
    assert newest[0] == dt.date(2024, 5, 16) and newest[-1] is None
    star = {(r["status_name"], r["agency_code"]): r["open_request_count"] for r in queries.star_backlog_snapshot(spark, data).collect()}
    assert star == backlog
    history = {(r["snapshot_date"], r["agency_code"]): r["open_request_count"] for r in queries.backlog_history(spark, data).collect()}
    assert sum(v for (d, _), v in history.items() if d == dt.date(2024, 5, 15)) == 2
    assert history[(dt.date(2024, 5, 15), "DSNY")] == 1 and (dt.date(2024, 5, 16), "DSNY") not in history
    breakdown = queries.open_backlog_breakdown(spark, data).collect()
    totals = {}
    for r in breakdown:
        totals[r["level"]] = totals.get(r["level"], 0) + r["open_requests"]
    assert totals == {"total": 2, "status": 2, "agency": 2}


def test_missing_in_silver_keeps_repeats_in_order(spark):
    from civiclake.operators import quality as Q

    raw = spark.createDataFrame(
        [("b", dt.date(2024, 1, 2))] * 3 + [("a", dt.date(2024, 1, 1)), ("c", dt.date(2024, 1, 1)), (None, dt.date(2024, 1, 1))],
        "source_record_id string, ingest_date date",
    )
    silver = spark.createDataFrame([("c",), (None,)], "request_id string")
    got = [(r["source_record_id"], r["ingest_date"]) for r in Q.missing_in_silver(raw, silver, 3).collect()]
    assert got == [("a", dt.date(2024, 1, 1)), ("b", dt.date(2024, 1, 2)), ("b", dt.date(2024, 1, 2))]
