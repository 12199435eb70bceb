"""The Spark lakehouse against a plain-Python statement of the same rules, on the sample and odd tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from civiclake.plans.lakehouse import Lakehouse

pytestmark = pytest.mark.usefixtures("shared_layers")


def _micros(t):
    if t is None:
        return None
    return int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1_000_000)


def _spark_silver(spark, data_dir):
    s = Lakehouse(spark, data_dir).silver
    cols = [
        "request_id", "record_hash", F.unix_micros("created_at").alias("created_at"),
        F.unix_micros("closed_at").alias("closed_at"), F.unix_micros("updated_at").alias("updated_at"),
        F.unix_micros("due_date").alias("due_date"), "agency_code", "agency_name", "complaint_type", "descriptor",
        "status_name", "borough", "incident_zip", "city", "latitude", "longitude", "location_type", "channel_type",
        "resolution_description", "resolution_time_hours", "is_closed", "is_overdue", "created_date", "closed_date",
    ]
    return [tuple(r) for r in s.select(*cols).collect()]


def _brute_silver(data_dir):
    out = []
    for r in brute.silver(data_dir):
        out.append((
            r["request_id"], r["record_hash"], _micros(r["created_at"]), _micros(r["closed_at"]), _micros(r["updated_at"]),
            _micros(r["due_date"]), r["agency_code"], r["agency_name"], r["complaint_type"], r["descriptor"],
            r["status_name"], r["borough"], r["incident_zip"], r["city"], r["latitude"], r["longitude"],
            r["location_type"], r["channel_type"], r["resolution_description"], r["resolution_time_hours"],
            r["is_closed"], r["is_overdue"], r["created_date"], r["closed_date"],
        ))
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_silver_matches_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = sorted(_spark_silver(spark, data_dir), key=repr)
    want = sorted(_brute_silver(data_dir), key=repr)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_dedup_matches_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    lh = Lakehouse(spark, data_dir)
    got = sorted(tuple(r) for r in lh.dedup_bronze.select("record_hash", "raw_payload", "source_record_id", "source_system").collect())
    want = sorted((b["hash"], b["payload"], b["source_record_id"], b["system"]) for b in brute.dedup(brute.bronze(data_dir)))
    assert got == want
    raw_count = lh.raw_bronze.count()
    assert raw_count == len(brute.bronze(data_dir))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_marts_match_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    lh = Lakehouse(spark, data_dir)
    silver_rows = brute.silver(data_dir)
    perf = {(r["agency_code"], r["complaint_type"]): (r["closed_requests"], r["avg_resolution_time_hours"])
            for r in lh.service_performance.collect()}
    assert perf == brute.service_performance(silver_rows)
    backlog = {(r["status_name"], r["agency_code"]): r["open_request_count"] for r in lh.backlog.collect()}
    assert backlog == brute.backlog(silver_rows)
    volume = {r["created_date"]: r["request_count"] for r in lh.volume_daily.collect()}
    want = {}
    for r in silver_rows:
        if r["created_date"] is not None:
            want[r["created_date"]] = want.get(r["created_date"], 0) + 1
    assert volume == want


def test_backlog_history_equals_daily_snapshots(spark, odd_dir):
    from civiclake.plans import queries

    silver_rows = brute.silver(odd_dir)
    got = {(r["snapshot_date"], r["agency_code"]): r["open_request_count"] for r in queries.backlog_history(spark, odd_dir).collect()}
    want = {}
    day = dt.date(2024, 1, 1)
    while day <= dt.date(2024, 6, 30):
        for (_, agency), n in brute.backlog(silver_rows, day).items():
            want[(day, agency)] = want.get((day, agency), 0) + n
        day += dt.timedelta(days=1)
    assert got == want


def _nearest_rank(values, p_num, p_den):
    values = sorted(values)
    n = len(values)
    return values[(n * p_num + p_den - 1) // p_den - 1]


def test_percentiles(spark, odd_dir):
    from civiclake.plans import queries

    groups = {}
    for r in brute.silver(odd_dir):
        if r["is_closed"] and r["resolution_time_hours"] is not None:
            groups.setdefault(r["agency_code"] or "<unknown>", []).append(r["resolution_time_hours"])
    got = {r["agency_code"]: (r["timed_requests"], r["p50_hours"], r["p90_hours"]) for r in queries.resolution_time_percentiles(spark, odd_dir).collect()}
    want = {k: (len(v), _nearest_rank(v, 1, 2), _nearest_rank(v, 9, 10)) for k, v in groups.items()}
    assert got == want

    pairs = {}
    for r in brute.silver(odd_dir):
        if r["is_closed"] and r["resolution_time_hours"] is not None:
            pairs.setdefault((r["agency_code"] or "<unknown>", r["complaint_type"] or "<unknown>"), []).append(r["resolution_time_hours"])
    for r in queries.approx_resolution_percentiles(spark, odd_dir).collect():
        values = sorted(pairs[(r["agency_code"], r["complaint_type"])])
        n = len(values)
        assert r["timed_requests"] == n
        for p, got_value in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"])):
            target = -(-n * int(p * 10) // 10)
            lo, hi = target - 0.01 * n, target + 0.01 * n
            ranks = [i + 1 for i, v in enumerate(values) if v == got_value]
            assert ranks and ranks[0] <= hi and ranks[-1] >= lo


def test_status_history_numbers_versions_in_time_order(spark, odd_dir):
    from civiclake.plans import queries

    vs = [v for v in brute.versions(brute.dedup(brute.bronze(odd_dir))) if v["request_id"] is not None]
    per = {}
    for v in vs:
        per.setdefault(v["request_id"], []).append(v)

    def key(v):
        def nf(t):
            return (t is not None, t or dt.datetime.min.replace(tzinfo=dt.timezone.utc))
        return (nf(v["updated_at"]), nf(v["closed_at"]), nf(v["created_at"]), v["hash"])

    want = set()
    for rid, items in per.items():
        for i, v in enumerate(sorted(items, key=key)):
            want.add((rid, i + 1, v["hash"], v["f"]["status"], i + 1 == len(items)))
    got = {(r["request_id"], r["version_number"], r["record_hash"], r["status_name"], r["is_latest"]) for r in queries.status_history(spark, odd_dir).collect()}
    assert got == want


def test_dedup_is_idempotent_and_latest_ignores_partitioning(spark, odd_dir):
    from civiclake.operators import bronze as B
    from civiclake.operators import silver as S

    lh = Lakehouse(spark, odd_dir)
    once = lh.dedup_bronze
    twice = B.dedup_bronze(once)
    assert sorted(r["record_hash"] for r in twice.collect()) == sorted(r["record_hash"] for r in once.collect())

    def latest(parts):
        parsed = S.parse_payload(lh.dedup_bronze.repartition(parts))
        return sorted((r["request_id"] or "", r["record_hash"]) for r in S.latest_versions(parsed).select("request_id", "record_hash").collect())

    assert latest(1) == latest(7)


def test_stale_api_versions(spark, odd_dir):
    from civiclake.plans import queries

    raw = brute.bronze(odd_dir)
    api = [b for b in raw if b["system"] == "open_data_api"]
    api_hashes = {b["hash"] for b in api}
    silver = {r["request_id"]: r for r in brute.silver(odd_dir) if r["request_id"] is not None}
    closed_by_id = {}
    for v in brute.versions(api):
        if v["request_id"] is None:
            continue
        status = v["f"]["status"]
        closed = v["closed_at"] is not None or (status is not None and status.lower() in ("closed", "resolved"))
        closed_by_id.setdefault(v["request_id"], []).append(closed)
    want = {}
    for rid, closed in closed_by_id.items():
        row = silver[rid]
        counts = want.setdefault(row["agency_code"] or "<unknown>", [0, 0, 0])
        superseded = row["record_hash"] not in api_hashes
        counts[0] += 1
        counts[1] += superseded
        counts[2] += superseded and row["is_closed"] and not any(closed)
    got = {r["agency_code"]: [r["api_requests"], r["superseded"], r["closed_since_pull"]] for r in queries.stale_api_versions(spark, odd_dir).collect()}
    assert got == want
