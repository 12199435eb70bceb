"""The backlog by past status, against a day-by-day statement of the same rules."""

import datetime as dt
import random
from collections import Counter

from civiclake.operators.history import backlog_status_history
from civiclake.plans import queries as q

START, END = dt.date(2024, 1, 5), dt.date(2024, 1, 25)


def expected(history, requests):
    found = Counter()
    for n in range((END - START).days + 1):
        day = START + dt.timedelta(days=n)
        for request in requests:
            if not request["request_id"] or not request["created_date"] or request["created_date"] > day:
                continue
            times = [(v, v["updated_at"] or v["closed_at"] or v["created_at"]) for v in history if v["request_id"] == request["request_id"]]
            version = max((v for v, t in times if t and t.date() <= day), key=lambda v: v["version_number"], default=None)
            status = version and version["status_name"]
            if not version or not (version["closed_at"] or (status or "").strip().lower() in ("closed", "resolved")):
                found[day, status or "<unknown>", request["agency_code"] or "<unknown>"] += 1
    return found


def counted(df):
    return Counter({(r["snapshot_date"], r["status_name"], r["agency_code"]): r["open_request_count"] for r in df.collect()})


def test_matches_a_day_by_day_count(spark):
    rng = random.Random(5)

    def time():
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 28)) if rng.random() < 0.7 else None

    requests, history = [(None, dt.date(2024, 1, 6), "A"), ("undated", None, "A"), ("unversioned", dt.date(2024, 1, 7), None)], []
    for i in range(150):
        requests.append((f"r{i}", dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(28)), rng.choice(["A", "B", None])))
        for version in range(1, rng.randrange(1, 6)):  # effective days are in no order, so that late versions can win
            history.append((f"r{i}", version, rng.choice(["Open", "Pending", " CLOSED ", None]), time(), time() if rng.random() < 0.3 else None, time()))
    versions = spark.createDataFrame(history, "request_id string, version_number int, status_name string, updated_at timestamp, closed_at timestamp, created_at timestamp")
    silver = spark.createDataFrame(requests, "request_id string, created_date date, agency_code string")
    assert counted(backlog_status_history(versions, silver, START, END)) == expected(versions.collect(), silver.collect())
    assert counted(backlog_status_history(versions.limit(0), silver.limit(0), START, END)) == {}


def test_last_day_of_the_query_agrees_with_the_latest_versions(spark, odd_dir):
    """On the last day, a day-by-day count over the query's own layers gives the same groups."""
    lh = q._lh(spark, odd_dir)
    found = counted(q.backlog_status_history(spark, odd_dir))
    open_now = Counter()
    latest = {}
    for v in q.H.status_history(lh.parsed).collect():
        time = v["updated_at"] or v["closed_at"] or v["created_at"]
        if time and time.date() <= q.HISTORY_END and v["version_number"] > latest.get(v["request_id"], (0,))[0]:
            latest[v["request_id"]] = (v["version_number"], v["closed_at"], v["status_name"])
    for r in lh.silver.where("request_id IS NOT NULL").select("request_id", "created_date", "agency_code").collect():
        if r["created_date"] and r["created_date"] <= q.HISTORY_END:
            _, closed_at, status = latest.get(r["request_id"], (0, None, None))
            if not closed_at and (status or "").strip().lower() not in ("closed", "resolved"):
                open_now[status or "<unknown>", r["agency_code"] or "<unknown>"] += 1
    assert {k[1:]: n for k, n in found.items() if k[0] == q.HISTORY_END} == open_now
