"""Values of the named report and quality queries, each stated again in plain Python over the rows of silver and bronze."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from civiclake.plans import queries as q
from civiclake.plans.lakehouse import Lakehouse

UNKNOWN = "<unknown>"


class Plain:
    """The layers as lists of rows, made without Spark."""

    def __init__(self, data_dir: str):
        self.bronze = brute.bronze(data_dir)
        self.silver = brute.silver(data_dir)
        self.closed = [r for r in self.silver if r["is_closed"]]
        self.dated = [r for r in self.silver if r["created_date"]]
        self.daily = Counter(r["created_date"] for r in self.dated)
        self.performance = [(*k, *v) for k, v in brute.service_performance(self.silver).items()]


@pytest.fixture(scope="module")
def plain(odd_dir):
    return Plain(odd_dir)


@pytest.fixture(scope="module")
def lakehouse(spark, odd_dir):
    return Lakehouse(spark, odd_dir)


def monday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def grouped(rows, key):
    out = defaultdict(list)
    for row in rows:
        out[key(row)].append(row)
    return out


def text_order(value):
    return (value is not None, (value or "").encode())


def borough_volume_mart(p):
    return [(*k, len(rows), sum(r["is_closed"] for r in rows)) for k, rows in grouped(p.dated, lambda r: (r["created_date"], r["borough"])).items()]


def overdue_backlog(p):
    late = grouped([r for r in p.silver if r["is_overdue"]], lambda r: r["agency_code"] or UNKNOWN)
    return [(k, len(rows), min(r["due_date"] for r in rows).replace(tzinfo=None)) for k, rows in late.items()]


def sla_attainment(p):
    rows = [r for r in p.closed if r["created_date"] and r["closed_at"] and r["due_date"] and r["closed_at"] >= r["created_at"]]
    out = []
    for key, own in grouped(rows, lambda r: (r["agency_code"] or UNKNOWN, month(r["created_date"]))).items():
        met = sum(r["closed_at"] <= r["due_date"] for r in own)
        out.append((*key, len(own), met, met / len(own)))
    return out


def weighted_performance_rollup(p):
    out = []
    for key, rows in grouped(p.closed, lambda r: r["agency_code"] or UNKNOWN).items():
        hours = [r["resolution_time_hours"] for r in rows if r["resolution_time_hours"] is not None]
        out.append((key, len(rows), len(hours), sum(hours) if hours else None, sum(hours) / len(hours) if hours else None))
    return out


def agency_complaint_trends(p):
    weeks = Counter((monday(r["created_date"]), r["agency_code"], r["complaint_type"]) for r in p.dated)
    before = lambda k: weeks[(k[0] - dt.timedelta(days=7), *k[1:])]
    return [(*k, weeks[k], before(k), weeks[k] - before(k)) for k in list(weeks)]


def top_complaints_per_borough(p):
    counts = Counter((r["borough"], r["complaint_type"]) for r in p.silver if r["borough"] and r["complaint_type"])
    out = []
    for borough, rows in grouped(counts, lambda k: k[0]).items():
        best = sorted(rows, key=lambda k: (-counts[k], k[1].encode()))[:3]
        out += [(borough, i + 1, k[1], counts[k]) for i, k in enumerate(best)]
    return out


def channel_mix(p):
    counts = Counter((month(r["created_date"]), r["channel_type"]) for r in p.dated)
    months = Counter(month(r["created_date"]) for r in p.dated)
    return [(*k, n, n / months[k[0]]) for k, n in counts.items()]


def weekday_volume_profile(p):
    out = []
    for day, dates in grouped(p.daily, dt.date.isoweekday).items():
        total = sum(p.daily[d] for d in dates)
        out.append((day, dates[0].strftime("%A"), day > 5, len(dates), total, total / len(dates)))
    return out


def period_request_volume(p):
    inside = [r for r in p.dated if dt.date(2024, 2, 1) <= r["created_date"] <= dt.date(2024, 4, 30)]
    return list(Counter(monday(r["created_date"]) for r in inside).items())


def volume_period_over_period(p):
    months = Counter(month(r["created_date"]) for r in p.dated)
    out = []
    for start, n in months.items():
        before = months.get(month(start - dt.timedelta(days=1)))
        out.append((start, n, before, n - before if before else None, (n - before) / before if before else None))
    return out


def top_closed_requests(p):
    totals = Counter(r["agency_code"] or UNKNOWN for r in p.closed)
    return [(i + 1, *x) for i, x in enumerate(sorted(totals.items(), key=lambda x: (-x[1], x[0].encode()))[:5])]


def slowest_groups(p):
    order = sorted(p.performance, key=lambda r: (r[3] is None, -(r[3] or 0), r[0].encode(), r[1].encode()))
    return [(i + 1, *r) for i, r in enumerate(order[:10])]


def agency_resolution_ranking(p):
    hours = {k: [r["resolution_time_hours"] for r in rows if r["resolution_time_hours"] is not None] for k, rows in grouped(p.closed, lambda r: r["agency_code"]).items()}
    return [(k, sum(h) / len(h) if h else None) for k, h in hours.items()]


def backlog_aging(p):
    out = Counter()
    for r in p.dated:
        day = brute.SNAPSHOT
        if r["created_date"] <= day and (not r["is_closed"] or (r["closed_date"] and r["closed_date"] > day)):
            age = (day - r["created_date"]).days
            out[r["agency_code"] or UNKNOWN, "0-1" if age < 2 else "2-7" if age < 8 else "8-30" if age < 31 else "31+"] += 1
    return [(*k, n) for k, n in out.items()]


def duplicate_keys(p):
    return [(k, n) for k, n in Counter(r["hash"] for r in p.bronze).items() if n > 1]


def key_profile(p):
    ids = [r["request_id"] for r in p.silver]
    return [(len(ids), len({i for i in ids if i is not None}), ids.count(None))]


def null_report(p):
    raw, clean = "bronze.service_requests_raw", "silver.service_requests_clean"
    missing = [(clean, c, sum(r[c] is None for r in p.silver)) for c in ("request_id", "created_at", "created_date", "record_hash")]
    return [(raw, "raw_payload", sum(not r["payload"].strip(brute.SPACES) for r in p.bronze)), (raw, "record_hash", 0), *missing]


PLAIN = (
    borough_volume_mart, overdue_backlog, sla_attainment, weighted_performance_rollup, agency_complaint_trends, top_complaints_per_borough, channel_mix, weekday_volume_profile,
    period_request_volume, volume_period_over_period, top_closed_requests, slowest_groups, agency_resolution_ranking, backlog_aging, duplicate_keys, key_profile, null_report,
)


def comparable(rows) -> list[tuple]:
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=lambda r: [str(v) for v in r])


@pytest.mark.parametrize("expected", PLAIN, ids=lambda f: f.__name__)
def test_query_equals_plain_version(spark, odd_dir, plain, lakehouse, monkeypatch, expected):
    monkeypatch.setattr(q, "_lh", lambda *_: lakehouse)  # the layers are built once for all queries here
    found = getattr(q, expected.__name__)(spark, odd_dir).collect()
    assert comparable(found) == comparable(expected(plain))


def test_rankings_are_ordered(spark, odd_dir, lakehouse, monkeypatch):
    monkeypatch.setattr(q, "_lh", lambda *_: lakehouse)
    ranking = [tuple(r) for r in q.agency_resolution_ranking(spark, odd_dir).collect()]
    assert ranking == sorted(ranking, key=lambda r: (r[1] is not None, r[1] or 0, text_order(r[0])))
