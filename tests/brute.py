"""A slow, plain-Python statement of the lakehouse rules, used only to check the Spark jobs.

Everything here works row by row on Python lists read with pyarrow, written
directly from the rules the jobs document, without sharing their code.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

import pyarrow.parquet as pq

LOAD_TS = dt.datetime(2024, 7, 20, tzinfo=dt.timezone.utc)
SNAPSHOT = dt.date(2024, 5, 15)
SENTINEL = "<missing-source-record-id>"
SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"
TIME_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
BOROUGHS = {"BKLYN": "BROOKLYN", "BK": "BROOKLYN", "BX": "BRONX", "NEW YORK": "MANHATTAN", "MN": "MANHATTAN", "QN": "QUEENS", "SI": "STATEN ISLAND"}


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


class Raw:
    def __init__(self, text):
        self.text = text


def _escape(s: str) -> str:
    out = ['"']
    for ch in s:
        o = ord(ch)
        if ch == '"':
            out.append('\\"')
        elif ch == "\\":
            out.append("\\\\")
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\r":
            out.append("\\r")
        elif ch == "\t":
            out.append("\\t")
        elif ch == "\b":
            out.append("\\b")
        elif ch == "\f":
            out.append("\\f")
        elif o < 0x20:
            out.append("\\u%04x" % o)
        else:
            out.append(ch)
    out.append('"')
    return "".join(out)


def _ser(v) -> str:
    if isinstance(v, dict):
        return "{" + ",".join(_escape(k) + ":" + _ser(v[k]) for k in sorted(v)) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_ser(x) for x in v) + "]"
    if isinstance(v, str):
        return _escape(v)
    if isinstance(v, Raw):
        return v.text
    if v is True:
        return "true"
    if v is False:
        return "false"
    return "null"


def _bad_constant(x):
    raise ValueError(x)


def parse(text):
    """(kind, value) of one text."""
    try:
        v = json.loads(text, parse_int=Raw, parse_float=Raw, parse_constant=_bad_constant)
    except (ValueError, RecursionError):
        return "malformed", None
    return ("object", v) if isinstance(v, dict) else ("not_object", v)


def canonical(text):
    kind, v = parse(text)
    return (_ser(v) if kind == "object" else text), kind


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def field_text(obj, key):
    """A field's text as the jobs read it: strings as is, other JSON as compact text, absent or null as None."""
    if obj is None or key not in obj or obj[key] is None:
        return None
    v = obj[key]
    if isinstance(v, str):
        return v
    if isinstance(v, Raw):
        return v.text
    return _ser(v)


def clean(s):
    if s is None:
        return None
    s = s.strip(SPACES)
    return s or None


def parse_time(s):
    s = clean(s)
    if s is None:
        return None
    m = TIME_RE.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if frac:
        t = t + dt.timedelta(microseconds=int((frac[1:] + "000000")[:6]))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t = t - sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def walk_api(pages: list[dict]) -> list[dict]:
    """Records (run_id, record text, pulled_at) of the walked pages of accepted runs."""
    runs: dict = {}
    for p in pages:
        if p["http_status"] != 200:
            continue
        key = (p["run_id"], p["page_offset"])
        if key not in runs or (p["fetched_at"], p["body"]) > (runs[key]["fetched_at"], runs[key]["body"]):
            runs[key] = p
    by_run: dict = {}
    for (run, off), p in runs.items():
        by_run.setdefault(run, {})[off] = p
    out = []
    for run, offs in by_run.items():
        limit = next(iter(offs.values()))["page_limit"]
        recs, ok = [], True
        for k in range(10):
            p = offs.get(k * limit)
            if p is None:
                break
            try:
                arr = json.loads(p["body"], parse_int=Raw, parse_float=Raw, parse_constant=_bad_constant)
            except ValueError:
                arr = None
            if not isinstance(arr, list):
                ok = False
                break
            dec = json.JSONDecoder(parse_int=Raw, parse_float=Raw)
            body = p["body"]
            i = body.index("[") + 1
            for _ in arr:
                while body[i] in " \t\n\r,":
                    i += 1
                _, end = dec.raw_decode(body, i)
                recs.append({"run_id": run, "record": body[i:end], "pulled_at": p["fetched_at"]})
                i = end
            if len(arr) < p["page_limit"]:
                break
        if ok:
            out.extend(recs)
    return out


def current_cursor(cursor_log: list[dict]):
    best = None
    for r in cursor_log:
        if r["column_name"] != "created_date" or parse_time(r["value"]) is None:
            continue
        key = (parse_time(r["updated_at"]), r["value"])
        if best is None or key > best[0]:
            best = (key, r)
    return best[1] if best else None


def bronze(data_dir: str) -> list[dict]:
    """Both ingests: payload, kind, hash, source id, source system, pull time."""
    out = []
    for r in rows(data_dir, "request_records"):
        payload, kind = canonical(r["record"])
        out.append({"payload": payload, "kind": kind, "hash": sha(payload), "system": "landed_file", "pull": LOAD_TS, "file_path": r["file_path"]})
    cur = current_cursor(rows(data_dir, "cursor_log"))
    for r in walk_api(rows(data_dir, "api_pages")):
        payload, kind = canonical(r["record"])
        if cur is not None:
            obj = parse(r["record"])[1] if kind == "object" else None
            created = field_text(obj, "created_date")
            if created is None or created.strip(SPACES) < cur["value"]:
                continue
        out.append({"payload": payload, "kind": kind, "hash": sha(payload), "system": "open_data_api", "pull": r["pulled_at"], "file_path": None})
    for b in out:
        obj = parse(b["payload"])[1] if b["kind"] == "object" else None
        b["source_record_id"] = clean(field_text(obj, "unique_key")) or SENTINEL
    return out


def dedup(raw: list[dict]) -> list[dict]:
    best: dict = {}
    for b in raw:
        k = b["hash"]
        if k not in best or b["pull"] > best[k]["pull"]:
            best[k] = b
    return list(best.values())


def versions(deduped: list[dict]) -> list[dict]:
    out = []
    for b in deduped:
        obj = parse(b["payload"])[1] if b["kind"] == "object" else None
        f = {k: clean(field_text(obj, k)) for k in (
            "unique_key", "created_date", "closed_date", "resolution_action_updated_date", "updated_date", "due_date",
            "agency", "agency_name", "complaint_type", "descriptor", "status", "borough", "incident_zip", "city",
            "latitude", "longitude", "location_type", "open_data_channel_type", "resolution_description")}
        out.append({
            "hash": b["hash"],
            "request_id": f["unique_key"],
            "created_at": parse_time(f["created_date"]),
            "closed_at": parse_time(f["closed_date"]),
            "updated_at": parse_time(f["resolution_action_updated_date"] or f["updated_date"]),
            "due_at": parse_time(f["due_date"]),
            "f": f,
        })
    return out


def _nulls_last_key(v):
    return (v is not None, v or dt.datetime.min.replace(tzinfo=dt.timezone.utc))


def latest(vs: list[dict]) -> list[dict]:
    best: dict = {}
    keyless = []
    for v in vs:
        if v["request_id"] is None:
            keyless.append(v)
            continue
        key = (_nulls_last_key(v["updated_at"]), _nulls_last_key(v["closed_at"]), _nulls_last_key(v["created_at"]), v["hash"])
        cur = best.get(v["request_id"])
        if cur is None or key > cur[0]:
            best[v["request_id"]] = (key, v)
    return [v for _, v in best.values()] + keyless


def borough(raw):
    if raw is None:
        return None
    key = re.sub(r"\s+", " ", raw.strip(SPACES)).upper()
    if not key:
        return None
    return BOROUGHS.get(key, key)


def decimal(s):
    if s is None or not re.match(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$", s):
        return None
    return float(s)


def silver(data_dir: str) -> list[dict]:
    out = []
    for v in latest(versions(dedup(bronze(data_dir)))):
        f = v["f"]
        created, closed = v["created_at"], v["closed_at"]
        status = f["status"]
        is_closed = closed is not None or (status is not None and status.lower() in ("closed", "resolved"))
        hours = None
        if created is not None and closed is not None and closed >= created:
            s = int((closed - created).total_seconds() // 1)
            hours = ((s + 18) // 36) / 100
        overdue = (not is_closed) and v["due_at"] is not None and v["due_at"] < LOAD_TS
        out.append({
            "request_id": v["request_id"], "record_hash": v["hash"], "created_at": created, "closed_at": closed,
            "updated_at": v["updated_at"], "due_date": v["due_at"], "agency_code": f["agency"],
            "agency_name": f["agency_name"] or f["agency"], "complaint_type": f["complaint_type"],
            "descriptor": f["descriptor"], "status_name": status, "borough": borough(f["borough"]),
            "incident_zip": f["incident_zip"], "city": f["city"], "latitude": decimal(f["latitude"]),
            "longitude": decimal(f["longitude"]), "location_type": f["location_type"],
            "channel_type": f["open_data_channel_type"], "resolution_description": f["resolution_description"],
            "resolution_time_hours": hours, "is_closed": is_closed, "is_overdue": overdue,
            "created_date": created.date() if created else None, "closed_date": closed.date() if closed else None,
        })
    return out


def service_performance(silver_rows: list[dict]) -> dict:
    groups: dict = {}
    for r in silver_rows:
        if not r["is_closed"]:
            continue
        k = (r["agency_code"] or "<unknown>", r["complaint_type"] or "<unknown>")
        g = groups.setdefault(k, [0, 0, 0])
        g[0] += 1
        h = r["resolution_time_hours"]
        if h is not None and h >= 0:
            g[1] += round(h * 100)
            g[2] += 1
    return {k: (n, (math.floor((2 * c + t) / (2 * t)) / 100) if t else None) for k, (n, c, t) in groups.items()}


def backlog(silver_rows: list[dict], day: dt.date = SNAPSHOT) -> dict:
    out: dict = {}
    for r in silver_rows:
        cd = r["created_date"]
        if cd is None or cd > day:
            continue
        if r["is_closed"] and not (r["closed_date"] is not None and r["closed_date"] > day):
            continue
        k = (r["status_name"] or "<unknown>", r["agency_code"] or "<unknown>")
        out[k] = out.get(k, 0) + 1
    return out
