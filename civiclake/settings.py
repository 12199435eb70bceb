"""Run parameters shared by the jobs: clocks, snapshot day, sentinels, labels.

Clocks are resolved once per run and passed to every operator as literals, so
one refresh sees a single load time and a single snapshot day.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

#: Source-record id written to bronze when a record has no usable ``unique_key``.
MISSING_SOURCE_ID = "<missing-source-record-id>"
#: Label that marts and reports show for a null grouping value.
UNKNOWN_LABEL = "<unknown>"
#: Label for a null status in status transitions.
NO_STATUS_LABEL = "<none>"

SOURCE_LANDED = "landed_file"
SOURCE_API = "open_data_api"

#: Default landing layout; a batch file is ``<prefix>/ingest_date=<d>/batch_<id>.json``.
LANDING_PREFIX = "raw/service_requests"

#: Statuses that close a request, compared lower-cased.
CLOSED_STATUSES = ("closed", "resolved")

#: Canonical borough names and the spellings that map onto them (after trim,
#: upper-case and whitespace collapse).
BOROUGH_ALIASES = {
    "BKLYN": "BROOKLYN",
    "BK": "BROOKLYN",
    "BX": "BRONX",
    "NEW YORK": "MANHATTAN",
    "MN": "MANHATTAN",
    "QN": "QUEENS",
    "SI": "STATEN ISLAND",
}
#: Borough values the silver gate accepts.
EXPECTED_BOROUGHS = ("BROOKLYN", "QUEENS", "MANHATTAN", "BRONX", "STATEN ISLAND", "UNSPECIFIED")

#: API paging stops after this many pages in one run.
MAX_API_PAGES = 10


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> _dt.datetime:
    return _dt.datetime(year, month, day, hour, minute, second, tzinfo=_dt.timezone.utc)


@dataclass(frozen=True)
class RunClock:
    """Clocks of one run.

    ``load_ts`` stamps silver and gold rows and decides ``is_overdue``;
    ``ingest_ts`` stamps bronze rows; ``snapshot_day`` is the backlog day.
    """

    load_ts: _dt.datetime = utc(2024, 7, 20)
    ingest_ts: _dt.datetime = utc(2024, 7, 20)
    snapshot_day: _dt.date = _dt.date(2024, 5, 15)

    @staticmethod
    def now() -> "RunClock":
        now = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
        return RunClock(load_ts=now, ingest_ts=now, snapshot_day=now.date())


#: The clock of the reproducible reference run over the stored extracts.
DEFAULT_CLOCK = RunClock()
