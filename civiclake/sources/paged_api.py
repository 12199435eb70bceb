"""A Spark data source that pages through a records endpoint on the executors.

Each of the ``max_pages`` planned pages is one input partition, fetched by a
task with ``$limit``/``$offset`` and the optional ``$order`` and ``$where``
(``field >= 'since'``) parameters.  Every fetch attempt becomes one row in the
same shape as stored API pages (run_id, page_number, page_offset, page_limit,
request_url, fetched_at, http_status, body), so the page walk, run rejection
and ingest of :mod:`civiclake.sources.api` apply unchanged: paging stops at
the first short, empty or missing page.  Pages past the end cost one small
request each, bounded by ``max_pages``.  Land the pages once (each action
would fetch again) before ingesting them.
"""

from __future__ import annotations

import datetime as _dt
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator

from pyarrow.fs import FileSystem, FileSelector
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

# The reader runs on executors; ship this module by value so they need only PySpark.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = (
    "run_id string, page_number int, page_offset bigint, page_limit int, request_url string, "
    "fetched_at timestamp, http_status int, body string"
)
RETRY_STATUSES = (429, 500, 502, 503, 504)


def page_url(base_url: str, limit: int, offset: int, field: str | None, since: str | None, order_by: str | None) -> str:
    """The request URL of one page."""
    params = {"$limit": str(limit), "$offset": str(offset)}
    if order_by:
        params["$order"] = order_by
    if field and since is not None:
        params["$where"] = f"{field} >= '{since}'"
    sep = "&" if "?" in base_url else "?"
    return base_url + sep + urllib.parse.urlencode(params)


def http_fetch(url: str, timeout: float) -> tuple[int, str]:
    """GET one page; (status, body text).  HTTP errors keep their status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def file_fetch(url: str, timeout: float) -> tuple[int, str]:
    """Serve a page from saved responses, ``<folder>/<offset>.json`` on any file system that Arrow can open.

    The last saved page must be a short or empty one, as the last answer of an
    endpoint is.  Requests beyond it get an empty list; any other missing page is an error.
    """
    base, _, query = url.partition("?")
    asked = urllib.parse.parse_qs(query)
    offset, limit = int(asked["$offset"][0]), int(asked["$limit"][0])
    files, folder = FileSystem.from_uri(base)

    def read(at: int) -> str:
        with files.open_input_stream(f"{folder}/{at}.json") as page:
            return page.read().decode("utf-8")

    saved = [int(f.base_name.removesuffix(".json")) for f in files.get_file_info(FileSelector(folder)) if f.base_name.removesuffix(".json").isdigit()]
    if offset in saved:
        return 200, read(offset)
    if not saved or offset < max(saved) or len(json.loads(read(max(saved)))) >= limit:
        raise FileNotFoundError(f"no saved answer for offset {offset} in {base}")
    return 200, "[]"


FETCHERS = {"http": http_fetch, "files": file_fetch}


def fetch_attempts(options: dict, offset: int, limit: int) -> Iterator[tuple]:
    """One row per attempt at a page; the last is the first answer that is not worth a retry."""
    url = page_url(options["url"], limit, offset, options.get("field"), options.get("since"), options.get("order_by"))
    fetch = FETCHERS[options.get("fetcher", "http")]
    for attempt in range(int(options.get("attempts", "3"))):
        status, body = fetch(url, float(options.get("timeout", "30")))
        fetched = _dt.datetime.now(_dt.timezone.utc)
        yield (options["run_id"], offset // int(options["page_size"]), offset, limit, url, fetched, status, body)
        if status not in RETRY_STATUSES:
            break
        time.sleep(min(2**attempt, 30))


class _PageReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        first = int(self.options.get("first_page", "0"))
        return [InputPartition(first + k) for k in range(int(self.options["max_pages"]))]

    def read(self, partition):
        limit = int(self.options["page_size"])
        yield from fetch_attempts(self.options, partition.value * limit, limit)


class _PageStream(DataSourceStreamReader):
    """Pages as a stream whose offset is the number of records served before it.

    ``first_record`` says how many records earlier runs have committed.  A
    micro-batch ends at the next multiple of ``batch_records``, or where the
    endpoint has no more.
    """

    def __init__(self, options: dict):
        self.options = options
        self.size = int(options["page_size"])

    def initialOffset(self):
        return {"records": 0}

    def _page(self, offset: int, limit: int) -> tuple[tuple, int]:
        """The answer for a page and the number of its records; anything but a list is an error."""
        *_, row = fetch_attempts(self.options, offset, limit)
        status, body = row[-2:]
        records = json.loads(body) if status == 200 else None
        if not isinstance(records, list):
            raise ValueError(f"the answer at offset {offset} is not a list (status {status})")
        return row, len(records)

    def latestOffset(self):
        """Find the end by bisection: pages before ``low`` are full, those from ``high`` on are empty or of a later batch."""
        start, batch = int(self.options.get("first_record", "0")), int(self.options["batch_records"])
        limit = (start // batch + 1) * batch
        low, high = 0, -(-(limit - start) // self.size)
        while low < high:
            middle = (low + high) // 2
            found = self._page(start + middle * self.size, self.size)[1]
            if 0 < found < self.size:
                return {"records": min(limit, start + middle * self.size + found)}
            low, high = (middle + 1, high) if found else (low, middle)
        return {"records": min(limit, start + low * self.size)}

    def partitions(self, start, end):
        first, last = start["records"], end["records"]
        if last < first:
            raise ValueError(f"the endpoint serves {last} records, but {first} are loaded already")
        return [InputPartition((at, min(self.size, last - at))) for at in range(first, last, self.size)]

    def read(self, partition):
        offset, expected = partition.value
        row, found = self._page(offset, expected)
        if found != expected:
            raise ValueError(f"the answer at offset {offset} has {found} records instead of {expected}")
        yield row


class PagedApiSource(DataSource):
    """``spark.read.format("civiclake_paged_api")``, or ``readStream``, with url, page_size, max_pages and optional
    field, since, order_by, timeout, attempts, fetcher (``http`` or ``files``) and run_id."""

    @classmethod
    def name(cls) -> str:
        return "civiclake_paged_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema):
        return _PageReader(dict(self.options))

    def streamReader(self, schema):
        return _PageStream(dict(self.options))


def read_paged_api(
    spark: SparkSession,
    url: str,
    page_size: int = 1000,
    max_pages: int = 10,
    field: str | None = "created_date",
    since: str | None = None,
    order_by: str | None = "created_date ASC, unique_key ASC",
    timeout: float = 30,
    fetcher: str = "http",
    run_id: str | None = None,
    first_page: int = 0,
) -> DataFrame:
    """Fetch up to ``max_pages`` pages from ``first_page`` on in parallel; rows in the stored-page shape.

    The default order adds ``unique_key`` so pages do not overlap on equal
    creation times.  A page size or page cap below 1 is an error.
    """
    if page_size < 1 or max_pages < 1:
        raise ValueError("page_size and max_pages must be positive")
    if fetcher not in FETCHERS:
        raise ValueError(f"unknown fetcher {fetcher!r}; use one of {sorted(FETCHERS)}")
    spark.dataSource.register(PagedApiSource)
    reader = (
        spark.read.format(PagedApiSource.name())
        .option("url", url)
        .option("page_size", str(page_size))
        .option("max_pages", str(max_pages))
        .option("timeout", str(timeout))
        .option("fetcher", fetcher)
        .option("run_id", run_id or str(uuid.uuid4()))
        .option("first_page", str(first_page))
    )
    if field:
        reader = reader.option("field", field)
    if since is not None:
        reader = reader.option("since", since)
    if order_by:
        reader = reader.option("order_by", order_by)
    return reader.load()


def stream_paged_api(
    spark: SparkSession,
    url: str,
    first_record: int,
    page_size: int = 1000,
    batch_records: int = 64_000,
    order_by: str = "created_date ASC, unique_key ASC",
    fetcher: str = "http",
) -> DataFrame:
    """The endpoint's pages as a stream, for a load that has committed ``first_record`` records so far."""
    if page_size < 1 or batch_records < 1:
        raise ValueError("page_size and batch_records must be positive")
    if fetcher not in FETCHERS:
        raise ValueError(f"unknown fetcher {fetcher!r}; use one of {sorted(FETCHERS)}")
    spark.dataSource.register(PagedApiSource)
    options = {"url": url, "first_record": first_record, "page_size": page_size, "batch_records": batch_records, "order_by": order_by, "fetcher": fetcher, "run_id": str(uuid.uuid4())}
    return spark.readStream.format(PagedApiSource.name()).options(**options).load()
