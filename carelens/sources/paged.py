"""A paged JSON portal as a Spark data source (Python Data Source API).

``spark.read.format("paged_portal")`` plans one input partition per page
from a known row count, so executors fetch pages in parallel instead of one
client walking the offsets.  Each row is one page: ``page_offset``,
``page_limit``, ``http_status`` and the raw ``body``; landing and parsing
are the same Spark jobs as for the landed page table
(``carelens.sources.portal``).

Options:

* ``row_count`` (required): rows of the dataset for this filter, from a
  count request.  Pages cover offsets ``0, L, 2L, ...`` up to and including
  the first page that must be short (possibly empty).
* ``page_limit``: rows per page (default 10000).
* ``fetcher``: ``files`` (default) reads ``<location>/<offset>.json`` in a folder that all executors mount;
  ``http`` requests ``<location>?$limit=L&$offset=O&$order=:id`` (plus
  ``query`` as URL parameters) with retries.
* ``location``: the folder or base URL.  ``query``: filter parameters for
  ``http``, such as ``facility_id=1234``.  ``retries``: attempts per page
  (default 3).

Offsets are only safe under a total order on an unchanging dataset, which
is why pages are ordered by the record id and landing keeps each record's
first occurrence.

Responses that a client has saved as files are read by ``saved_page_stream``, in any
store that Spark reads.
"""

from __future__ import annotations

import math
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "page_offset bigint, page_limit int, http_status int, body string"
#: The text of a saved response, and what the names of its folders say about the fetch.
SAVED_PAGE_SCHEMA = "body string, run_id bigint, dataset_tag string, page_offset bigint, fetched_at timestamp, http_status int"


def page_offsets(row_count: int, page_limit: int) -> list[int]:
    """Offsets of every page needed to read ``row_count`` rows, the final short (or empty) page included."""
    pages = math.floor(row_count / page_limit) + 1
    return [i * page_limit for i in range(pages)]


def fetch_file(location: str, offset: int, limit: int, query: str, retries: int) -> tuple[int, str]:
    try:
        with open(f"{location.rstrip('/')}/{offset}.json", encoding="utf-8") as handle:
            return 200, handle.read()
    except FileNotFoundError:
        return 404, '{"error": true, "message": "page not found"}'


def fetch_http(location: str, offset: int, limit: int, query: str, retries: int) -> tuple[int, str]:
    params = urllib.parse.parse_qsl(query, keep_blank_values=True) if query else []
    params += [("$limit", str(limit)), ("$offset", str(offset)), ("$order", ":id")]
    url = f"{location}?{urllib.parse.urlencode(params)}"
    status, body = 0, ""
    for attempt in range(max(1, retries)):
        try:
            with urllib.request.urlopen(url, timeout=60) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", "replace")
        except OSError as err:
            status, body = 0, str(err)
        time.sleep(min(30, 2 ** attempt))
    return status, body


FETCHERS = {"files": fetch_file, "http": fetch_http}


class PagePartition(InputPartition):
    def __init__(self, offset: int):
        super().__init__(offset)
        self.offset = offset


class PagedPortalReader(DataSourceReader):
    def __init__(self, options: dict):
        self.row_count = int(options["row_count"])
        self.page_limit = int(options.get("page_limit", 10000))
        self.fetcher = options.get("fetcher", "files")
        self.location = options["location"]
        self.query = options.get("query", "")
        self.retries = int(options.get("retries", 3))

    def partitions(self):
        return [PagePartition(o) for o in page_offsets(self.row_count, self.page_limit)]

    def read(self, partition):
        status, body = FETCHERS[self.fetcher](self.location, partition.offset, self.page_limit, self.query,
                                              self.retries)
        yield (partition.offset, self.page_limit, status, body)


class PagedPortalSource(DataSource):
    """``paged_portal``: one row per page of a paged JSON dataset."""

    @classmethod
    def name(cls) -> str:
        return "paged_portal"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedPortalReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.read.format("paged_portal")`` available in this session."""
    spark.dataSource.register(PagedPortalSource)


def saved_page_stream(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """Saved page responses as a stream: one row per file, with the columns of ``SAVED_PAGE_SCHEMA``.

    A client saves each response as a file of its own under
    ``run_id=<n>/dataset_tag=<tag>/page_offset=<n>/fetched_at=<time>/http_status=<code>/``.
    The stream's checkpoint records which files have been read, so a restarted stream
    goes on with new ones.  At least one file must be there when the stream first
    starts, because the folder names are recognised then.
    """
    reader = spark.readStream.schema(SAVED_PAGE_SCHEMA).option("wholetext", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.format("text").load(location)
