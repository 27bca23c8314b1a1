"""Fetch numbered pages of a JSON API on the executors.

The API serves pages 1, 2, ... per collection (``resource``) and ends with an empty page;
no total is known. A resource is one unit of work: its pages are requested in small blocks,
side by side, and reading stops after the block that holds the first empty page. So at most
one block of requests is wasted per resource, and resources spread over the executors.
Fetching is idempotent, so a lost task is simply repeated.

Rows have the shape of the raw pages table: ``page_id``, ``resource``, ``page_number``,
``fetched_at``, ``body``. The first empty page is among them.

:func:`fetch_pages` takes the resources from a table, however many there are. The data
source takes a given list::

    register(spark)
    pages = (spark.read.format("paged_api")
             .option("url_template", "https://host/api/{resource}?page={page}")
             .option("resources", json.dumps(["rides_a", "rides, b"])).option("max_pages", 11).load())
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

PAGE_SCHEMA = "page_id bigint, resource string, page_number int, fetched_at timestamp, body string"


def request_page(url: str, timeout: float = 30, missing_is_empty: bool = True) -> str:
    """The body behind ``url``; a page that does not exist reads as an empty one."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.read().decode("utf-8")
    except urllib.error.URLError as err:
        missing = ((isinstance(err, urllib.error.HTTPError) and err.code == 404)
                   or isinstance(err.reason, FileNotFoundError))
        if not (missing_is_empty and missing):
            raise
        return "[]"


def pages_of(resource: str, template: str, max_pages: int, block: int = 4,
             request: Callable[[str], str] = request_page) -> Iterator[tuple[int, dt.datetime, str]]:
    """(page_number, fetched_at, body) from page 1 to the first empty page or ``max_pages``.

    ``template`` holds ``{resource}`` and ``{page}``; the name is escaped for the URL.
    """
    name = quote(resource, safe="")
    with ThreadPoolExecutor(max_workers=block) as pool:
        for first in range(1, max_pages + 1, block):
            numbers = range(first, min(first + block, max_pages + 1))
            bodies = pool.map(request, [template.format(resource=name, page=number) for number in numbers])
            for number, body in zip(numbers, list(bodies)):
                yield number, dt.datetime.now(dt.timezone.utc), body
                if json.loads(body) == []:
                    return


def fetch_pages(resources: DataFrame, template: str, max_pages: int, block: int = 4) -> DataFrame:
    """The pages of every resource in ``resources`` (a column ``resource`` of distinct names)."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, resource in zip(*(column.to_pylist() for column in batch.columns)):
                rows = [(place * (max_pages + 1) + number, resource, number, fetched_at, body)
                        for number, fetched_at, body in pages_of(resource, template, max_pages, block)]
                kinds = (pa.int64(), pa.string(), pa.int32(), pa.timestamp("us", "UTC"), pa.string())
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                      names=["page_id", "resource", "page_number", "fetched_at", "body"])

    spread = resources.select("resource").repartition("resource")
    return spread.select(F.monotonically_increasing_id().alias("place"), "resource").mapInArrow(fetch, PAGE_SCHEMA)


class ResourceRequest(InputPartition):
    def __init__(self, place: int, resource: str):
        self.place = place
        self.resource = resource


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.template = options["url_template"]
        self.resources = json.loads(options["resources"])
        self.max_pages = int(options.get("max_pages", 11))
        self.block = int(options.get("block_pages", 4))
        self.timeout = float(options.get("timeout_seconds", 30))
        self.missing_is_empty = options.get("missing_page_is_empty", "true").lower() == "true"

    def partitions(self) -> list[ResourceRequest]:
        return [ResourceRequest(place, resource) for place, resource in enumerate(self.resources)]

    def read(self, partition: ResourceRequest) -> Iterator[tuple]:
        request = lambda url: request_page(url, self.timeout, self.missing_is_empty)
        for number, fetched_at, body in pages_of(partition.resource, self.template, self.max_pages, self.block, request):
            yield partition.place * (self.max_pages + 1) + number, partition.resource, number, fetched_at.replace(tzinfo=None), body


class PagedApiDataSource(DataSource):
    """``format("paged_api")``: options ``url_template`` (with ``{resource}`` and
    ``{page}``), ``resources`` (a JSON list of names), ``max_pages`` (inclusive cap, default 11),
    ``block_pages`` (requested side by side, default 4), ``timeout_seconds`` and ``missing_page_is_empty``."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema: StructType) -> PagedApiReader:
        return PagedApiReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("paged_api")`` available in this session."""
    spark.dataSource.register(PagedApiDataSource)
