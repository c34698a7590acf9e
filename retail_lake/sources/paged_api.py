"""The paged product API as a Spark data source.

``spark.read.format("paged_products")`` fetches the pages of one feed run on
executors and returns them in the ``feed_pages`` shape, ready for
``retail_lake.plans.ingest``: one row per page with its HTTP status and raw
body. The driver reads page 1 once to learn ``totalPages`` and splits pages
1..min(totalPages, max_pages) into ranges of ``pages_per_partition``, one input
partition each, so the number of concurrent requests stays bounded. When page 1
gives no page count, every page up to ``max_pages`` is requested; the paging
stop rules are applied afterwards by the landing job, not here.

Options: ``base_url``, ``api_key``, ``fields`` (comma list), ``page_size``
(100), ``max_pages`` (50), ``pages_per_partition`` (5), ``timeout`` (30 s),
``feed_id``, ``run_date`` (YYYY-MM-DD), ``attempt`` (1), and ``transport``:
``http`` (default) or ``files``, which reads ``page-<n>.json`` (and an
optional ``page-<n>.status``) from the folder named by ``base_url``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import os
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from retail_lake.schemas import FEED_PAGES


class FileTransport:
    """Pages stored as files: ``page-<n>.json`` and optional
    ``page-<n>.status`` (an HTTP status code). A missing page is a 404."""

    def __init__(self, folder: str):
        self.folder = folder

    def get(self, page: int) -> tuple[int, str | None]:
        body_path = os.path.join(self.folder, f"page-{page}.json")
        status_path = os.path.join(self.folder, f"page-{page}.status")
        if not os.path.exists(body_path):
            return 404, None
        status = 200
        if os.path.exists(status_path):
            with open(status_path) as f:
                status = int(f.read().strip())
        with open(body_path, encoding="utf-8") as f:
            return status, f.read()


class HttpTransport:
    """GET ``base_url?format=json&page=<n>&pageSize=<size>[&show=<fields>][&apiKey=<key>]``.
    HTTP error statuses are returned with their body; other failures raise."""

    def __init__(self, base_url: str, api_key: str | None, fields: str | None,
                 page_size: int, timeout: float):
        self.base_url, self.api_key, self.fields = base_url, api_key, fields
        self.page_size, self.timeout = page_size, timeout

    def get(self, page: int) -> tuple[int, str | None]:
        params = {"format": "json", "page": page, "pageSize": self.page_size}
        if self.fields:
            params["show"] = self.fields
        if self.api_key:
            params["apiKey"] = self.api_key
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body


def _transport(options: dict):
    kind = options.get("transport", "http")
    if kind == "files":
        return FileTransport(options["base_url"])
    if kind == "http":
        return HttpTransport(options["base_url"], options.get("api_key"), options.get("fields"),
                             int(options.get("page_size", 100)), float(options.get("timeout", 30)))
    raise ValueError(f"unknown transport {kind!r}")


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


class PagedProductReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.max_pages = int(options.get("max_pages", 50))
        self.per_partition = int(options.get("pages_per_partition", 5))
        self.feed_id = int(options.get("feed_id", 0))
        self.run_date = _dt.date.fromisoformat(options.get("run_date", _dt.date.today().isoformat()))
        self.attempt = int(options.get("attempt", 1))

    def partitions(self):
        status, body = _transport(self.options).get(1)
        last = self.max_pages
        if status == 200 and body:
            try:
                total = json.loads(body).get("totalPages")
                if isinstance(total, int) and total > 0:
                    last = min(total, self.max_pages)
            except (ValueError, AttributeError):
                pass
        return [PageRange(p, min(p + self.per_partition - 1, last))
                for p in range(1, last + 1, self.per_partition)]

    def read(self, partition: PageRange):
        transport = _transport(self.options)
        for page in range(partition.first, partition.last + 1):
            status, body = transport.get(page)
            fetched = _dt.datetime.now(_dt.timezone.utc)
            key = f"{self.feed_id}|{self.run_date.isoformat()}|{self.attempt}|{page}"
            response_id = int.from_bytes(hashlib.blake2b(key.encode(), digest_size=8).digest()) >> 1
            yield (response_id, self.feed_id, self.run_date, self.attempt, page, status, body, fetched)


class PagedProductSource(DataSource):
    """Data source name: ``paged_products``."""

    @classmethod
    def name(cls) -> str:
        return "paged_products"

    def schema(self):
        return FEED_PAGES

    def reader(self, schema):
        return PagedProductReader(self.options)


def register(spark) -> None:
    """Make ``format("paged_products")`` available in this session."""
    from retail_lake.settings import ship_package

    ship_package(spark)
    spark.dataSource.register(PagedProductSource)
