"""Reading launch documents from a paged source, in parallel.

The source serves pages of at most ``limit`` documents, numbered from 1, and
says only whether a next page exists (``hasNextPage``; absent means no).
Reading it page after page is sequential; here the number of pages is found
first with :func:`last_page` (doubling, then bisection on the next-page
flag: about ``2 * log2(pages)`` requests), and then page ranges are fetched
by executors as the partitions of a Python data source. The last range goes on
until no next page is reported, so pages that appear meanwhile are read too. Of
several requests each is read by one task, page by page.

A fetcher is any object with ``text(page, limit, since) -> str``, which returns
the page envelope as JSON text. It must be picklable, since executors call it.
:class:`HttpPages` posts the paging request to a URL, :class:`FolderPages` serves
landed page bodies from a folder on storage every executor can read, and
:class:`FolderDocuments` serves saved documents as the source would.

A page that is missing or cannot be read fails the read: skipping it would move
the load cursor past its documents for good. Read as whole pages, a failure is a
row of its own and ends only the request it belongs to.
"""

from __future__ import annotations

import importlib
import json
import os
import re
import time
import urllib.request
from dataclasses import dataclass
from datetime import datetime
from typing import Iterator, Optional

import pyarrow.fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from orbitflow.session import ship_package

PAGE_LIMIT = 50

ROW_SCHEMA = StructType([
    StructField("page", IntegerType(), False),
    StructField("pos", IntegerType(), False),
    StructField("doc", StringType(), True),
])


WHOLE_PAGES = StructType([
    StructField("page", IntegerType(), False),
    StructField("body", StringType(), True),
    StructField("error", StringType(), True),
])


class UnreadablePage(RuntimeError):
    pass


class Pages:
    """A source of pages; ``fetch`` parses what ``text`` returns."""

    def text(self, page: int, limit: int, since: Optional[str]) -> str:
        raise NotImplementedError

    def fetch(self, page: int, limit: int, since: Optional[str]) -> dict:
        return _envelope(self.text(page, limit, since), page)


@dataclass
class HttpPages(Pages):
    """Posts ``{"query": ..., "options": {...}}`` paging requests to ``url``.

    ``since`` asks only for documents dated strictly after it. Requests have
    a timeout and are retried with back-off; an HTTP error after the retries
    fails the read.
    """

    url: str
    timeout_s: float = 30.0
    retries: int = 3

    def request_body(self, page: int, limit: int, since: Optional[str]) -> dict:
        query = {"date_utc": {"$gt": since}} if since else {}
        return {"query": query,
                "options": {"page": page, "limit": limit, "sort": {"flight_number": "asc"},
                            "populate": ["payloads"]}}

    def text(self, page: int, limit: int, since: Optional[str]) -> str:
        data = json.dumps(self.request_body(page, limit, since)).encode()
        req = urllib.request.Request(self.url, data=data, headers={"Content-Type": "application/json"})
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                    body = resp.read().decode("utf-8")
                _envelope(body, page)
                return body
            except (OSError, ValueError, UnreadablePage):
                if attempt == self.retries:
                    raise
                time.sleep(2 ** attempt)
        raise AssertionError("unreachable")


@dataclass
class _Folder(Pages):
    """``root`` is a local path or the URI of a store that Arrow can read, such as
    ``hdfs://``. A missing root is an error."""

    root: str

    def _read(self, folder: str) -> Optional[str]:
        """The text of the first file of a folder under the root, if there is one."""
        store, root = self._open()
        found = store.get_file_info(pyarrow.fs.FileSelector(f"{root}{folder}", allow_not_found=True))
        files = sorted(f.path for f in found if f.is_file and not f.base_name.startswith(("_", ".")))
        if not files:
            if store.get_file_info(root).type != pyarrow.fs.FileType.Directory:
                raise FileNotFoundError(f"no folder of pages at {self.root}")
            return None
        with store.open_input_stream(files[0]) as stream:
            return stream.read().decode("utf-8").rstrip("\n")

    def _open(self) -> tuple[pyarrow.fs.FileSystem, str]:
        if re.match(r"(?!file:)[A-Za-z][A-Za-z0-9+.-]*:/", self.root):
            return pyarrow.fs.FileSystem.from_uri(self.root)
        return pyarrow.fs.LocalFileSystem(), os.path.abspath(self.root.removeprefix("file:"))


class FolderPages(_Folder):
    """Serves page ``n`` as saved in the text file under ``<root>/page_no=<n>/``.

    The pages are those of one request, so ``limit`` and ``since`` change nothing.
    While the last page is searched, a page that isn't there counts as an empty
    last page; when pages are read, it is an error.
    """

    def text(self, page: int, limit: int, since: Optional[str]) -> str:
        body = self._read(f"/page_no={page}")
        if body is None:
            raise UnreadablePage(f"page {page} is missing")
        return body

    def fetch(self, page: int, limit: int, since: Optional[str]) -> dict:
        body = self._read(f"/page_no={page}")
        return {"docs": [], "hasNextPage": False} if body is None else _envelope(body, page)


class FolderDocuments(_Folder):
    """Serves saved documents as the source would: all, or those dated after
    ``since``, ``limit`` a page. The text file in ``root`` has a line for each
    document, in order: its instant in epoch microseconds, if any, a tab, and its
    JSON text. A first line ``unreadable`` makes all pages unreadable."""

    _answers = None

    def text(self, page: int, limit: int, since: Optional[str]) -> str:
        if self._answers is None:
            lines = [line.split("\t", 1) for line in (self._read("") or "").split("\n") if line]
            after = since and round(datetime.fromisoformat(since).timestamp() * 1_000_000)
            self._answers = None if lines and lines[0] == ["unreadable"] else [
                doc for at, doc in lines if since is None or at and int(at) > after]
        if self._answers is None:
            return "{"
        docs = self._answers[(page - 1) * limit:page * limit]
        more = json.dumps(page * limit < len(self._answers))
        return f'{{"docs": [{", ".join(docs)}], "hasNextPage": {more}}}'


def _envelope(body: str, page: int) -> dict:
    try:
        env = json.loads(body)
    except ValueError as exc:
        raise UnreadablePage(f"page {page} is not readable JSON") from exc
    if not isinstance(env, dict):
        raise UnreadablePage(f"page {page} is not a JSON object")
    return env


def has_next(envelope: dict) -> bool:
    return envelope.get("hasNextPage") is True


def last_page(fetcher, limit: int = PAGE_LIMIT, since: Optional[str] = None) -> tuple[int, int]:
    """``(pages, requests)``: the number of the last page, found with the
    next-page flag alone, and how many pages were requested to find it."""
    probes = 0

    def nxt(p: int) -> bool:
        nonlocal probes
        probes += 1
        return has_next(fetcher.fetch(p, limit, since))

    if not nxt(1):
        return 1, probes
    lo, hi = 1, 2
    while nxt(hi):
        lo, hi = hi, hi * 2
    # Page lo has a next page and page hi has none: the last page is the
    # smallest page in (lo, hi] without one.
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if nxt(mid):
            lo = mid
        else:
            hi = mid
    return hi, probes


def fetchers_from_options(options: dict) -> list:
    """Build the fetchers named by ``fetcher`` (``module:Class``, default
    :class:`HttpPages`): one for the ``url`` or ``root`` option, or one for each
    of ``roots``."""
    spec = options.get("fetcher", "orbitflow.sources.paged:HttpPages")
    module, _, name = spec.partition(":")
    cls = getattr(importlib.import_module(module), name)
    if "roots" in options:
        return [cls(root) for root in json.loads(options["roots"])]
    return [cls(options["root"] if "root" in options else options["url"])]


class PageRange(InputPartition):
    """Pages ``first`` to ``last`` of a request; without ``last``, on until no next
    page is reported."""

    def __init__(self, request: int, fetcher: Pages, first: int, last: Optional[int], since: Optional[str] = None):
        super().__init__((request, first, last))
        self.request = request
        self.fetcher = fetcher
        self.since = since
        self.first = first
        self.last = last


class LaunchPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.limit = int(options.get("limit", PAGE_LIMIT))
        self.since = options.get("since")
        self.numbered = "roots" in options
        self.per_partition = int(options.get("pagesPerPartition", 4))
        self.whole = options.get("content", "documents") == "pages"

    def __getstate__(self) -> dict:
        # Each task gets its own request with its range, not the options of all.
        return self.__dict__ | {"options": {}}

    def partitions(self):
        fetchers = fetchers_from_options(self.options)
        if self.numbered or self.whole:
            sinces = json.loads(self.options["sinces"]) if "sinces" in self.options else [self.since] * len(fetchers)
            return [PageRange(request, fetcher, 1, None, since)
                    for request, (fetcher, since) in enumerate(zip(fetchers, sinces, strict=True))]
        pages = int(self.options["pages"]) if "pages" in self.options else last_page(fetchers[0], self.limit, self.since)[0]
        step = max(1, self.per_partition)
        return [PageRange(0, fetchers[0], p, p + step - 1 if p + step <= pages else None, self.since) for p in range(1, pages + 1, step)]

    def read(self, partition: Optional[PageRange]) -> Iterator[tuple]:
        if partition is None:  # there are no requests
            return
        numbered = (partition.request,) if self.numbered else ()
        page, more = partition.first, True
        while more:
            try:
                body = partition.fetcher.text(page, self.limit, partition.since)
                envelope = _envelope(body, page)
            except (OSError, UnreadablePage) as exc:
                if not self.whole:
                    raise
                yield (*numbered, page, None, str(exc))
                return
            if self.whole:
                yield (*numbered, page, body, None)
            else:
                docs = envelope.get("docs")
                for pos, doc in enumerate(docs if isinstance(docs, list) else ()):
                    yield (*numbered, page, pos, json.dumps(doc, ensure_ascii=False))
            more = has_next(envelope) if partition.last is None else page < partition.last
            page += 1


class LaunchPagesSource(DataSource):
    """``spark.read.format("launch_pages")``: one row per document,
    ``(page, pos, doc)`` with the document as JSON text.

    Options: ``url`` (with the default HTTP fetcher) or ``root`` and
    ``fetcher`` (``module:Class``); ``roots``, a JSON list, instead of ``root``
    reads several requests, and rows start with ``request``, the place in that
    list from 0; ``limit`` (50); ``since`` (ISO instant);
    ``sinces``, a JSON list of one instant or null for each of ``roots``; ``pages`` (about how many there are, which skips the search for the last);
    ``pagesPerPartition`` (4); ``content=pages`` for one row per page instead,
    ``(page, body, error)``, of which the last of a failed request has an error.
    """

    @classmethod
    def name(cls) -> str:
        return "launch_pages"

    def schema(self):
        row = WHOLE_PAGES if self.options.get("content") == "pages" else ROW_SCHEMA
        if "roots" in self.options:
            return StructType([StructField("request", IntegerType(), False), *row])
        return row

    def reader(self, schema) -> DataSourceReader:
        return LaunchPagesReader(self.options)


def register(spark) -> None:
    """Register the ``launch_pages`` format; the package is shipped to the
    Python workers that run the reads."""
    ship_package(spark)
    spark.dataSource.register(LaunchPagesSource)
