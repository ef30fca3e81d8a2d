"""Loading straight from the paged source, and reading many requests at once."""

from __future__ import annotations

import json
import logging
import uuid
from datetime import datetime, timezone
from typing import NamedTuple, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitflow.plans.documents import typed
from orbitflow.plans.ingest import LaunchWarehouse, load_cursor, load_runs
from orbitflow.plans.replay import replay
from orbitflow.session import saved
from orbitflow.sources.landed import parse_envelope, unpack
from orbitflow.sources.paged import register

log = logging.getLogger(__name__)


class Fetched(NamedTuple):
    """What one load from the source did. ``pages`` and ``documents`` are those
    received, None if the request failed."""

    fetch_run: int
    since: Optional[datetime]
    failed: bool
    pages: Optional[int]
    documents: Optional[int]
    inserted: int


def _ask(spark: SparkSession, requests: dict[int, str], sinces: list[Optional[datetime]], fetcher: str) -> DataFrame:
    """The pages that answer the requests, as landed pages with ``error``. Fetch runs
    are fetched in the order of the requests."""
    register(spark)
    answers = spark.read.format("launch_pages").options(
        content="pages", fetcher=fetcher, roots=json.dumps(list(requests.values())),
        sinces=json.dumps([since and since.isoformat() for since in sinces])).load()
    runs = spark.createDataFrame(list(enumerate(requests)), "request int, fetch_run long")
    at = F.timestamp_micros(F.unix_micros(F.current_timestamp()) + F.col("request"))
    return saved(answers.join(F.broadcast(runs), "request").select(
        F.col("page").cast("long").alias("page_uid"), "fetch_run", F.col("page").alias("page_no"),
        at.alias("fetched_at"), at.alias("landed_at"), "body", "error"), "fetched")


def _instant(micros: Optional[int]) -> Optional[datetime]:
    return None if micros is None else datetime.fromtimestamp(micros // 1_000_000, timezone.utc).replace(microsecond=micros % 1_000_000)


def fetch_and_load(spark: SparkSession, wh: LaunchWarehouse, requests: dict[int, str], landing: str,
                   fetcher: str = "orbitflow.sources.paged:HttpPages") -> list[Fetched]:
    """Ask the source for what is newer than the stored launches, and load it.

    ``requests`` gives, for each fetch run, the place that ``fetcher`` reads. The
    latest stored launch instant goes into a request, and pages are read until no
    next one is reported. The answer lands under ``landing`` and is loaded as a unit.
    If a page is missing or unreadable, nothing of its run is landed or loaded.

    Several requests give what one call after the other would, but in a fixed number of
    steps. Each has to ask from the latest launch stored before it. To find these
    instants, all ask from the first one; the answers hold at least what is needed, so
    replaying their load gives the others. Then each request is sent with its own.
    """
    if not requests:
        return []
    start = load_cursor(spark, wh)
    cursors, refused = dict.fromkeys(requests, start), set()
    if len(requests) > 1:
        tried = _ask(spark, requests, [_instant(start)] * len(requests), fetcher)
        refused = {r["fetch_run"] for r in tried.where("error is not null").select("fetch_run").collect()}
        r = replay(spark, tried.drop("error"), wh.stored(spark), start_cursor=start)
        cursors = {x["fetch_run"]: r.cursors[x["run_seq"]] for x in r.run_table.collect()}
    sinces = {run: _instant(cursors[run]) for run in requests}
    pages = _ask(spark, requests, list(sinces.values()), fetcher)
    got = {r["fetch_run"]: r for r in parse_envelope(pages).groupBy("fetch_run").agg(
        F.count("*").alias("pages"), F.max("error").alias("error"),
        F.sum(F.greatest(F.lit(0), F.size("docs_v"))).alias("documents")).collect()}
    failed = [run for run in requests if got[run]["error"] is not None]
    for run in failed:
        log.warning("fetch run %s failed: %s; nothing loaded", run, got[run]["error"])
    # Requests after one that failed only now have asked from launches that it didn't bring.
    order = list(requests)
    until = min((order.index(run) + 1 for run in failed if run not in refused), default=len(order))
    whole = [(run,) for run in order[:until] if got[run]["error"] is None]
    inserted = {}
    if whole:
        landed = f"{landing}/fetched-{uuid.uuid4().hex[:12]}"
        (pages.join(F.broadcast(spark.createDataFrame(whole, "fetch_run long")), "fetch_run", "left_semi")
         .drop("error").write.parquet(landed))
        loaded = load_runs(spark, spark.read.parquet(landed), wh, source="fetch")
        inserted = {r["fetch_run"]: r["count"] for r in loaded.inserted.groupBy("fetch_run").count().collect()}
    done = [Fetched(run, sinces[run], run in failed, *((None, None) if run in failed else (got[run]["pages"], got[run]["documents"])),
                    inserted.get(run, 0)) for run in order[:until]]
    return done + fetch_and_load(spark, wh, {run: requests[run] for run in order[until:]}, landing, fetcher)


def read_requests(spark: SparkSession, roots: str, fetcher: str) -> tuple[DataFrame, DataFrame]:
    """The typed documents of many requests, and the requests that failed.

    ``roots`` is a JSON list of the requests' places and ``fetcher`` what reads them
    (see :mod:`orbitflow.sources.paged`). Both results start with ``request``, the
    place in the list. A failed request gives its error and none of its documents.
    """
    register(spark)
    pages = saved(spark.read.format("launch_pages").options(content="pages", roots=roots, fetcher=fetcher).load(), "requests")
    failed = pages.where("error is not null").select("request", "page", "error")
    whole = parse_envelope(pages.join(failed.select("request"), "request", "left_anti"))
    return typed(unpack(whole.select("request", F.col("page").alias("page_no"), "docs_v"))), failed
