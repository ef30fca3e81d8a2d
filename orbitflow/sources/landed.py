"""Landed page envelopes: choosing one copy per page, run order, unpacking.

A lander writes every fetched page as one row ``(page_uid, fetch_run,
page_no, fetched_at, landed_at, body)``. Pages can land twice (retries, or
the very same row twice) and late. The rules:

* the chosen copy of ``(fetch_run, page_no)`` is the row with the earliest
  ``landed_at``, then the smallest ``page_uid``;
* a body is readable when it is one JSON object;
* runs are ordered by their earliest ``fetched_at``, then ``fetch_run``;
* entries are ordered by run, ``page_no`` and position in ``docs``.

Bodies are parsed once into variants; every later step reads typed columns.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.functions.coerce import json_string

#: Only a JSON object can be read as this type. It names no field of a page, so that
#: telling whether a body is readable copies none of its documents.
ANY_OBJECT = "struct<`__probe`: variant>"

# Column order of an unpacked entry, the unit most jobs work on.
ENTRY_KEY = ("fetch_run", "page_no", "pos")


def mark_chosen(landed: DataFrame) -> DataFrame:
    """Add ``chosen``: true for exactly one row per ``(fetch_run, page_no)``."""
    w = Window.partitionBy("fetch_run", "page_no").orderBy("landed_at", "page_uid")
    return landed.withColumn("chosen", F.row_number().over(w) == 1)


def chosen_pages(landed: DataFrame, partitions: Optional[int] = None) -> DataFrame:
    """One row per fetched page: its chosen landed copy.

    The pages are hash-partitioned by page key into ``partitions`` (default:
    the session's shuffle partitions) before the copies are ranked. The
    window reuses that partitioning, so this is the only shuffle of the
    bodies, and the explicit count keeps the CPU-heavy parsing and
    validation that follow spread over that many tasks even when the bodies
    are few bytes in all.
    """
    n = partitions or int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = Window.partitionBy("fetch_run", "page_no").orderBy("landed_at", "page_uid")
    return (landed.repartition(n, "fetch_run", "page_no")
                  .withColumn("_rn", F.row_number().over(w))
                  .where(F.col("_rn") == 1).drop("_rn"))


PAGE_COLUMNS = ("page_uid", "fetch_run", "page_no", "fetched_at", "landed_at", "body")


def parse_envelope(pages: DataFrame) -> DataFrame:
    """Parse ``body`` once: adds ``body_v``, ``readable`` and ``docs_v``."""
    body_v = F.try_parse_json("body")
    return (pages.withColumn("body_v", body_v)
                 .withColumn("readable",
                             F.try_variant_get("body_v", "$", ANY_OBJECT).isNotNull())
                 .withColumn("docs_v", F.when(F.col("readable"),
                                              F.try_variant_get("body_v", "$.docs", "array<variant>"))))


def run_order(pages: DataFrame) -> DataFrame:
    """One row per fetch run: ``run_seq`` (1-based), ``first_fetched_at``,
    ``pages`` (distinct page numbers), ``unreadable_pages`` and ``refused``.

    ``pages`` must be the chosen pages with ``readable`` set. The result has
    one row per run, a small table; the ordering window runs over it alone.
    """
    runs = pages.groupBy("fetch_run").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.countDistinct("page_no").alias("pages"),
        F.sum(F.when(~F.col("readable"), 1).otherwise(0)).cast("long").alias("unreadable_pages"),
    )
    w = Window.orderBy("first_fetched_at", "fetch_run")
    return (runs.withColumn("run_seq", F.row_number().over(w))
                .withColumn("refused", F.col("unreadable_pages") > 0))


def unpack(pages: DataFrame, keep_pages: bool = False) -> DataFrame:
    """One row per element of each page's ``docs``: ``pos``, ``doc_id``,
    ``entry_v`` (the element as a variant) and ``entry`` (as JSON text).

    Absent, null or non-array ``docs``, empty ones and unreadable bodies give no
    rows, or with ``keep_pages`` one row without ``pos``.
    """
    explode = F.posexplode_outer if keep_pages else F.posexplode
    exploded = pages.select(
        *[c for c in pages.columns if c not in ("body", "body_v", "docs_v")],
        explode("docs_v").alias("pos", "entry_v"),
    )
    return (exploded
            .withColumn("pos", F.col("pos").cast("int"))
            .withColumn("doc_id", json_string(F.try_variant_get("entry_v", "$.id", "variant")))
            .withColumn("entry", F.to_json("entry_v")))


def landed_entries(landed: DataFrame) -> DataFrame:
    """Entries of the chosen copies of all pages, with their run's order.

    Columns: ``fetch_run, page_no, pos, run_seq, refused, doc_id, entry,
    entry_v``. The run table has one row per run.
    """
    pages = parse_envelope(chosen_pages(landed.select(*PAGE_COLUMNS)))
    runs = run_order(pages.select("fetch_run", "page_no", "fetched_at", "readable"))
    entries = unpack(pages.select("fetch_run", "page_no", "body_v", "docs_v"))
    return entries.join(runs.select("fetch_run", "run_seq", "refused"), "fetch_run")
