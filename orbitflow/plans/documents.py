"""Typed landed documents and their stored (normalised) form."""

from __future__ import annotations

from collections.abc import Callable
from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitflow.functions.coerce import numbers_by_value
from orbitflow.functions.instants import launch_delay_seconds, parse_instant
from orbitflow.operators.nested import known_mass_sum
from orbitflow.operators.validate import validate
from orbitflow.session import saved
from orbitflow.sources.landed import PAGE_COLUMNS, chosen_pages, parse_envelope, run_order, unpack

JSON_WITH_NULLS = {"ignoreNullFields": "false"}


def normalised(doc: Column) -> Column:
    """The stored form of a valid typed document: the delay is recomputed
    from its two date texts, whatever was sent."""
    delay = launch_delay_seconds(doc["date_utc"], doc["static_fire_date_utc"])
    return doc.withField("launch_delay_seconds", delay)


def doc_json(doc: Column) -> Column:
    """A typed document as JSON text, every field kept and nulls written."""
    return F.to_json(doc, JSON_WITH_NULLS)


def content(doc: Column) -> Column:
    """A digest of a typed document that is equal for equal JSON values, the computed
    delay aside. Only free-form parts can write one number in several ways."""
    free = F.to_json(F.struct(doc["failures"].alias("failures"), doc["crew"].alias("crew")), JSON_WITH_NULLS)
    rest = F.to_json(doc.dropFields("launch_delay_seconds", "failures", "crew"), JSON_WITH_NULLS)
    return F.sha2(F.concat(rest, numbers_by_value(free)), 256)


def typed(entries: DataFrame) -> DataFrame:
    """Unpacked entries, validated and typed.

    Adds ``is_object``, ``faults``, ``valid``, ``doc`` (the normalised record, NULL
    unless valid), and flat columns ``id``, ``upcoming``, ``date_utc`` and
    ``launch_ts`` read from it. The entry variant itself is dropped.
    """
    return (validate(entries)
            .withColumn("doc", F.when(F.col("valid"), normalised(F.col("doc"))))
            .withColumn("id", F.col("doc.id"))
            .withColumn("upcoming", F.col("doc.upcoming"))
            .withColumn("date_utc", F.col("doc.date_utc"))
            .withColumn("launch_ts", parse_instant(F.col("doc.date_utc")))
            .drop("entry_v"))


def unpacked_pages(landed: DataFrame, keep_pages: bool = False) -> DataFrame:
    """The entries of the chosen copies of all pages, without their run's order."""
    pages = parse_envelope(chosen_pages(landed.select(*PAGE_COLUMNS)))
    return unpack(pages.select("fetch_run", "page_no", "fetched_at", "readable", "docs_v"), keep_pages)


def typed_runs(landed: DataFrame, prepare: Optional[Callable[[DataFrame], DataFrame]] = None) -> tuple[DataFrame, DataFrame]:
    """Every landed entry, typed, and one row per fetch run (see :func:`run_order`).

    Page bodies are read and validated once: the typed entries are saved as a
    table under the session's checkpoint directory, with a row also for a page
    that holds none, so that the runs follow from the same table. ``prepare``
    changes the unpacked entries before they are validated.
    """
    entries = unpacked_pages(landed, keep_pages=True)
    rows = saved(typed(prepare(entries) if prepare else entries), "entries")
    runs = saved(run_order(rows.select("fetch_run", "page_no", "fetched_at", "readable").distinct()), "runs")
    entries = rows.where("pos is not null").drop("fetched_at", "readable")
    return entries.join(runs.select("fetch_run", "run_seq", "refused"), "fetch_run"), runs


def typed_entries(landed: DataFrame) -> DataFrame:
    """Every landed entry of the chosen pages, typed, with its run's order."""
    return typed_runs(landed)[0]


def load_columns(doc: Column) -> list[Column]:
    """Flat columns reported for each loaded launch."""
    return [
        doc["name"].alias("name"),
        doc["flight_number"].alias("flight_number"),
        doc["date_utc"].alias("date_utc"),
        doc["launchpad"].alias("launchpad"),
        doc["rocket"].alias("rocket"),
        doc["success"].alias("success"),
        F.size(doc["payloads"]).alias("payload_count"),
        known_mass_sum(doc["payloads"]).alias("known_mass_kg"),
        doc["launch_delay_seconds"].alias("launch_delay_seconds"),
    ]
