"""The one-row summary of the stored table, and its upsert.

Metrics: launches; successes (true counts, false and NULL add 0; NULL on an
empty table); mean known payload mass over launches with at least one known
mass; mean stored ``launch_delay_seconds`` over non-null values.

At scale the summary is kept from mergeable parts (counts and sums per load
batch) so a refresh after a load reads the new rows and a small parts table,
not the whole stored table; :func:`summary_from_parts` turns parts into the
row. :func:`summary_metrics` computes the row from the table directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.functions.instants import parse_instant
from orbitflow.operators.nested import known_mass_sum
from orbitflow.sources.stored import typed

SUMMARY_ID = 1
SUMMARY_COLUMNS = ("id", "total_launches", "successful_launches", "average_payload_mass_kg",
                   "average_launch_delay_seconds", "last_updated_utc")
PART_COLUMNS = ("launches", "successes", "mass_sum", "mass_launches", "delay_sum", "delay_launches",
                "latest_launch_ts")

# Top-level document fields the summary reads.
MEASURED_FIELDS = ("date_utc", "success", "payloads", "launch_delay_seconds")


def _measures(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc.date_utc").alias("date_utc"),
        F.col("doc.success").alias("success"),
        known_mass_sum(F.col("doc.payloads")).alias("mass"),
        F.col("doc.launch_delay_seconds").alias("delay"))


def summary_metrics(records: DataFrame) -> DataFrame:
    """The summary row computed over the whole stored table."""
    m = _measures(typed(records, *MEASURED_FIELDS))
    return m.agg(
        F.lit(SUMMARY_ID).cast("int").alias("id"),
        F.count("*").alias("total_launches"),
        F.sum(F.when(F.col("success"), 1).otherwise(0)).cast("long").alias("successful_launches"),
        F.avg("mass").alias("average_payload_mass_kg"),
        F.avg("delay").alias("average_launch_delay_seconds"),
        F.current_timestamp().alias("last_updated_utc"))


def summary_parts(docs: DataFrame) -> DataFrame:
    """Mergeable counts and sums over typed documents (column ``doc``)."""
    m = _measures(docs)
    return m.agg(
        F.count("*").alias("launches"),
        F.sum(F.when(F.col("success"), 1).otherwise(0)).cast("long").alias("successes"),
        F.sum("mass").alias("mass_sum"),
        F.count("mass").alias("mass_launches"),
        F.sum(F.col("delay").cast("double")).alias("delay_sum"),
        F.count("delay").alias("delay_launches"),
        F.max(parse_instant(F.col("date_utc"))).alias("latest_launch_ts"))


def summary_from_parts(parts: DataFrame) -> DataFrame:
    """The summary row from any number of part rows (see :func:`summary_history`)."""
    total = F.coalesce(F.sum("launches"), F.lit(0)).cast("long")
    return parts.agg(
        F.lit(SUMMARY_ID).cast("int").alias("id"),
        total.alias("total_launches"),
        F.when(total > 0, F.coalesce(F.sum("successes"), F.lit(0))).cast("long").alias("successful_launches"),
        F.try_divide(F.sum("mass_sum"), F.sum("mass_launches")).alias("average_payload_mass_kg"),
        F.try_divide(F.sum("delay_sum"), F.sum("delay_launches")).alias("average_launch_delay_seconds"),
        F.current_timestamp().alias("last_updated_utc"))


def upsert_summary(old: DataFrame, new_row: DataFrame) -> DataFrame:
    """Rows of ``old`` whose id is not the new row's, plus the new row."""
    cols = list(SUMMARY_COLUMNS)
    kept = old.select(*cols).join(new_row.select("id"), "id", "left_anti")
    return kept.select(*cols).unionByName(new_row.select(*cols))


def summary_history(parts: DataFrame) -> DataFrame:
    """The summary row as of every part, in ``load_batch`` order.

    ``parts`` holds one row per load batch; the running totals are taken over
    that small table, one row per batch.
    """
    w = Window.orderBy("load_batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def running(c):
        return F.sum(c).over(w)

    total = F.coalesce(running("launches"), F.lit(0)).cast("long")
    return parts.select(
        "load_batch",
        F.lit(SUMMARY_ID).cast("int").alias("id"),
        total.alias("total_launches"),
        F.when(total > 0, F.coalesce(running("successes"), F.lit(0))).cast("long").alias("successful_launches"),
        F.try_divide(running("mass_sum"), running("mass_launches")).alias("average_payload_mass_kg"),
        F.try_divide(running("delay_sum"), running("delay_launches")).alias("average_launch_delay_seconds"),
        F.current_timestamp().alias("last_updated_utc"),
        F.max("latest_launch_ts").over(w).alias("cursor"))
