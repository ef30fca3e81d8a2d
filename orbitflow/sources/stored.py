"""The stored launch table, in either of two layouts.

* text, ``(id, launch_data, ingested_at)``: the normalised document as JSON text;
* nested, ``(id, doc, ingested_at)``: the same document as a typed record, whose
  fields are columns of the files (see :func:`nested`).

Reports read both through :func:`typed`. Text is parsed with the launch schema cut
to the fields a report uses, so a two-field report does not build the whole record,
but it is read whole. Of nested launches only the fields in use are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitflow.functions.instants import parse_instant
from orbitflow.schema import LAUNCH_TYPE


def launch_schema(*fields: str) -> T.StructType:
    """The launch schema cut to the named top-level fields (all when none)."""
    if not fields:
        return LAUNCH_TYPE
    unknown = set(fields) - set(LAUNCH_TYPE.fieldNames())
    if unknown:
        raise ValueError(f"not launch fields: {sorted(unknown)}")
    return T.StructType([f for f in LAUNCH_TYPE.fields if f.name in fields])


def is_nested(records: DataFrame) -> bool:
    return "doc" in records.columns


def nested(records: DataFrame) -> DataFrame:
    """Stored launches in the nested layout, to be written as a table. Their free-form
    parts, the elements of ``failures`` and ``crew``, are variants."""
    return typed(records).select("id", "doc", "ingested_at")


def typed(records: DataFrame, *fields: str) -> DataFrame:
    """Stored launches with ``doc``, the typed record, beside the raw columns.

    Naming ``fields`` parses only those top-level fields: the JSON text is
    still scanned once, but nothing else is built. Nested launches are returned
    as they are.
    """
    if is_nested(records):
        return records
    return records.withColumn("doc", F.from_json("launch_data", launch_schema(*fields)))


def launch_instants(records: DataFrame) -> DataFrame:
    """``(id, launch_ts)``: each stored launch with its date_utc instant."""
    date_utc = F.col("doc.date_utc") if is_nested(records) else F.get_json_object("launch_data", "$.date_utc")
    return records.select("id", parse_instant(date_utc).alias("launch_ts"))


def high_water_mark(records: DataFrame) -> DataFrame:
    """One row: ``cursor``, the latest stored launch instant (NULL if none)."""
    return launch_instants(records).agg(F.max("launch_ts").alias("cursor"))
