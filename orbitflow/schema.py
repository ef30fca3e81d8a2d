"""The launch document schema, declared once.

Validation expressions, the stored struct type and the required-field report
are all generated from :data:`LAUNCH`. A field has a kind:

* ``string``, ``long``, ``boolean``, ``double``: scalars with lax coercion
  (see :mod:`orbitflow.functions.coerce`);
* ``object``: a nested record with its own fields;
* ``list``: an array whose elements have the kind of ``element``; an absent
  list means ``[]``, a JSON null list is invalid;
* ``any``: kept whole as a variant (used for ``failures`` and ``crew``
  elements, whose content is free).

``required`` fields must be present and not JSON null. Field order is the
stored order.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Optional

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    required: bool = False
    fields: tuple = field(default_factory=tuple)
    element: Optional["Field"] = None


def _s(name, required=False):
    return Field(name, "string", required)


def _l(name, required=False):
    return Field(name, "long", required)


def _b(name, required=False):
    return Field(name, "boolean", required)


def _d(name, required=False):
    return Field(name, "double", required)


def _obj(name, fields, required=False):
    return Field(name, "object", required, tuple(fields))


def _list(name, element):
    return Field(name, "list", False, (), element)


_STR_ITEM = Field("item", "string")
_ANY_ITEM = Field("item", "any")

FAIRINGS = _obj("fairings", [
    _b("reused"), _b("recovery_attempt"), _b("recovered"), _list("ships", _STR_ITEM),
])

LINKS = _obj("links", [
    _obj("patch", [_s("small"), _s("large")], required=True),
    _obj("reddit", [_s("campaign"), _s("launch"), _s("media"), _s("recovery")], required=True),
    _obj("flickr", [_list("small", _STR_ITEM), _list("original", _STR_ITEM)], required=True),
    _s("presskit"), _s("webcast"), _s("youtube_id"), _s("article"), _s("wikipedia"),
], required=True)

PAYLOAD = _obj("item", [
    _s("name", True), _s("type"), _d("mass_kg"), _d("mass_lbs"), _s("orbit"),
    _list("customers", _STR_ITEM), _list("nationalities", _STR_ITEM),
    _list("manufacturers", _STR_ITEM), _s("id", True),
])

CORE = _obj("item", [
    _s("core"), _l("flight"), _b("gridfins"), _b("legs"), _b("reused"),
    _b("landing_attempt"), _b("landing_success"), _s("landing_type"), _s("landpad"),
])

LAUNCH = _obj("launch", [
    FAIRINGS,
    LINKS,
    _s("static_fire_date_utc"),
    _l("static_fire_date_unix"),
    _b("net", True),
    _l("window"),
    _s("rocket", True),
    _b("success"),
    _list("failures", _ANY_ITEM),
    _s("details"),
    _list("crew", _ANY_ITEM),
    _list("ships", _STR_ITEM),
    _list("capsules", _STR_ITEM),
    _list("payloads", PAYLOAD),
    _s("launchpad", True),
    _l("flight_number", True),
    _s("name", True),
    _s("date_utc", True),
    _l("date_unix", True),
    _s("date_local", True),
    _s("date_precision", True),
    _b("upcoming", True),
    _list("cores", CORE),
    _b("auto_update", True),
    _b("tbd", True),
    _s("launch_library_id"),
    _s("id", True),
    _l("launch_delay_seconds"),
])

# Top-level list fields; a JSON null in any of them is reported as a
# required-field fault.
TOP_LEVEL_LISTS = tuple(f.name for f in LAUNCH.fields if f.kind == "list")

_SCALAR_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "any": T.VariantType(),
}


def spark_type(f: Field) -> T.DataType:
    """The Spark type a field is stored as."""
    if f.kind == "object":
        return T.StructType([T.StructField(c.name, spark_type(c), True) for c in f.fields])
    if f.kind == "list":
        return T.ArrayType(spark_type(f.element), True)
    return _SCALAR_TYPES[f.kind]


LAUNCH_TYPE: T.StructType = spark_type(LAUNCH)

# Columns of the stored table, as it is kept at rest.
STORED_COLUMNS = ("id", "launch_data", "ingested_at")

SUMMARY_TYPE = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("total_launches", T.LongType(), True),
    T.StructField("successful_launches", T.LongType(), True),
    T.StructField("average_payload_mass_kg", T.DoubleType(), True),
    T.StructField("average_launch_delay_seconds", T.DoubleType(), True),
    T.StructField("last_updated_utc", T.TimestampType(), True),
])
