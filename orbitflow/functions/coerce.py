"""Lax scalar coercion of variant values, as JSON documents are validated.

Each coercer takes a variant column ``v`` (SQL NULL when the field is absent,
a variant null for JSON null) and its type name from ``schema_of_variant``,
and returns ``(value, ok)``. ``ok`` is true only for a present, non-null value
that the rule accepts:

* long: integers, numbers with a zero fraction, and integer strings;
* boolean: ``true``/``false``, the numbers 0 and 1, and in any letter case the
  strings 0, 1, t, f, y, n, true, false, yes, no, on, off;
* double: numbers and numeric strings;
* string: strings only (a number is not a string).

Spark's own casts are too lax here (``1.5`` becomes 1, ``2`` becomes true), so
every rule checks the JSON type first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FLOAT_TYPES = ("FLOAT", "DOUBLE")

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Strings read as booleans, compared in lower case.
TRUE_WORDS = ("1", "t", "y", "true", "yes", "on")
FALSE_WORDS = ("0", "f", "n", "false", "no", "off")


def type_of(v: Column) -> Column:
    """JSON type name of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; NULL when absent."""
    return F.schema_of_variant(v)


def is_number(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES, *FLOAT_TYPES) | t.startswith("DECIMAL")


def get(v: Column, target: str) -> Column:
    return F.try_variant_get(v, "$", target)


def as_string(v: Column, t: Column):
    ok = t == "STRING"
    return F.when(ok, get(v, "string")), F.coalesce(ok, F.lit(False))


def as_long(v: Column, t: Column):
    as_int = get(v, "bigint")
    as_dbl = get(v, "double")
    num_ok = is_number(t) & as_int.isNotNull() & (as_int.cast("double") == as_dbl)
    text = get(v, "string")
    text_int = F.trim(text).try_cast("long")
    str_ok = (t == "STRING") & text.rlike(INTEGER_TEXT) & text_int.isNotNull()
    value = F.when(num_ok, as_int).when(str_ok, text_int)
    return value, F.coalesce(num_ok | str_ok, F.lit(False))


def as_boolean(v: Column, t: Column):
    as_dbl = get(v, "double")
    word = F.lower(get(v, "string"))
    value = (
        F.when(t == "BOOLEAN", get(v, "boolean"))
        .when(is_number(t) & (as_dbl == 1.0), F.lit(True))
        .when(is_number(t) & (as_dbl == 0.0), F.lit(False))
        .when((t == "STRING") & word.isin(*TRUE_WORDS), F.lit(True))
        .when((t == "STRING") & word.isin(*FALSE_WORDS), F.lit(False))
    )
    return value, value.isNotNull()


def as_double(v: Column, t: Column):
    text = get(v, "string")
    value = (
        F.when(is_number(t), get(v, "double"))
        .when((t == "STRING") & text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double"))
    )
    return value, value.isNotNull()


COERCERS = {
    "string": as_string,
    "long": as_long,
    "boolean": as_boolean,
    "double": as_double,
}


def json_string(v: Column) -> Column:
    """The value of a variant when it is a JSON string, else NULL."""
    return F.when(type_of(v) == "STRING", get(v, "string"))


def json_integer(v: Column) -> Column:
    """The value of a variant when it is a JSON integer, else NULL."""
    return F.when(type_of(v).isin(*INTEGER_TYPES), get(v, "bigint"))


#: A string, a number, or what stands between them, in JSON text.
JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'


def numbers_by_value(json_text: Column) -> Column:
    """JSON text for comparisons: numbers of equal value, as ``100`` and ``1e2``, become
    the same text; all else stays. Both the double and the first digits around the point
    count, so that long integers are told apart too."""
    def plain(token: Column) -> Column:
        double = (token.try_cast("double") + F.lit(0.0)).cast("string")
        exact = F.coalesce(token.try_cast("decimal(38,9)").cast("string"), F.lit(""))
        return F.when(token.rlike("^-?[0-9]"), F.concat(double, F.lit("="), exact)).otherwise(token)
    return F.array_join(F.transform(F.regexp_extract_all(json_text, F.lit(JSON_TOKEN), F.lit(0)), plain), "")
