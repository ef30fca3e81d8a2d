"""Schema-driven validation of JSON documents held as variants.

One pass over the entries builds, for every document, the coerced typed
record and the list of faults, entirely from column expressions generated
from :data:`orbitflow.schema.LAUNCH` (no Python per row). A fault is a struct
``(path, problem)``; problems are:

* ``missing``: a required field is absent;
* ``null``: a required field is JSON null;
* ``null list``: a list field is JSON null (an absent list means ``[]``);
* ``wrong type``: a present value that its type's rule refuses;
* ``no instant``: ``date_utc`` is a string that names no instant;
* ``not an object``: the entry itself is not a JSON object.

Nested faults are reported only inside objects that exist, with paths such as
``links.patch`` or ``payloads[2].name``.

The plan is staged so that every sub-expression is computed once and later
stages read it as a column: (1) the variant of every field outside lists,
(2) its JSON type (or whether it is an object), and the checks of list
fields, (3) coerced values,
(4) faults and the typed record. Inside list elements, which run as lambdas,
each element's fields and types are bound once in the same way. Keeping the
expression trees small matters as much as row speed: planning cost grows
with their size.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitflow.functions import coerce
from orbitflow.functions.instants import parse_instant
from orbitflow.schema import LAUNCH, TOP_LEVEL_LISTS, Field, spark_type

FAULT_TYPE = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("problem", T.StringType(), True),
])
FAULTS_TYPE = T.ArrayType(FAULT_TYPE, True)


def _no_faults() -> Column:
    return F.array().cast(FAULTS_TYPE)


def _fault(path: Column, problem) -> Column:
    p = problem if isinstance(problem, Column) else F.lit(problem)
    return F.struct(path.alias("path"), p.alias("problem"))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a bound variable."""
    return F.transform(F.array(value), body)[0]


def _problem(raw: Column, required: bool, ok: Column) -> Column:
    """Problem of a present-or-absent value, NULL when there is none."""
    absent, is_null = raw.isNull(), F.is_variant_null(raw)
    if required:
        return (F.when(absent, F.lit("missing")).when(is_null, F.lit("null"))
                .when(~ok, F.lit("wrong type")))
    return F.when(~absent & ~is_null & ~ok, F.lit("wrong type"))


def _is_object(v: Column) -> Column:
    """Whether a variant is a JSON object. A cast to a one-field struct
    answers this without building the type of the whole value."""
    return F.try_variant_get(v, "$", "struct<`__probe`: variant>").isNotNull()


# --- list fields (lambdas) -------------------------------------------------------

def _index_path(path: Column, i: Column) -> Column:
    return F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))


def _element(e: Column, element: Field, path: Column) -> Column:
    """``struct<v, f>`` for one list element, which must not be JSON null."""
    if element.kind == "any":
        return F.struct(e.alias("v"), _no_faults().alias("f"))
    if element.kind in coerce.COERCERS:
        def scalar(s):
            value, ok = coerce.COERCERS[element.kind](s["e"], s["t"])
            problem = F.when(F.is_variant_null(s["e"]), F.lit("null")).when(~ok, F.lit("wrong type"))
            return F.struct(F.when(ok, value).alias("v"),
                            F.when(problem.isNull(), _no_faults())
                            .otherwise(F.array(_fault(path, problem))).alias("f"))
        return let(F.struct(e.alias("e"), coerce.type_of(e).alias("t")), scalar)
    if element.kind == "object":
        return _object_element(e, element, path)
    raise ValueError(f"unsupported list element kind {element.kind!r}")


def _object_element(e: Column, f: Field, path: Column) -> Column:
    """An object element: its fields and their types are bound once."""
    children = list(f.fields)
    bound = [e.alias("raw"), _is_object(e).alias("o")]
    for i, c in enumerate(children):
        v = F.try_variant_get(e, f"$.{c.name}", "variant")
        bound.append(v.alias(f"v{i}"))
        if c.kind in coerce.COERCERS:
            bound.append(coerce.type_of(v).alias(f"t{i}"))

    def body(s):
        checked = []
        for i, c in enumerate(children):
            if c.kind in coerce.COERCERS:
                value, _ = coerce.COERCERS[c.kind](s[f"v{i}"], s[f"t{i}"])
                checked.append(value.alias(f"x{i}"))
            elif c.kind == "list":
                checked.append(_list(s[f"v{i}"], c, F.concat(path, F.lit("." + c.name))).alias(f"x{i}"))
            else:
                raise ValueError("objects nested in list elements are not supported")

        def assemble(x):
            own = F.when(F.is_variant_null(s["raw"]), F.lit("null")).otherwise(F.lit("wrong type"))
            faults = [F.when(~s["o"], F.array(_fault(path, own))).otherwise(_no_faults())]
            values, scalar_faults = [], []
            for i, c in enumerate(children):
                cpath = F.concat(path, F.lit("." + c.name))
                if c.kind in coerce.COERCERS:
                    values.append(x[f"x{i}"].alias(c.name))
                    problem = _problem(s[f"v{i}"], c.required, x[f"x{i}"].isNotNull())
                    scalar_faults.append(F.when(problem.isNotNull(), _fault(cpath, problem)))
                else:
                    values.append(x[f"x{i}"]["v"].alias(c.name))
                    faults.append(F.when(s["o"], x[f"x{i}"]["f"]).otherwise(_no_faults()))
            faults.append(F.when(s["o"], F.array_compact(F.array(*scalar_faults))).otherwise(_no_faults()))
            return F.struct(F.when(s["o"], F.struct(*values)).alias("v"), F.concat(*faults).alias("f"))
        return let(F.struct(*checked), assemble)
    return let(F.struct(*bound), body)


def _list(raw: Column, f: Field, path: Column) -> Column:
    """``struct<v, f>`` for a list field: absent means ``[]``, JSON null and
    non-arrays are faults, and each element is checked."""
    element = f.element
    arr = F.try_variant_get(raw, "$", "array<variant>")

    def body(s):
        problem = (F.when(s["raw"].isNull(), F.lit(None).cast("string"))
                   .when(F.is_variant_null(s["raw"]), F.lit("null list"))
                   .when(s["a"].isNull(), F.lit("wrong type")))
        own = F.when(problem.isNull(), _no_faults()).otherwise(F.array(_fault(path, problem)))
        empty = F.array().cast(spark_type(f))
        if element.kind == "any":
            value = F.when(s["a"].isNotNull(), s["a"]).when(s["raw"].isNull(), empty)
            return F.struct(value.alias("v"), own.alias("f"))
        pairs = F.transform(s["a"], lambda e, i: _element(e, element, _index_path(path, i)))

        def split(p):
            value = F.when(s["a"].isNotNull(), F.transform(p, lambda x: x["v"])).when(s["raw"].isNull(), empty)
            faults = F.concat(own, F.coalesce(F.flatten(F.transform(p, lambda x: x["f"])), _no_faults()))
            return F.struct(value.alias("v"), faults.alias("f"))
        return let(pairs, split)
    checked = let(F.struct(raw.alias("raw"), arr.alias("a")), body)
    if element.kind != "string":
        return checked
    # Nearly all lists of strings hold nothing else; they are taken whole. An empty
    # list, or one of nulls alone, has elements of type VOID.
    texts = F.try_variant_get(raw, "$", "array<string>")
    plain = coerce.type_of(raw).isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(texts, lambda x: x.isNull())
    return F.when(plain, F.struct(texts.alias("v"), _no_faults().alias("f"))).otherwise(checked)


# --- the staged plan -------------------------------------------------------------------

@dataclass(frozen=True)
class _Node:
    path: str                 # dotted path, e.g. links.patch.small
    field: Field
    parent: Optional[str]     # dotted path of the enclosing object, None at top

    @property
    def key(self) -> str:
        return self.path.replace(".", "__")


def _nodes(f: Field, prefix: str = "", parent: Optional[str] = None) -> list[_Node]:
    out = []
    for c in f.fields:
        path = prefix + c.name
        out.append(_Node(path, c, parent))
        if c.kind == "object":
            out.extend(_nodes(c, path + ".", path))
    return out


NODES = _nodes(LAUNCH)


def _top_struct_type() -> str:
    return "struct<" + ", ".join(f"`{f.name}`: variant" for f in LAUNCH.fields) + ">"


def _doc_value(f: Field, path: str) -> Column:
    """The typed value of node ``path`` from the stage columns."""
    key = path.replace(".", "__")
    if f.kind in coerce.COERCERS:
        return F.col(f"_x_{key}")
    if f.kind == "list":
        return F.col(f"_r_{key}.v")
    children = [_doc_value(c, f"{path}.{c.name}").alias(c.name) for c in f.fields]
    return F.when(F.col(f"_o_{key}"), F.struct(*children))


_STAGES: dict = {}


def _stages(entry: str) -> list[list[Column]]:
    """The columns of the four stages, built once per Spark context.

    Building them takes thousands of calls into the JVM; the columns only
    depend on the schema and the entry column's name.
    """
    key = (id(SparkContext._active_spark_context), entry)
    if key in _STAGES:
        return _STAGES[key]
    top = F.try_variant_get(F.col(entry), "$", _top_struct_type())
    # Stage 1: the variant of every field outside lists.
    variants = [top.alias("_top")]
    for n in NODES:
        if n.parent is None:
            v = top.getField(n.path)
        else:
            v = F.try_variant_get(F.col(entry), "$." + n.path, "variant")
        variants.append(v.alias(f"_v_{n.key}"))
    # Stage 2: JSON types, and the checks of list fields.
    typed = []
    for n in NODES:
        v = F.col(f"_v_{n.key}")
        if n.field.kind == "list":
            typed.append(_list(v, n.field, F.lit(n.path)).alias(f"_r_{n.key}"))
        elif n.field.kind == "object":
            typed.append(_is_object(v).alias(f"_o_{n.key}"))
        elif n.field.kind != "any":
            typed.append(coerce.type_of(v).alias(f"_t_{n.key}"))
    # Stage 3: coerced scalar values.
    values = []
    for n in NODES:
        if n.field.kind in coerce.COERCERS:
            value, _ = coerce.COERCERS[n.field.kind](F.col(f"_v_{n.key}"), F.col(f"_t_{n.key}"))
            values.append(value.alias(f"_x_{n.key}"))
    # Stage 4: faults and the typed record.
    single, lists = [], []
    for n in NODES:
        v, k = F.col(f"_v_{n.key}"), n.key
        gate = F.lit(True) if n.parent is None else F.col("_o_" + n.parent.replace(".", "__"))
        if n.field.kind == "list":
            lists.append(F.when(gate, F.col(f"_r_{k}.f")).otherwise(_no_faults()))
            continue
        ok = (F.col(f"_x_{k}").isNotNull() if n.field.kind in coerce.COERCERS
              else F.col(f"_o_{k}"))
        problem = _problem(v, n.field.required, ok)
        single.append(F.when(gate & problem.isNotNull(), _fault(F.lit(n.path), problem)))
        if n.path == "date_utc":
            x = F.col("_x_date_utc")
            single.append(F.when(x.isNotNull() & parse_instant(x).isNull(),
                                 _fault(F.lit("date_utc"), "no instant")))
    is_object = F.col("_top").isNotNull()
    faults = F.when(is_object, F.concat(F.array_compact(F.array(*single)), *lists)) \
        .otherwise(F.array(_fault(F.lit("$"), "not an object")))
    doc = F.struct(*[_doc_value(f, f.name).alias(f.name) for f in LAUNCH.fields])
    final = [is_object.alias("is_object"), faults.alias("faults"), doc.alias("_doc")]
    _STAGES.clear()
    _STAGES[key] = [variants, typed, values, final]
    return _STAGES[key]


def validate(entries: DataFrame, entry: str = "entry_v") -> DataFrame:
    """Validate variant column ``entry`` as a launch document.

    Adds ``is_object``, ``faults`` (array of (path, problem)), ``valid`` and
    ``doc``, the coerced record in stored layout (NULL unless valid). The
    stored ``launch_delay_seconds`` is left as sent; see
    :func:`orbitflow.plans.documents.normalised`.
    """
    keep = entries.columns
    variants, typed, values, final = _stages(entry)
    staged = entries.select("*", *variants).select("*", *typed).select("*", *values)
    out = staged.select(*keep, *final)
    valid = F.col("is_object") & (F.size("faults") == 0)
    return (out.withColumn("valid", valid)
               .withColumn("doc", F.when(F.col("valid"), F.col("_doc")))
               .drop("_doc"))


def fault_messages(faults="faults") -> Column:
    """Faults as readable messages such as ``payloads[1].name: missing``."""
    return F.transform(F.col(faults) if isinstance(faults, str) else faults,
                       lambda x: F.concat(x["path"], F.lit(": "), x["problem"]))


def is_required_field_fault(x: Column) -> Column:
    """A fault that names a required path that is absent or JSON null, or a
    top-level list that is JSON null (element and wrong-type faults excluded)."""
    named = x["problem"].isin("missing", "null") & ~x["path"].endswith("]")
    null_list = (x["problem"] == "null list") & x["path"].isin(*TOP_LEVEL_LISTS)
    return named | null_list
