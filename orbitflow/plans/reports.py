"""Reports over the stored launch table.

Every report takes the stored table, as text or nested (see
:mod:`orbitflow.sources.stored`), and returns a DataFrame. Documents are parsed with the launch schema through
:func:`orbitflow.sources.stored.typed`; Catalyst prunes that parse to the
fields each report uses. Sums over a launch's payloads are computed on its
own array (no unnest-and-regroup shuffle); per-payload and per-core reports
explode with map-side partial aggregation, so a hot key (one launchpad or
customer holding a large share of rows) is combined before the shuffle.

Launch year is "as written": the first four characters of ``date_utc``,
whatever its offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitflow.functions.coerce import json_integer, json_string
from orbitflow.functions.instants import (
    hours_between, iso_text, launch_delay_seconds, parse_instant, year_as_written, zone_flag,
)
from orbitflow.operators.nested import explode_with_pos, known_count, known_mass_sum
from orbitflow.sources.stored import typed

JSON_WITH_NULLS = {"ignoreNullFields": "false"}


def _count_true(c) -> F.Column:
    """Count of true values; false and NULL add 0 (NULL over no rows)."""
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def _rate(successes: str, total: str) -> F.Column:
    return F.col(successes).cast("double") * F.lit(100.0) / F.col(total)


def _docs(records: DataFrame, *fields: str) -> DataFrame:
    """``(launch_id, doc)`` with only the named top-level fields parsed."""
    return typed(records, *fields).select(F.col("id").alias("launch_id"), "doc")


# --- yearly, per pad and per rocket counts ------------------------------------

def yearly_success_rate(records: DataFrame) -> DataFrame:
    """Launches, successes and success percentage per year, by ascending year."""
    d = _docs(records, "date_utc", "success")
    return (d.groupBy(year_as_written(F.col("doc.date_utc")).alias("launch_year"))
            .agg(F.count("*").alias("total_launches"),
                 _count_true(F.col("doc.success")).alias("successful_launches"))
            .withColumn("success_rate", _rate("successful_launches", "total_launches"))
            .orderBy(F.asc_nulls_last("launch_year")))


def pad_success_rate(records: DataFrame) -> DataFrame:
    """Launches, successes and success percentage per launchpad, busiest first."""
    d = _docs(records, "launchpad", "success")
    return (d.groupBy(F.col("doc.launchpad").alias("launchpad_id"))
            .agg(F.count("*").alias("total_launches"),
                 _count_true(F.col("doc.success")).alias("successful_launches"))
            .withColumn("success_rate", _rate("successful_launches", "total_launches"))
            .orderBy(F.desc("total_launches"), F.asc_nulls_last("launchpad_id")))


def rocket_yearly_launches(records: DataFrame) -> DataFrame:
    """Launches and successes per rocket and launch year."""
    d = _docs(records, "rocket", "date_utc", "success")
    return (d.groupBy(F.col("doc.rocket").alias("rocket"),
                      year_as_written(F.col("doc.date_utc")).alias("launch_year"))
            .agg(F.count("*").alias("total_launches"),
                 _count_true(F.col("doc.success")).alias("successful_launches"))
            .orderBy(F.asc_nulls_last("rocket"), F.asc_nulls_last("launch_year")))


# --- payload mass ---------------------------------------------------------------

def launch_total_mass(records: DataFrame) -> DataFrame:
    """Per launch: payload count, known-mass count and known mass (NULL if none)."""
    d = _docs(records, "launchpad", "payloads")
    masses = F.col("doc.payloads.mass_kg")
    return d.select("launch_id",
                    F.col("doc.launchpad").alias("launchpad"),
                    F.size("doc.payloads").alias("payload_count"),
                    known_count(masses).alias("known_mass_count"),
                    known_mass_sum(F.col("doc.payloads")).alias("total_mass_kg"))


def top_payload_mass(records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` launches with the largest known payload mass (ties by id).

    Launches without a known mass sort last and are dropped after the top-k,
    so the documents are parsed once (a filter before it would be pushed
    below the projection and parse them twice).
    """
    d = _docs(records, "name", "payloads").select(
        F.col("doc.name").alias("launch_name"), "launch_id",
        known_mass_sum(F.col("doc.payloads")).alias("total_payload_mass_kg"))
    return (d.orderBy(F.desc_nulls_last("total_payload_mass_kg"), F.asc("launch_id"))
            .limit(k)
            .where(F.col("total_payload_mass_kg").isNotNull()))


def site_utilization(records: DataFrame) -> DataFrame:
    """Launches and mean known mass per pad, busiest first; no mass counts 0."""
    d = _docs(records, "launchpad", "payloads").select(F.col("doc.launchpad").alias("launchpad_id"),
                              known_mass_sum(F.col("doc.payloads")).alias("mass"))
    return (d.groupBy("launchpad_id")
            .agg(F.count("*").alias("total_launches"),
                 F.avg(F.coalesce("mass", F.lit(0.0))).alias("average_payload_mass_kg"))
            .orderBy(F.desc("total_launches"), F.asc_nulls_last("launchpad_id")))


def flatten_payloads(records: DataFrame) -> DataFrame:
    """One row per payload of every launch, with its 0-based position."""
    d = explode_with_pos(_docs(records, "payloads"), "doc.payloads", "payload_pos", "p", ["launch_id"])
    return d.select("launch_id", "payload_pos",
                    F.col("p.id").alias("payload_id"), F.col("p.name").alias("payload_name"),
                    F.col("p.type").alias("type"), F.col("p.orbit").alias("orbit"),
                    F.col("p.mass_kg").alias("mass_kg"), F.col("p.mass_lbs").alias("mass_lbs"),
                    F.size("p.customers").alias("customer_count"))


def payload_mass_by_orbit(records: DataFrame) -> DataFrame:
    """Payloads, known masses, their sum and mean per orbit (NULL orbit kept)."""
    p = _docs(records, "payloads").select(F.explode("doc.payloads").alias("p"))
    return (p.groupBy(F.col("p.orbit").alias("orbit"))
            .agg(F.count("*").alias("payloads"),
                 F.count("p.mass_kg").alias("known_mass"),
                 F.sum("p.mass_kg").alias("total_mass_kg"),
                 F.avg("p.mass_kg").alias("average_mass_kg")))


def _payload_mass_by_member(records: DataFrame, list_field: str, out: str) -> DataFrame:
    """Payloads and known mass per distinct name in each payload's list."""
    p = _docs(records, "payloads").select(F.explode("doc.payloads").alias("p"))
    members = p.select(F.explode(F.array_distinct(F.col(f"p.{list_field}"))).alias(out),
                       F.col("p.mass_kg").alias("mass_kg"))
    return (members.groupBy(out)
            .agg(F.count("*").alias("payloads"), F.sum("mass_kg").alias("total_mass_kg")))


def customer_payload_mass(records: DataFrame) -> DataFrame:
    return _payload_mass_by_member(records, "customers", "customer")


def nationality_payload_counts(records: DataFrame) -> DataFrame:
    return _payload_mass_by_member(records, "nationalities", "nationality")


def manufacturer_payload_mass(records: DataFrame) -> DataFrame:
    """Payloads and known payload mass per manufacturer name."""
    return _payload_mass_by_member(records, "manufacturers", "manufacturer")


def orbit_mass_by_year(records: DataFrame) -> DataFrame:
    """Payloads, known masses and their sum per launch year and orbit."""
    p = _docs(records, "date_utc", "payloads").select(
        year_as_written(F.col("doc.date_utc")).alias("launch_year"), F.explode("doc.payloads").alias("p"))
    return (p.groupBy("launch_year", F.col("p.orbit").alias("orbit"))
            .agg(F.count("*").alias("payloads"), F.count("p.mass_kg").alias("known_mass"),
                 F.sum("p.mass_kg").alias("total_mass_kg")))


# --- cores, fairings, failures, crew ---------------------------------------------

def flatten_cores(records: DataFrame) -> DataFrame:
    """One row per core; a launch without cores gives one row of NULLs."""
    d = explode_with_pos(_docs(records, "cores"), "doc.cores", "core_pos", "c", ["launch_id"], outer=True)
    return d.select("launch_id", "core_pos",
                    F.col("c.core").alias("core_id"), F.col("c.flight").alias("flight"),
                    F.col("c.reused").alias("reused"),
                    F.col("c.landing_attempt").alias("landing_attempt"),
                    F.col("c.landing_success").alias("landing_success"),
                    F.col("c.landing_type").alias("landing_type"),
                    F.col("c.landpad").alias("landpad"))


def core_turnaround(records: DataFrame) -> DataFrame:
    """Launches per booster core and the time between consecutive ones.

    A core named twice in a launch counts once; launches without an instant are
    left out. Gaps are taken within each month first, then between a core's
    months, so that a core with very many launches is not one task's work.
    """
    d = _docs(records, "date_utc", "cores").select(
        "launch_id", parse_instant(F.col("doc.date_utc")).alias("at"), F.explode("doc.cores.core").alias("core_id"))
    flown = d.where(F.col("core_id").isNotNull() & F.col("at").isNotNull()).distinct()
    flown = flown.withColumn("month", F.date_trunc("month", "at"))

    def seconds(later, earlier):
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)

    inside = Window.partitionBy("core_id", "month").orderBy("at")
    months = (flown.withColumn("gap", seconds(F.col("at"), F.lag("at").over(inside)))
              .groupBy("core_id", "month").agg(
                  F.count("*").alias("launches"), F.min("at").alias("first"), F.max("at").alias("last"),
                  F.min("gap").alias("shortest"), F.max("gap").alias("longest")))
    between = seconds(F.col("first"), F.lag("last").over(Window.partitionBy("core_id").orderBy("month")))
    cores = months.withColumn("between", between).groupBy("core_id").agg(
        F.sum("launches").alias("launches"), F.min("first").alias("first_launch"), F.max("last").alias("last_launch"),
        F.min(F.least("shortest", "between")).alias("shortest_gap_seconds"),
        F.max(F.greatest("longest", "between")).alias("longest_gap_seconds"))
    mean = seconds(F.col("last_launch"), F.col("first_launch")) / (F.col("launches") - 1)
    return cores.withColumn("mean_gap_seconds", F.when(F.col("launches") > 1, mean))


def landing_outcomes_by_year(records: DataFrame) -> DataFrame:
    """Cores, landing attempts, landings and reused cores per launch year."""
    d = _docs(records, "date_utc", "cores").select(year_as_written(F.col("doc.date_utc")).alias("launch_year"),
                              F.explode("doc.cores").alias("c"))
    return (d.groupBy("launch_year")
            .agg(F.count("*").alias("cores"),
                 _count_true(F.col("c.landing_attempt")).alias("attempts"),
                 _count_true(F.col("c.landing_success")).alias("landings"),
                 _count_true(F.col("c.reused")).alias("reused")))


def fairing_recovery_by_year(records: DataFrame) -> DataFrame:
    """Launches, launches with fairings, recovery attempts, recoveries, reuse."""
    d = _docs(records, "date_utc", "fairings")
    fr = F.col("doc.fairings")
    return (d.groupBy(year_as_written(F.col("doc.date_utc")).alias("launch_year"))
            .agg(F.count("*").alias("launches"),
                 F.count(F.when(fr.isNotNull(), 1)).alias("with_fairings"),
                 _count_true(fr["recovery_attempt"]).alias("recovery_attempts"),
                 _count_true(fr["recovered"]).alias("recovered"),
                 _count_true(fr["reused"]).alias("reused")))


def flatten_failures(records: DataFrame) -> DataFrame:
    """One row per recorded failure: time and altitude when JSON integers,
    reason when a JSON string."""
    d = explode_with_pos(_docs(records, "failures"), "doc.failures", "failure_pos", "f", ["launch_id"])
    def field(name):
        return F.try_variant_get("f", f"$.{name}", "variant")
    return d.select("launch_id", "failure_pos",
                    json_integer(field("time")).alias("time_s"),
                    json_integer(field("altitude")).alias("altitude_km"),
                    json_string(field("reason")).alias("reason"))


def crew_launch_counts(records: DataFrame) -> DataFrame:
    """Launches per crew member and the roles given for the member.

    An element names a member when it is a JSON string (the id) or an object
    whose ``crew`` is a JSON string. A member named twice in one launch counts
    once.
    """
    d = _docs(records, "crew").select("launch_id", F.explode("doc.crew").alias("m"))
    member = F.coalesce(json_string(F.col("m")),
                        json_string(F.try_variant_get("m", "$.crew", "variant")))
    role = json_string(F.try_variant_get("m", "$.role", "variant"))
    named = d.select("launch_id", member.alias("crew_id"), role.alias("role")) \
             .where(F.col("crew_id").isNotNull())
    # A struct is never null, so a launch without an id counts too.
    return named.groupBy("crew_id").agg(F.count_distinct(F.struct("launch_id")).alias("launches"),
                                        F.array_sort(F.collect_set("role")).alias("roles"))


def launch_name_collisions(records: DataFrame) -> DataFrame:
    """Names held by more than one stored launch, compared exactly."""
    d = _docs(records, "name").select("launch_id", F.col("doc.name").alias("name"))
    return (d.groupBy("name").agg(F.count("launch_id").alias("launches"))
            .where(F.col("launches") > 1))


# --- dates and delays ---------------------------------------------------------------

def parse_launch_instants(records: DataFrame) -> DataFrame:
    """Per launch: the launch instant, whether its text carries a zone, and
    the static-fire instant."""
    d = _docs(records, "date_utc", "static_fire_date_utc")
    return d.select("launch_id",
                    parse_instant(F.col("doc.date_utc")).alias("launch_ts"),
                    zone_flag(F.col("doc.date_utc")).alias("date_has_offset"),
                    parse_instant(F.col("doc.static_fire_date_utc")).alias("static_fire_ts"))


def _delay_hours(records: DataFrame) -> DataFrame:
    """``(launch_year, delay_hours)`` per launch: whole hours from static fire
    to launch when the gap is positive, else NULL.

    Reports drop the NULLs in their aggregates rather than with a filter: a
    filter here would be pushed below the projection and parse every
    document a second time.
    """
    d = _docs(records, "date_utc", "static_fire_date_utc").select(
        F.substring("doc.date_utc", 1, 4).try_cast("bigint").alias("launch_year"),
        parse_instant(F.col("doc.date_utc")).alias("launch_ts"),
        parse_instant(F.col("doc.static_fire_date_utc")).alias("fire_ts"))
    positive = F.col("launch_ts") > F.col("fire_ts")
    return d.select("launch_year",
                    F.when(positive, hours_between(F.col("launch_ts"), F.col("fire_ts"))).alias("delay_hours"))


def yearly_delay(records: DataFrame) -> DataFrame:
    """Mean and maximum whole hours from static fire to launch, per year,
    over positive gaps only; years without one have no row."""
    return (_delay_hours(records).groupBy("launch_year")
            .agg(F.avg("delay_hours").alias("average_delay_hours"),
                 F.max("delay_hours").alias("max_delay_hours"),
                 F.count("delay_hours").alias("_n"))
            .where(F.col("_n") > 0).drop("_n")
            .orderBy(F.asc_nulls_last("launch_year")))


def approx_delay_median_by_year(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of yearly_delay's whole-hour delays, per year.

    The sketch's rank error is at most ``launches / accuracy`` positions.
    """
    return (_delay_hours(records).groupBy("launch_year")
            .agg(F.count("delay_hours").alias("launches"),
                 F.percentile_approx("delay_hours", 0.5, accuracy).cast("long").alias("median_delay_hours"))
            .where(F.col("launches") > 0)
            .orderBy(F.asc_nulls_last("launch_year")))


def launch_delay_audit(records: DataFrame) -> DataFrame:
    """Launches whose stored delay differs from the delay recomputed from
    their date texts (a NULL on one side only counts as a difference)."""
    d = _docs(records, "date_utc", "static_fire_date_utc", "launch_delay_seconds").select(
        "launch_id",
        F.col("doc.launch_delay_seconds").alias("stored_delay"),
        launch_delay_seconds(F.col("doc.date_utc"), F.col("doc.static_fire_date_utc")).alias("recomputed_delay"))
    return d.where(~F.col("stored_delay").eqNullSafe(F.col("recomputed_delay")))


def high_water_mark(records: DataFrame) -> DataFrame:
    """The load cursor: latest stored launch instant, and its ISO text."""
    d = _docs(records, "date_utc").select(parse_instant(F.col("doc.date_utc")).alias("ts"))
    return d.agg(F.max("ts").alias("cursor")).select("cursor", iso_text(F.col("cursor")).alias("cursor_text"))


# --- customers per year ---------------------------------------------------------------

def approx_distinct_customers_by_year(records: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct customer names per launch year, and exact payloads.

    One pass: each payload becomes one row per customer name (one row with a
    NULL name when it has none), so the same aggregation counts payloads
    exactly (their first rows) and feeds the names to an HLL sketch. The
    sketch counts exactly while it holds few values and has a relative error
    near ``1.04 / sqrt(2 ** lg_config_k)`` beyond that. Sketches are built
    per partition and merged, so a year with a large share of rows is
    combined before the shuffle.
    """
    d = _docs(records, "date_utc", "payloads").select(
        year_as_written(F.col("doc.date_utc")).alias("launch_year"), F.explode("doc.payloads").alias("p"))
    names = d.select("launch_year", F.posexplode_outer("p.customers").alias("pos", "customer"))
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    per_year = names.groupBy("launch_year").agg(
        F.count(F.when(first_row, 1)).alias("payloads"),
        F.count("customer").alias("_names"),
        F.hll_sketch_agg("customer", lg_config_k).alias("_sketch"))
    return (per_year.where(F.col("_names") > 0)
            .select("launch_year", F.hll_sketch_estimate("_sketch").cast("long").alias("distinct_customers"),
                    "payloads"))


# --- JSON text ------------------------------------------------------------------------

def _scalar_text(v: F.Column, path: str) -> F.Column:
    x = F.try_variant_get(v, path, "variant")
    t = F.schema_of_variant(x)
    return F.when(~(t.startswith("OBJECT") | t.startswith("ARRAY") | (t == "VOID")),
                  F.try_variant_get(x, "$", "string"))


def json_field_extract(records: DataFrame) -> DataFrame:
    """Fields pulled from the stored JSON text by path, with no schema.

    A missing path or JSON null gives NULL, and so does an object or array
    read as a scalar.
    """
    v = F.try_parse_json("launch_data")
    d = records.select(v.alias("v"))
    payloads = F.try_variant_get("v", "$.payloads", "array<variant>")
    mass = F.try_variant_get("v", "$.payloads[0].mass_kg", "variant")
    mass_t = F.schema_of_variant(mass)
    numeric = mass_t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | mass_t.startswith("DECIMAL")
    return d.select(_scalar_text(F.col("v"), "$.id").alias("launch_id"),
                    _scalar_text(F.col("v"), "$.date_utc").alias("date_utc"),
                    _scalar_text(F.col("v"), "$.success").alias("success_text"),
                    _scalar_text(F.col("v"), "$.launchpad").alias("launchpad"),
                    F.when(payloads.isNotNull(), F.size(payloads)).alias("payload_count"),
                    F.when(numeric, F.try_variant_get(mass, "$", "double")).alias("first_mass_kg"),
                    _scalar_text(F.col("v"), "$.links.patch").alias("patch_scalar"))


def serialize_documents(records: DataFrame) -> DataFrame:
    """Stored documents written back as JSON with every field, nulls kept."""
    return typed(records).select("id", F.to_json("doc", JSON_WITH_NULLS).alias("doc_json"))


# --- reports on tables by name ------------------------------------------------------

#: The headline reports: what each computes, the order of its rows, and the columns
#: that name a row.
HEADLINE = {
    "yearly_success_rate": (yearly_success_rate, ("launch_year",), "launch_year", None),
    "top_payload_mass": (top_payload_mass, ("total_payload_mass_kg desc", "launch_id"), "launch_id", "launch_name"),
    "yearly_delay": (yearly_delay, ("launch_year",), "launch_year", None),
    "site_utilization": (site_utilization, ("total_launches desc", "launchpad_id"), "launchpad_id", None),
}


def report_on(spark: SparkSession, report: str, table: str = "raw_launches") -> DataFrame:
    """A headline report on the launches that SQL knows under the name ``table``."""
    return HEADLINE[report][0](spark.table(table))


def report_measures(spark: SparkSession, table: str = "raw_launches") -> DataFrame:
    """All headline reports on ``table`` as one: (report, position, group_key, label,
    measure, value), with a row for each number of each of their rows."""
    parts = []
    for name, (_, order, key, label) in HEADLINE.items():
        rows = report_on(spark, name, table)
        numbers = [c for c in rows.columns if c not in (key, label)]
        measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
        position = F.row_number().over(Window.orderBy(*[F.expr(c.removesuffix(" desc")).desc() if c.endswith(" desc") else F.asc_nulls_last(c)
                                                        for c in order]))
        parts.append(rows.select(F.lit(name).alias("report"), position.alias("position"), F.col(key).cast("string").alias("group_key"),
                                 (F.col(label) if label else F.lit(None)).cast("string").alias("label"), F.inline(measures)))
    return reduce(DataFrame.union, parts)
