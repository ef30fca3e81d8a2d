"""Plans over landed pages: unpacking, validation reports and load accounting.

Each function takes the landed pages table (and where needed the stored
table or the payload catalog) and returns a DataFrame keyed by entry
``(fetch_run, page_no, pos)`` or by run. Entries are parsed once per plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.functions.coerce import json_string
from orbitflow.functions.instants import parse_instant
from orbitflow.operators.nested import known_mass_sum
from orbitflow.operators.references import fill_in_payloads
from orbitflow.operators.validate import fault_messages, is_required_field_fault
from orbitflow.plans.documents import content, doc_json, typed_entries, typed_runs, unpacked_pages
from orbitflow.plans.documents import typed as typed_documents
from orbitflow.plans.replay import OUTCOMES, Replay
from orbitflow.session import saved
from orbitflow.sources.landed import (
    ENTRY_KEY, chosen_pages, landed_entries, mark_chosen, parse_envelope, run_order,
)
from orbitflow.sources.stored import launch_instants, typed

KEY = list(ENTRY_KEY)


# --- pages and entries ----------------------------------------------------------

def page_unpack(landed: DataFrame) -> DataFrame:
    """One row per document entry of the chosen pages, in arrival order."""
    e = landed_entries(landed)
    return e.select(*KEY, "doc_id", "entry").orderBy("run_seq", "page_no", "pos")


def page_health(landed: DataFrame) -> DataFrame:
    """Per landed row: readability, envelope fields, entry counts, chosen copy."""
    p = parse_envelope(mark_chosen(landed))
    has_next = F.try_variant_get("body_v", "$.hasNextPage", "variant")
    readable = F.col("readable")
    return p.select(
        "page_uid", "fetch_run", "page_no", readable.alias("readable"),
        F.when(readable, F.col("docs_v").isNotNull()).alias("has_docs"),
        F.when(readable & (F.schema_of_variant(has_next) == "BOOLEAN"),
               F.try_variant_get(has_next, "$", "boolean")).alias("has_next_page"),
        F.when(readable, F.when(F.col("docs_v").isNull(), 0).otherwise(F.size("docs_v"))).alias("entries"),
        F.when(readable, F.when(F.col("docs_v").isNull(), 0).otherwise(F.size(F.filter(
            "docs_v", lambda x: ~F.schema_of_variant(x).startswith("OBJECT")))))
        .alias("non_objects"),
        "chosen",
    )


def late_landed_pages(landed: DataFrame) -> DataFrame:
    """Chosen pages that landed after the first chosen page of a later run, with the
    number of such runs.

    Runs are put into blocks by their number in run order: single ones, pairs, fours and
    so on. All runs after a given one are a few whole blocks, at most one of each size, so
    a late page is only counted against those, by its place in time within each.
    """
    pages = saved(parse_envelope(chosen_pages(landed)).select(
        "fetch_run", "page_no", "fetched_at", "landed_at", "readable"), "landing-times")
    everything = Window.partitionBy()
    later = Window.orderBy(F.desc("run_seq")).rowsBetween(Window.unboundedPreceding, -1)
    runs = (run_order(pages).select("fetch_run", "run_seq")
            .join(pages.groupBy("fetch_run").agg(F.min("landed_at").alias("first_landed")), "fetch_run")
            .withColumn("last_seq", F.max("run_seq").over(everything))
            .withColumn("next_landed", F.min("first_landed").over(later)))
    sizes = F.explode(F.sequence(F.lit(0), F.lit(30)))
    block, last = F.expr("shiftright(run_seq, size)"), F.expr("shiftright(last_seq, size)")
    members = runs.withColumn("size", sizes).where(block % 2 == 1).select(
        "size", block.alias("block"), F.col("first_landed").alias("at"), F.lit(1).alias("run"),
        F.lit(None).cast("bigint").alias("fetch_run"), F.lit(None).cast("int").alias("page_no"))
    late = pages.join(runs, "fetch_run").where(F.col("landed_at") > F.col("next_landed"))
    asked = late.withColumn("size", sizes).where((block % 2 == 0) & (block < last)).select(
        "size", (block + 1).alias("block"), F.col("landed_at").alias("at"), F.lit(0).alias("run"), "fetch_run", "page_no")
    # Of equal times the page comes first: a run that began at that moment doesn't count.
    before = Window.partitionBy("size", "block").orderBy("at", "run").rowsBetween(Window.unboundedPreceding, 0)
    return (members.unionByName(asked).withColumn("runs", F.sum("run").over(before)).where("run = 0")
            .groupBy("fetch_run", "page_no", F.col("at").alias("landed_at")).agg(F.sum("runs").alias("overtaken_by")))


# --- validation --------------------------------------------------------------------

def typed_parse(landed: DataFrame) -> DataFrame:
    """Validity and typed key fields of every entry (NULL when invalid).

    One projection with no filter: nothing is validated twice, so the
    entries are not materialised first.
    """
    t = typed_documents(unpacked_pages(landed))
    return t.select(*KEY, "valid", F.col("doc.id").alias("id"), F.col("doc.name").alias("name"),
                    F.col("doc.flight_number").alias("flight_number"), F.col("doc.net").alias("net"),
                    F.col("doc.upcoming").alias("upcoming"), F.col("doc.date_unix").alias("date_unix"))


def required_field_errors(landed: DataFrame) -> DataFrame:
    """One row per required path that is absent or JSON null in an object entry."""
    t = typed_entries(landed).where(F.col("is_object"))
    faults = F.filter("faults", is_required_field_fault)
    return (t.select(*KEY, F.explode(faults).alias("x"))
            .select(*KEY, F.col("x.path").alias("path")).distinct())


def normalize_documents(landed: DataFrame) -> DataFrame:
    """Each valid entry rebuilt in stored form, as JSON text."""
    t = typed_entries(landed).where("valid")
    return t.select(*KEY, "id", doc_json(F.col("doc")).alias("doc"))


def enrich_delay(landed: DataFrame) -> DataFrame:
    """Each valid entry's recomputed launch_delay_seconds."""
    t = typed_entries(landed).where("valid")
    return t.select(*KEY, "id", F.col("doc.launch_delay_seconds").alias("launch_delay_seconds"))


def drop_upcoming(landed: DataFrame) -> DataFrame:
    """Valid entries whose coerced ``upcoming`` is false."""
    t = typed_entries(landed).where(F.col("valid") & ~F.col("upcoming"))
    return t.select(*KEY, "id", "date_utc")


def newer_than_cursor(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """drop_upcoming entries dated strictly after the stored table's cursor
    (all of them when the table is empty). One cursor for the whole input;
    it is one value, read first and applied as a literal."""
    latest = launch_instants(stored).agg(F.max(F.unix_micros("launch_ts")).alias("m")).collect()[0]["m"]
    t = typed_entries(landed).where(F.col("valid") & ~F.col("upcoming"))
    if latest is not None:
        t = t.where(F.unix_micros("launch_ts") > F.lit(latest))
    return t.select(*KEY, "id", "launch_ts")


def source_since(landed: DataFrame, since: str = "2025-06-01T00:00:00Z") -> DataFrame:
    """Object entries whose date_utc names an instant strictly after ``since``.

    Validity is not checked otherwise; upcoming entries are kept.
    """
    e = landed_entries(landed)
    date_text = json_string(F.try_variant_get("entry_v", "$.date_utc", "variant"))
    ts = parse_instant(date_text)
    limit = parse_instant(F.lit(since))
    return (e.select(*KEY, "doc_id", date_text.alias("date_utc"), ts.alias("launch_ts"))
            .where(F.col("launch_ts") > limit))


def quarantine_invalid(landed: DataFrame) -> DataFrame:
    """Invalid entries of loadable runs with id (or N/A), faults and raw text."""
    return quarantine_rows(typed_entries(landed))


def quarantine_rows(entries: DataFrame) -> DataFrame:
    """Quarantine rows from typed entries (see :func:`quarantine_invalid`)."""
    t = entries.where(~F.col("refused") & ~F.col("valid"))
    return t.select(*KEY, F.coalesce("doc_id", F.lit("N/A")).alias("doc_id"),
                    fault_messages("faults").alias("errors"), F.col("entry").alias("raw"))


def rejects_by_error(landed: DataFrame) -> DataFrame:
    """Rejected entries per fetch run and kind of fault.

    Kinds, the first that applies: not_object, missing_required, bad_date,
    wrong_type. Entries of unreadable pages do not exist, so add nothing.
    """
    t = typed_entries(landed).where(~F.col("valid"))
    missing = F.exists("faults", is_required_field_fault)
    bad_date = F.exists("faults", lambda x: x["problem"] == "no instant")
    kind = (F.when(~F.col("is_object"), F.lit("not_object"))
            .when(missing, F.lit("missing_required"))
            .when(bad_date, F.lit("bad_date"))
            .otherwise(F.lit("wrong_type")))
    return t.groupBy("fetch_run", kind.alias("kind")).agg(F.count("*").alias("rejected"))


def upcoming_schedule(landed: DataFrame) -> DataFrame:
    """Launches whose latest valid delivery still flags them as upcoming."""
    t = typed_entries(landed).where(~F.col("refused") & F.col("valid"))
    latest = F.max(F.struct(
        "run_seq", "page_no", "pos", "upcoming", "fetch_run",
        F.col("doc.name").alias("name"), F.col("doc.date_utc").alias("date_utc"),
        F.col("doc.date_precision").alias("date_precision"), F.col("doc.tbd").alias("tbd")))
    last = t.groupBy("id").agg(latest.alias("x"))
    return (last.where(F.col("x.upcoming"))
            .select("id", "x.name", "x.date_utc", "x.date_precision", "x.tbd", "x.fetch_run"))


def insert_if_absent(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """First copy of each not-yet-stored id among valid past-launch entries
    of loadable runs; no cursor applied."""
    t = typed_entries(landed).where(~F.col("refused") & F.col("valid") & ~F.col("upcoming"))
    fresh = t.join(stored.select("id"), "id", "left_anti")
    first = fresh.groupBy("id").agg(F.min(F.struct("run_seq", "page_no", "pos", "fetch_run")).alias("w"))
    return first.select("id", F.col("w.fetch_run").alias("fetch_run"),
                        F.col("w.page_no").alias("page_no"), F.col("w.pos").alias("pos"))


def merge_latest_versions(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored table with each launch replaced by its latest delivery, and
    past launches it lacks added: (id, was_stored, version_run, launch_data).

    Every valid delivery of a past launch counts, also from a refused run. The
    latest is found on slim rows; documents are joined for the winners alone.
    """
    place = ["run_seq", "page_no", "pos"]
    t = typed_entries(landed).where(F.col("valid") & ~F.col("upcoming"))
    last = t.groupBy("id").agg(F.max(F.struct(*place)).alias("last")).select("last.*")
    latest = t.join(last, place, "left_semi").select(
        "id", F.col("fetch_run").alias("version_run"), doc_json(F.col("doc")).alias("delivered"))
    now = stored.select("id", "launch_data", F.lit(True).alias("was_stored"))
    return now.join(latest, "id", "full").select(
        "id", F.coalesce("was_stored", F.lit(False)).alias("was_stored"), "version_run",
        F.coalesce("delivered", "launch_data").alias("launch_data"))


def merged_launches(merged: DataFrame) -> DataFrame:
    """What :func:`merge_latest_versions` holds for each launch, in flat columns."""
    payloads = F.col("doc.payloads")
    return typed(merged, "name", "date_utc", "success", "payloads").select(
        "id", "was_stored", "version_run", "doc.name", "doc.date_utc", "doc.success",
        F.size(payloads).alias("payload_count"), known_mass_sum(payloads).alias("known_mass_kg"))


def launch_history(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Every version of each launch, with the time it held and its document in stored form.

    A launch's documents are the stored one, if any, then its valid deliveries in order,
    those of refused runs and of upcoming launches too. One that equals the document just
    before it continues that version; a return to earlier content is a new one. A version
    holds from the first fetch of its run; that of a stored launch has no known start.

    Documents are ordered and compared by their digests. Whole ones are joined only for
    the first document of each version.
    """
    place = ["run_seq", "page_no", "pos"]
    entries, runs = typed_runs(landed)
    sent = entries.where("valid")
    held = typed(stored).select("id", *[F.lit(0).alias(c) for c in place], F.lit(None).cast("bigint").alias("fetch_run"),
                                content(F.col("doc")).alias("content"))
    order = Window.partitionBy("id").orderBy(*place)
    known = sent.select("id", *place, "fetch_run", content(F.col("doc")).alias("content")).unionByName(held)
    starts = known.withColumn("starts", (~F.lag("content").over(order).eqNullSafe(F.col("content"))).cast("int"))
    versions = (starts.withColumn("version", F.sum("starts").over(order).cast("int"))
                .groupBy("id", "version").agg(F.min(F.struct(*place, "fetch_run")).alias("first"),
                                              F.count("fetch_run").alias("deliveries"))
                .select("id", "version", "first.*", "deliveries")
                .join(runs.select("fetch_run", F.col("first_fetched_at").alias("valid_from")), "fetch_run", "left")
                .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))))
    versions = saved(versions, "launch-versions")
    columns = ["id", "version", F.col("fetch_run").alias("from_run"), "valid_from", "valid_to", "deliveries", "launch_data"]
    delivered = versions.where("fetch_run is not null").join(sent.select(*place, doc_json(F.col("doc")).alias("launch_data")), place)
    first = versions.where("fetch_run is null").join(stored.select("id", "launch_data"), "id")
    return delivered.select(*columns).unionByName(first.select(*columns))


# --- load accounting (replay) -----------------------------------------------------------

def run_ingestion_rows(r: Replay) -> DataFrame:
    """One row per inserted launch, as the load reports it."""
    return r.inserted.select("id", "fetch_run", "name", "flight_number", "date_utc", "launchpad",
                             "rocket", "success", "payload_count", "known_mass_kg",
                             "launch_delay_seconds")


def document_outcomes(r: Replay) -> DataFrame:
    return r.outcomes.select(*KEY, "doc_id", "outcome")


def run_counts(r: Replay) -> DataFrame:
    """Per fetch run: pages, unreadable pages, refusal, entries and outcomes."""
    per_run = r.outcomes.groupBy("fetch_run").agg(
        F.count("*").alias("entries"),
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in OUTCOMES if o != "refused"])
    runs = r.runs.select("fetch_run", "pages", "unreadable_pages", "refused")
    return (runs.join(per_run, "fetch_run", "left")
            .select("fetch_run", F.col("pages").cast("long").alias("pages"),
                    F.col("unreadable_pages").cast("long").alias("unreadable_pages"), "refused",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("entries", "rejected", "upcoming", "late", "duplicate", "inserted")]))


def late_documents(r: Replay) -> DataFrame:
    return (r.outcomes.where(F.col("outcome") == "late")
            .select(*KEY, "doc_id", "date_utc", "launch_ts", "cursor"))


def cursor_history(r: Replay) -> DataFrame:
    return r.runs.select("fetch_run", F.col("run_seq").cast("int").alias("run_seq"),
                         "cursor_before", "cursor_after", "inserted")


def duplicate_deliveries(r: Replay, stored: DataFrame) -> DataFrame:
    """Ids delivered more than once, or delivered although already stored."""
    valid = r.entries.where(~F.col("refused") & F.col("valid"))
    per_id = valid.groupBy("id").agg(F.count("*").alias("deliveries"),
                                     F.countDistinct("fetch_run").alias("runs"))
    flagged = per_id.join(stored.select("id", F.lit(True).alias("already_stored")), "id", "left")
    ins = r.inserted.select("id", F.col("fetch_run").alias("inserted_by_run"))
    return (flagged.join(ins, "id", "left")
            .withColumn("already_stored", F.coalesce("already_stored", F.lit(False)))
            .where((F.col("deliveries") >= 2) | F.col("already_stored"))
            .select("id", "deliveries", "runs", "already_stored", "inserted_by_run"))


def revision_conflicts(r: Replay, stored: DataFrame) -> DataFrame:
    """Per stored id, later deliveries whose content differs from the stored
    version (compared as JSON values, ignoring launch_delay_seconds).

    Only stored documents whose id was delivered again are parsed: the
    stored table is first cut to those ids with a semi-join on its id column.
    """
    deliveries = (r.entries.where(~F.col("refused") & F.col("valid"))
                  .join(r.inserted.select("fetch_run", "page_no", "pos", F.lit(True).alias("won")),
                        KEY, "left")
                  .where(F.col("won").isNull())
                  .select("id", "fetch_run", content(F.col("doc")).alias("delivered_doc")))
    redelivered = stored.join(deliveries.select("id").distinct(), "id", "left_semi")
    base = typed(redelivered).select("id", content(F.col("doc")).alias("stored_doc"))
    new = r.inserted.select("id", content(F.col("doc")).alias("stored_doc"))
    versions = base.unionByName(new)
    conflicts = deliveries.join(versions, "id").where(F.col("delivered_doc") != F.col("stored_doc"))
    return conflicts.groupBy("id").agg(F.count("*").alias("conflicts"),
                                       F.countDistinct("fetch_run").alias("runs"))


# --- payload references -----------------------------------------------------------------

def populate_payloads(landed: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace bare payload ids with their catalog records.

    Returns ``(summary, documents)`` of the entries that held one: the resulting
    payload ids in order with resolved and dropped counts, and the populated
    entry as JSON text, ready for validation.
    """
    filled = fill_in_payloads(unpacked_pages(landed), catalog).where("resolved is not null")
    payloads = F.try_variant_get("entry_v", "$.payloads", "array<variant>")
    summary = filled.select(*KEY, "doc_id",
                            F.transform(payloads, lambda x: json_string(F.try_variant_get(x, "$.id", "variant"))).alias("payload_ids"),
                            "resolved", F.size("unresolved").alias("dropped"))
    return summary, filled.select(*KEY, "doc_id", F.to_json("entry_v").alias("entry"))


def unresolved_payload_refs(landed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bare payload ids in landed documents with no catalog record."""
    payloads = F.try_variant_get("entry_v", "$.payloads", "array<variant>")
    refs = (unpacked_pages(landed).select(*KEY, F.posexplode(F.transform(payloads, json_string)).alias("ref_pos", "payload_id"))
            .where("payload_id is not null"))
    return refs.join(catalog.select("payload_id").hint("merge"), "payload_id", "left_anti").select(
        *KEY, F.col("ref_pos").cast("int").alias("ref_pos"), "payload_id")
