"""Ready-to-run jobs over a folder of tables.

Each function takes a session and a folder holding ``<table>.parquet``
tables (``launch_records``, ``landed_pages``, ``payload_catalog``,
``summary_state``) and returns a DataFrame. Jobs that must write (loads,
quarantine, summary upserts) write their tables under a fresh folder beneath
the session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitflow.operators import references
from orbitflow.operators.references import fill_in_payloads
from orbitflow.plans import landed_reports as LR
from orbitflow.plans import reports as R
from orbitflow.plans import summary as S
from orbitflow.plans.ingest import LaunchWarehouse, load_runs, loaded_launches
from orbitflow.plans.replay import replay
from orbitflow.session import landing, prepare, read_table, saved, table_path, work_dir
from orbitflow.sources.stored import nested, typed
from orbitflow.streaming.ingest import IngestStream
from orbitflow.streaming.runs import run_states, watch_runs


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "launch_records")


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "landed_pages")


# --- reports over the stored table --------------------------------------------

def yearly_success_rate(spark, folder):
    return R.yearly_success_rate(_records(spark, folder))


def top_payload_mass(spark, folder):
    return R.top_payload_mass(_records(spark, folder))


def yearly_delay(spark, folder):
    return R.yearly_delay(_records(spark, folder))


def site_utilization(spark, folder):
    return R.site_utilization(_records(spark, folder))


def summary_metrics(spark, folder):
    return S.summary_metrics(_records(spark, folder))


def pad_success_rate(spark, folder):
    return R.pad_success_rate(_records(spark, folder))


def rocket_yearly_launches(spark, folder):
    return R.rocket_yearly_launches(_records(spark, folder))


def payload_mass_by_orbit(spark, folder):
    return R.payload_mass_by_orbit(_records(spark, folder))


def customer_payload_mass(spark, folder):
    return R.customer_payload_mass(_records(spark, folder))


def nationality_payload_counts(spark, folder):
    return R.nationality_payload_counts(_records(spark, folder))


def manufacturer_payload_mass(spark, folder):
    return R.manufacturer_payload_mass(_records(spark, folder))


def orbit_mass_by_year(spark, folder):
    return R.orbit_mass_by_year(_records(spark, folder))


def landing_outcomes_by_year(spark, folder):
    return R.landing_outcomes_by_year(_records(spark, folder))


def fairing_recovery_by_year(spark, folder):
    return R.fairing_recovery_by_year(_records(spark, folder))


def launch_name_collisions(spark, folder):
    return R.launch_name_collisions(_records(spark, folder))


def crew_launch_counts(spark, folder):
    return R.crew_launch_counts(_records(spark, folder))


def launch_total_mass(spark, folder):
    return R.launch_total_mass(_records(spark, folder))


def flatten_payloads(spark, folder):
    return R.flatten_payloads(_records(spark, folder))


def flatten_cores(spark, folder):
    return R.flatten_cores(_records(spark, folder))


def flatten_failures(spark, folder):
    return R.flatten_failures(_records(spark, folder))


def json_field_extract(spark, folder):
    return R.json_field_extract(_records(spark, folder))


def parse_launch_instants(spark, folder):
    return R.parse_launch_instants(_records(spark, folder))


def high_water_mark(spark, folder):
    return R.high_water_mark(_records(spark, folder))


def launch_delay_audit(spark, folder):
    return R.launch_delay_audit(_records(spark, folder))


def serialize_documents(spark, folder):
    return R.serialize_documents(_records(spark, folder))


def approx_delay_median_by_year(spark, folder):
    return R.approx_delay_median_by_year(_records(spark, folder))


def core_turnaround(spark, folder):
    return R.core_turnaround(_records(spark, folder))


def approx_distinct_customers_by_year(spark, folder):
    return R.approx_distinct_customers_by_year(_records(spark, folder))


def adhoc_sql_launch_count(spark, folder):
    """Expose the stored and summary tables to SQL and count stored launches."""
    prepare(spark)
    read_table(spark, folder, "launch_records").createOrReplaceTempView("raw_launches")
    read_table(spark, folder, "summary_state").createOrReplaceTempView("launch_aggregates")
    return spark.sql("SELECT COUNT(*) AS launch_count FROM raw_launches")


def upsert_summary(spark, folder):
    """Fresh metrics replace the id 1 row; written to a new table, then read."""
    prepare(spark)
    old = read_table(spark, folder, "summary_state")
    new = S.upsert_summary(old, S.summary_metrics(read_table(spark, folder, "launch_records")))
    out = work_dir(spark, "summary")
    new.write.parquet(out)
    return spark.read.parquet(out)


# --- landed pages -------------------------------------------------------------------

def page_unpack(spark, folder):
    return LR.page_unpack(_landed(spark, folder))


def page_health(spark, folder):
    return LR.page_health(_landed(spark, folder))


def late_landed_pages(spark, folder):
    return LR.late_landed_pages(_landed(spark, folder))


def typed_parse(spark, folder):
    return LR.typed_parse(_landed(spark, folder))


def required_field_errors(spark, folder):
    return LR.required_field_errors(_landed(spark, folder))


def normalize_documents(spark, folder):
    return LR.normalize_documents(_landed(spark, folder))


def enrich_delay(spark, folder):
    return LR.enrich_delay(_landed(spark, folder))


def drop_upcoming(spark, folder):
    return LR.drop_upcoming(_landed(spark, folder))


def newer_than_cursor(spark, folder):
    return LR.newer_than_cursor(_landed(spark, folder), _records(spark, folder))


def source_since(spark, folder):
    return LR.source_since(_landed(spark, folder))


def rejects_by_error(spark, folder):
    return LR.rejects_by_error(_landed(spark, folder))


def upcoming_schedule(spark, folder):
    return LR.upcoming_schedule(_landed(spark, folder))


def insert_if_absent(spark, folder):
    return LR.insert_if_absent(_landed(spark, folder), _records(spark, folder))


def quarantine_invalid(spark, folder):
    """Quarantined entries, written to a rejects table and read back."""
    rows = LR.quarantine_invalid(_landed(spark, folder))
    out = work_dir(spark, "rejects")
    rows.write.parquet(out)
    return spark.read.parquet(out)


# --- replayed loads -------------------------------------------------------------------

def _replay(spark, folder):
    return replay(spark, _landed(spark, folder), _records(spark, folder))


def document_outcomes(spark, folder):
    return LR.document_outcomes(_replay(spark, folder))


def run_counts(spark, folder):
    return LR.run_counts(_replay(spark, folder))


def late_documents(spark, folder):
    return LR.late_documents(_replay(spark, folder))


def cursor_history(spark, folder):
    return LR.cursor_history(_replay(spark, folder))


def duplicate_deliveries(spark, folder):
    return LR.duplicate_deliveries(_replay(spark, folder), _records(spark, folder))


def revision_conflicts(spark, folder):
    return LR.revision_conflicts(_replay(spark, folder), _records(spark, folder))


def new_warehouse(spark, folder, with_base: bool = True, kind=LaunchWarehouse) -> LaunchWarehouse:
    """A warehouse without loads, over the stored and summary tables of ``folder``."""
    root = work_dir(spark, "warehouse")
    if with_base:
        return kind(root, base=table_path(folder, "launch_records"), base_summary=table_path(folder, "summary_state"))
    return kind(root)


def run_ingestion(spark, folder):
    """Load every landed run over launch_records; return the inserted launches."""
    wh = new_warehouse(spark, folder)
    load_runs(spark, _landed(spark, folder), wh)
    return loaded_launches(spark, wh)


def backfill_load(spark, folder):
    """Load every landed run into a new, empty stored table."""
    wh = new_warehouse(spark, folder, with_base=False)
    load_runs(spark, _landed(spark, folder), wh)
    return loaded_launches(spark, wh)


def refresh_summary(spark, folder):
    """The summary table after loading every landed run over launch_records."""
    wh = new_warehouse(spark, folder)
    load_runs(spark, _landed(spark, folder), wh)
    return wh.summary(spark)


LAUNCHES_BY_YEAR = """
SELECT CAST(substr(get_json_object(launch_data, '$.date_utc'), 1, 4) AS INT) AS launch_year,
       count(*) AS launches,
       count_if(get_json_object(launch_data, '$.success') = 'true') AS successful_launches,
       count(*) * 100D / (SELECT max(total_launches) FROM launch_aggregates WHERE id = 1) AS share_percent
FROM raw_launches GROUP BY 1 ORDER BY 1
"""


def loaded_tables_sql(spark, folder):
    """Load every landed run, then ask the loaded tables by name for each year's share."""
    wh = new_warehouse(spark, folder)
    load_runs(spark, _landed(spark, folder), wh)
    wh.name_tables(spark)
    return spark.sql(LAUNCHES_BY_YEAR)


def load_then_report(spark, folder):
    """Load every landed run, then run the headline reports on the loaded table by name."""
    wh = new_warehouse(spark, folder)
    load_runs(spark, _landed(spark, folder), wh)
    wh.name_tables(spark)
    return R.report_measures(spark, "raw_launches")


def launch_history(spark, folder):
    """Write every version of each launch with its whole document; returns them in flat columns."""
    history = saved(LR.launch_history(_landed(spark, folder), _records(spark, folder)), "launch-history")
    return typed(history, "name", "date_utc", "upcoming", "success").select(
        "id", "version", "from_run", "valid_from", "valid_to", "deliveries",
        "doc.name", "doc.date_utc", "doc.upcoming", "doc.success")


def stored_launches_typed(spark, folder):
    """Store every launch as a nested record and read the new table. Free-form failures
    and crew entries are shown as JSON text."""
    launches = saved(nested(_records(spark, folder)), "nested-launches")
    doc = F.col("doc")
    for name in ("failures", "crew"):
        doc = doc.withField(name, F.transform(F.col("doc")[name], lambda x: F.to_json(x)))
    return launches.select("id", doc.alias("doc"), "ingested_at")


def refresh_payloads(spark, folder):
    """Load every landed run, then write all stored launches anew with payloads brought up
    to date with the catalog; returns the launches in which a payload changed."""
    wh = new_warehouse(spark, folder)
    load_runs(spark, _landed(spark, folder), wh)
    launches = saved(nested(wh.stored(spark)), "nested-launches")
    catalog = read_table(spark, folder, "payload_catalog")
    renewed = saved(references.refresh_payloads(launches, catalog), "refreshed-launches")
    return renewed.where("refresh.changed > 0").select("id", "refresh.*")


def merge_latest_versions(spark, folder):
    """The stored launches brought up to date, written as a new table and read back."""
    merged = LR.merge_latest_versions(_landed(spark, folder), _records(spark, folder))
    return LR.merged_launches(saved(merged, "merged"))


# --- payload catalog ------------------------------------------------------------------

def populate_payloads(spark, folder):
    """Bare payload ids replaced from the catalog; the populated documents are
    written for validation, and the per-entry summary is returned."""
    catalog = read_table(prepare(spark), folder, "payload_catalog")
    summary, documents = LR.populate_payloads(_landed(spark, folder), catalog)
    out = work_dir(spark, "populated")
    documents.write.parquet(out)
    return summary


def unresolved_payload_refs(spark, folder):
    catalog = read_table(prepare(spark), folder, "payload_catalog")
    return LR.unresolved_payload_refs(_landed(spark, folder), catalog)


# --- streams --------------------------------------------------------------------------

def completed_runs(spark, folder):
    """Which fetch runs of feed_pages are whole, followed as a stream."""
    root = work_dir(spark, "runs")
    watch_runs(spark, landing(folder, "feed_pages"), f"{root}/states", f"{root}/progress").awaitTermination()
    return run_states(spark, f"{root}/states").drop("run_seq")


def _streamed(spark, folder) -> LaunchWarehouse:
    """Every landed run, streamed into a new warehouse. Nothing more will land, so
    runs that lack pages are loaded too."""
    wh = new_warehouse(prepare(spark), folder)
    IngestStream(wh, landing(folder, "landed_pages"), work_dir(spark, "stream")).catch_up(spark, incomplete=True)
    return wh


def stream_ingest(spark, folder):
    return loaded_launches(spark, _streamed(spark, folder))


def stream_run_counts(spark, folder):
    return _streamed(spark, folder).read(spark, "run_counts").drop("load_batch")


def stream_summary_refresh(spark, folder):
    return _streamed(spark, folder).summary(spark)


def stream_quarantine(spark, folder):
    return _streamed(spark, folder).read(spark, "rejects").drop("load_batch")


def stream_late_documents(spark, folder):
    return _streamed(spark, folder).read(spark, "late").drop("load_batch")


def load_unpopulated_runs(spark, folder):
    """Stream the runs of feed_pages that are whole, filling in payload records from
    the catalog; return the inserted launches, each with its payload ids left open."""
    catalog = read_table(prepare(spark), folder, "payload_catalog")
    wh = new_warehouse(spark, folder)
    IngestStream(wh, landing(folder, "feed_pages"), work_dir(spark, "stream"),
                 prepare=lambda entries: fill_in_payloads(entries, catalog)).catch_up(spark)
    dropped = (wh.read(spark, "unresolved").where("outcome = 'inserted'")
               .select("fetch_run", F.col("doc_id").alias("id"), F.size("payload_ids").alias("unresolved")))
    return (loaded_launches(spark, wh).join(dropped.hint("merge"), ["fetch_run", "id"], "left")
            .select("id", "fetch_run", "name", "payload_count", "known_mass_kg", F.coalesce("unresolved", F.lit(0)).alias("unresolved")))
