"""The load: landed runs into the stored table, with rejects, counts and summary.

A :class:`LaunchWarehouse` is a folder of tables written by loads:

* ``stored``: appended launches ``(id, launch_data, ingested_at, fetch_run)``;
* ``rejects``: quarantined entries with their faults and raw text;
* ``run_counts``: one row per fetch run and its outcomes;
* ``late``: valid entries dropped as late, with the cursor of their run;
* ``summary_parts``: mergeable counts and sums of what each batch stored;
* ``summary``: versions of the one-row summary table.

* ``unresolved``: payload ids without a record, where a load fills payloads in.

Each row names its ``load_batch``, one for each fetch run. It is a plain column: a
folder for each batch would give a load of many small runs as many small files. A
load appends to every table and then lists its batches in ``commits``, in one file;
readers see only the rows of listed batches. A load that stops earlier leaves nothing visible,
and no stored row ever changes. The stored table a load starts from is the
optional read-only ``base`` table plus every committed batch.

A warehouse is fed by one writer at a time: one stream, or batch loads run one
after another.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitflow.plans import landed_reports as LR
from orbitflow.plans.documents import doc_json, load_columns
from orbitflow.plans.replay import Replay, replay
from orbitflow.plans.summary import (
    MEASURED_FIELDS, SUMMARY_COLUMNS, SUMMARY_ID, summary_history, summary_parts,
)
from orbitflow.schema import LAUNCH_TYPE, SUMMARY_TYPE
from orbitflow.session import checkpointed
from orbitflow.sources.stored import typed

log = logging.getLogger(__name__)

STORED_TYPE = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("launch_data", T.StringType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
    T.StructField("fetch_run", T.LongType(), True),
    T.StructField("load_batch", T.LongType(), True),
])

REJECTS_TYPE = T.StructType([
    T.StructField("fetch_run", T.LongType(), True),
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("pos", T.IntegerType(), True),
    T.StructField("doc_id", T.StringType(), True),
    T.StructField("errors", T.ArrayType(T.StringType()), True),
    T.StructField("raw", T.StringType(), True),
    T.StructField("load_batch", T.LongType(), True),
])

COUNTS_TYPE = T.StructType([
    T.StructField("fetch_run", T.LongType(), True),
    T.StructField("pages", T.LongType(), True),
    T.StructField("unreadable_pages", T.LongType(), True),
    T.StructField("refused", T.BooleanType(), True),
    *[T.StructField(c, T.LongType(), True)
      for c in ("entries", "rejected", "upcoming", "late", "duplicate", "inserted")],
    T.StructField("load_batch", T.LongType(), True),
])

LATE_TYPE = T.StructType([
    T.StructField("fetch_run", T.LongType(), True),
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("pos", T.IntegerType(), True),
    T.StructField("doc_id", T.StringType(), True),
    T.StructField("date_utc", T.StringType(), True),
    T.StructField("launch_ts", T.TimestampType(), True),
    T.StructField("cursor", T.TimestampType(), True),
    T.StructField("load_batch", T.LongType(), True),
])

PARTS_TYPE = T.StructType([
    T.StructField("launches", T.LongType(), True),
    T.StructField("successes", T.LongType(), True),
    T.StructField("mass_sum", T.DoubleType(), True),
    T.StructField("mass_launches", T.LongType(), True),
    T.StructField("delay_sum", T.DoubleType(), True),
    T.StructField("delay_launches", T.LongType(), True),
    T.StructField("latest_launch_ts", T.TimestampType(), True),
    T.StructField("load_batch", T.LongType(), True),
])

SUMMARY_VERSIONS_TYPE = T.StructType([*SUMMARY_TYPE.fields, T.StructField("load_batch", T.LongType(), True)])

#: Batch numbers are handed out once: an attempt that fails leaves a gap.
ATTEMPTS_TYPE = T.StructType([T.StructField("last_batch", T.LongType(), True)])

#: A load's rows count once its batches are listed here, with who loaded them.
COMMITS_TYPE = T.StructType([
    T.StructField("load_batch", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
])

UNRESOLVED_TYPE = T.StructType([
    T.StructField("fetch_run", T.LongType(), True),
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("pos", T.IntegerType(), True),
    T.StructField("doc_id", T.StringType(), True),
    T.StructField("outcome", T.StringType(), True),
    T.StructField("payload_ids", T.ArrayType(T.StringType()), True),
    T.StructField("load_batch", T.LongType(), True),
])

#: The batch that holds the summary part of the base table.
BASE_SOURCE = "base"

TABLES = {
    "stored": STORED_TYPE,
    "rejects": REJECTS_TYPE,
    "run_counts": COUNTS_TYPE,
    "late": LATE_TYPE,
    "summary_parts": PARTS_TYPE,
    "summary": SUMMARY_VERSIONS_TYPE,
    "unresolved": UNRESOLVED_TYPE,
}


@dataclass
class LaunchWarehouse:
    """Tables written by loads under ``root``.

    ``base`` is an optional read-only stored table the loads start from, and
    ``base_summary`` the summary table as last written before them.
    """

    root: str
    base: Optional[str] = None
    base_summary: Optional[str] = None

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def ensure_tables(self, spark: SparkSession) -> None:
        """Create every table that is absent; safe to repeat."""
        for name, schema in (TABLES | {"attempts": ATTEMPTS_TYPE, "commits": COMMITS_TYPE}).items():
            spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))

    def commits(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(COMMITS_TYPE).parquet(self.path("commits"))

    def reserve(self, spark: SparkSession, count: int) -> int:
        """The first of ``count`` batch numbers that no other attempt has had."""
        used = spark.read.schema(ATTEMPTS_TYPE).parquet(self.path("attempts")).agg(F.max("last_batch")).first()[0]
        first = 0 if used is None else used + 1
        self._add(spark, "attempts", [(first + count - 1,)], ATTEMPTS_TYPE)
        return first

    def commit(self, spark: SparkSession, batches: list[int], source: str) -> None:
        """Make the batches visible, all at once: they are listed in one new file."""
        self._add(spark, "commits", [(b, source) for b in batches], COMMITS_TYPE)

    def _add(self, spark: SparkSession, table: str, rows: list[tuple], schema: T.StructType) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The committed rows of a table."""
        rows = spark.read.schema(TABLES[table]).parquet(self.path(table))
        return rows.join(F.broadcast(self.commits(spark).select("load_batch")), "load_batch", "left_semi").select(*rows.columns)

    def base_records(self, spark: SparkSession) -> Optional[DataFrame]:
        if self.base is None:
            return None
        return spark.read.parquet(self.base).select("id", "launch_data", "ingested_at")

    def stored(self, spark: SparkSession) -> DataFrame:
        """The stored table ``(id, launch_data, ingested_at)``."""
        appended = self.read(spark, "stored").select("id", "launch_data", "ingested_at")
        base = self.base_records(spark)
        return appended if base is None else base.unionByName(appended)

    def summary(self, spark: SparkSession) -> DataFrame:
        """The current summary table: the latest version committed, else the
        base summary, else no rows."""
        versions = self.read(spark, "summary")
        latest = versions.agg(F.max("load_batch")).first()[0]
        if latest is not None:
            return versions.where(F.col("load_batch") == latest).select(*SUMMARY_COLUMNS)
        if self.base_summary is not None:
            return spark.read.parquet(self.base_summary).select(*SUMMARY_COLUMNS)
        return spark.createDataFrame([], SUMMARY_TYPE)

    def name_tables(self, spark: SparkSession) -> None:
        """Let SQL read the loaded tables, as they are now, as ``raw_launches``
        and ``launch_aggregates``."""
        self.stored(spark).createOrReplaceTempView("raw_launches")
        self.summary(spark).createOrReplaceTempView("launch_aggregates")

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, which stay unseen until their batches are committed."""
        df.select(*[f.name for f in TABLES[table].fields]).write.mode("append").parquet(self.path(table))


def load_log(spark: SparkSession, wh: LaunchWarehouse) -> DataFrame:
    """What each load did: (fetch_run, loaded_by, inserted, rejected, total_launches,
    successful_launches), the totals being those of the summary after that run."""
    runs = wh.read(spark, "run_counts").select("load_batch", "fetch_run", "inserted", "rejected")
    by = wh.commits(spark).select("load_batch", F.col("source").alias("loaded_by"))
    totals = wh.read(spark, "summary").where(F.col("id") == SUMMARY_ID).select("load_batch", "total_launches", "successful_launches")
    return runs.join(by, "load_batch").join(totals, "load_batch").select(
        "fetch_run", "loaded_by", "inserted", "rejected", "total_launches", "successful_launches")


def loaded_launches(spark: SparkSession, wh: LaunchWarehouse) -> DataFrame:
    """Launches the loads appended, with the columns a load reports."""
    doc = F.from_json("launch_data", LAUNCH_TYPE)
    return wh.read(spark, "stored").select("id", "fetch_run", *load_columns(doc))


def _ensure_base_part(spark: SparkSession, wh: LaunchWarehouse) -> None:
    """Summary part of the base table, computed once per warehouse."""
    base = wh.base_records(spark)
    if base is None or not wh.commits(spark).where(F.col("source") == BASE_SOURCE).isEmpty():
        return
    batch = wh.reserve(spark, 1)
    wh.append("summary_parts", summary_parts(typed(base, *MEASURED_FIELDS)).withColumn("load_batch", F.lit(batch).cast("long")))
    wh.commit(spark, [batch], BASE_SOURCE)


def load_cursor(spark: SparkSession, wh: LaunchWarehouse) -> Optional[int]:
    """The latest stored launch instant in epoch microseconds, None if there is none."""
    wh.ensure_tables(spark)
    _ensure_base_part(spark, wh)
    return wh.read(spark, "summary_parts").agg(F.max(F.unix_micros("latest_launch_ts"))).first()[0]


def load_runs(spark: SparkSession, landed: DataFrame, wh: LaunchWarehouse, source: str = "batch",
              prepare: Optional[Callable[[DataFrame], DataFrame]] = None) -> Replay:
    """Load landed runs into the warehouse and refresh the summary.

    Each fetch run becomes a batch, in run order, kept under the name of its
    ``source``. ``prepare`` changes the entries before they are validated; a column
    ``unresolved`` that it adds, an array of payload ids without a record, is stored
    too. Returns the replay, whose ``inserted`` rows are the loaded launches.

    Nothing is visible before all tables are written: the last step lists the
    batches as committed. Rows of an attempt that stopped earlier are never
    read. One load at a time may write to a warehouse.
    """
    start = load_cursor(spark, wh)
    empty = wh.base is None and wh.commits(spark).isEmpty()
    stored_before = wh.stored(spark)
    r = replay(spark, landed, None if empty else stored_before, start_cursor=start, prepare=prepare)
    # Every table below reads the outcomes or the inserted launches; compute
    # each once.
    r.outcomes = checkpointed(r.outcomes)
    r.inserted = checkpointed(r.inserted)

    runs = r.run_table.select("fetch_run", "run_seq", "refused").collect()
    first_batch = wh.reserve(spark, max([1, *(x["run_seq"] for x in runs)]))
    run_batches = [x.asDict() | {"load_batch": first_batch + x["run_seq"] - 1} for x in runs]
    batches = sorted({int(x["load_batch"]) for x in run_batches})
    for x in run_batches:
        if x["refused"]:
            log.warning("fetch run %s refused: a chosen page is unreadable; nothing loaded",
                        x["fetch_run"])
    batch_df = F.broadcast(spark.createDataFrame([(int(x["fetch_run"]), int(x["load_batch"])) for x in run_batches],
                                                 "fetch_run bigint, load_batch bigint"))

    def in_batches(df: DataFrame) -> DataFrame:
        return df.join(batch_df, "fetch_run")

    rejects = in_batches(LR.quarantine_rows(r.entries))
    counts = in_batches(LR.run_counts(r))
    late = in_batches(LR.late_documents(r))
    inserted = in_batches(r.inserted)
    stored_rows = inserted.select("id", doc_json(F.col("doc")).alias("launch_data"),
                                  F.current_timestamp().alias("ingested_at"),
                                  F.col("fetch_run").cast("long"), "load_batch")
    batch_parts = _parts_per_batch(spark, inserted, batches)

    wh.append("rejects", rejects)
    wh.append("run_counts", counts)
    wh.append("late", late)
    wh.append("stored", stored_rows)
    wh.append("summary_parts", batch_parts)
    if "unresolved" in r.entries.columns:
        unresolved = r.entries.where(F.size("unresolved") > 0).select(*LR.KEY, F.col("unresolved").alias("payload_ids"))
        wh.append("unresolved", in_batches(r.outcomes.join(unresolved.hint("merge"), LR.KEY)))
    _refresh_summary(spark, wh, batch_parts, batches)
    wh.commit(spark, batches or [first_batch], source)
    return r


def _parts_per_batch(spark: SparkSession, inserted: DataFrame, batches: list[int]) -> DataFrame:
    """Summary parts per batch, with a zero row for batches that stored nothing."""
    measured = inserted.groupBy("load_batch").agg(
        F.count("*").alias("launches"),
        F.sum(F.when(F.col("success"), 1).otherwise(0)).cast("long").alias("successes"),
        F.sum("known_mass_kg").alias("mass_sum"),
        F.count("known_mass_kg").alias("mass_launches"),
        F.sum(F.col("launch_delay_seconds").cast("double")).alias("delay_sum"),
        F.count("launch_delay_seconds").alias("delay_launches"),
        F.max("launch_ts").alias("latest_launch_ts"))
    counts = ("launches", "successes", "mass_launches", "delay_launches")
    all_batches = spark.createDataFrame([(b,) for b in batches], "load_batch bigint")
    return (all_batches.join(measured, "load_batch", "left")
            .select(*[F.coalesce(c, F.lit(0)).cast("long").alias(c) if c in counts else F.col(c)
                      for c in (f.name for f in PARTS_TYPE.fields)]))


def _refresh_summary(spark: SparkSession, wh: LaunchWarehouse, parts: DataFrame, batches: list[int]) -> None:
    """Write one summary version per batch, as of the end of that batch, in
    one job. Rows of the previous summary with another id are kept."""
    if not batches:
        return
    history = summary_history(wh.read(spark, "summary_parts").unionByName(parts.select(*[f.name for f in PARTS_TYPE.fields])))
    new = F.broadcast(spark.createDataFrame([(b,) for b in batches], "load_batch bigint"))
    rows = history.join(new, "load_batch", "left_semi").select(*SUMMARY_COLUMNS, "load_batch")
    others = wh.summary(spark).where(F.col("id") != SUMMARY_ID).select(*SUMMARY_COLUMNS).crossJoin(new)
    wh.append("summary", rows.unionByName(others))
