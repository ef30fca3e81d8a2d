"""Replay of landed fetch runs against the stored table, as one load.

Per run, in run order, the load reads the cursor ``c`` (latest stored launch
instant), takes as candidates the valid entries not flagged upcoming and dated
strictly after ``c``, keeps the first candidate per id in entry order, skips
ids already stored, and stores the winners, which move the cursor for the
next run. A run with an unreadable chosen page loads nothing.

Run-by-run this is a sequential recurrence, but only the cursor is carried
from run to run. An id is inserted by its first entry (in global entry order)
whose instant is after the cursor of that entry's run, unless it was stored
before the load. So, given a vector of per-run cursors, all winners follow
from one group-by-id; and the cursors follow from the winners:

    cursor[r + 1] = max(cursor[r], latest winner instant of run r)

:func:`replay` iterates these two steps to a fixed point. The cursor of run
``k`` is final after ``k`` iterations at the latest, and the vector usually
settles in two or three. Each iteration is one aggregation over candidates
that are cached and already hash-partitioned by id, so it adds no shuffle;
only one instant per run (a table the size of the run list) reaches the
driver. The outcome of every entry then follows in one more pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitflow.plans.documents import load_columns, typed_runs
from orbitflow.session import checkpointed
from orbitflow.sources.landed import ENTRY_KEY
from orbitflow.sources.stored import launch_instants

OUTCOMES = ("refused", "rejected", "upcoming", "late", "duplicate", "inserted")

_CURSOR_SCHEMA = T.StructType([
    T.StructField("run_seq", T.IntegerType(), False),
    T.StructField("cursor_micros", T.LongType(), True),
])


@dataclass
class Replay:
    """The lazily evaluated results of a replay; all share one cached core."""

    entries: DataFrame      # every entry of the chosen pages, typed
    runs: DataFrame         # one row per run: order, refusal, cursors, inserted
    outcomes: DataFrame     # one row per entry: its outcome and the run cursor
    inserted: DataFrame     # one row per inserted launch, with its document
    candidates: DataFrame   # valid, past-launch entries of loadable runs
    iterations: int
    run_table: DataFrame    # one row per run: order and refusal (materialized)
    cursors: dict[int, Optional[int]]   # by run_seq, the cursor before the run in epoch microseconds


def _entry_order(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + c) for c in ("run_seq", "page_no", "pos")])


def _cursor_frame(spark: SparkSession, cursors: dict[int, Optional[int]]) -> DataFrame:
    """A row per run, to be sent to the candidates, which stay where they are."""
    rows = [(int(r), c) for r, c in sorted(cursors.items())]
    return (F.broadcast(spark.createDataFrame(rows, _CURSOR_SCHEMA))
            .withColumn("cursor", F.timestamp_micros("cursor_micros")))


def _advance(run_seqs: list[int], start: Optional[int], latest: dict[int, int]) -> dict[int, Optional[int]]:
    cursors, c = {}, start
    for r in run_seqs:
        cursors[r] = c
        m = latest.get(r)
        if m is not None and (c is None or m > c):
            c = m
    return cursors


def _winners(cands: DataFrame, cursor_df: DataFrame) -> DataFrame:
    """First qualifying entry per id, given the per-run cursors."""
    qualifying = (cands.join(cursor_df.select("run_seq", "cursor"), "run_seq")
                  .where(F.col("cursor").isNull() | (F.col("launch_ts") > F.col("cursor"))))
    first = F.min(F.struct("run_seq", "page_no", "pos", "launch_micros")).alias("w")
    return qualifying.groupBy("id").agg(first)


_FROM_STORED = object()


def replay(spark: SparkSession, landed: DataFrame, stored: Optional[DataFrame],
           partitions: Optional[int] = None, start_cursor=_FROM_STORED,
           prepare: Optional[Callable[[DataFrame], DataFrame]] = None) -> Replay:
    """Replay every landed run in order against ``stored`` (None: empty table).

    ``stored`` is the stored table ``(id, launch_data, ingested_at)``; only
    its ids are read, plus its dates when ``start_cursor`` (the cursor before
    the first run, in epoch microseconds or None) is not given. ``prepare``
    changes the entries before they are validated.
    """
    entries, runs = typed_runs(landed, prepare)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run_seqs = sorted(int(r["run_seq"]) for r in runs.select("run_seq").collect())

    if stored is None:
        start, stored_ids = None, None
    else:
        if start_cursor is _FROM_STORED:
            latest = launch_instants(stored).agg(F.max(F.unix_micros("launch_ts")).alias("m"))
            start = latest.collect()[0]["m"]
        else:
            start = start_cursor
        stored_ids = stored.select("id")

    # Candidates are followed by their keys alone; documents are joined at the end,
    # for the winners.
    cands = (entries.where(~F.col("refused") & F.col("valid") & ~F.col("upcoming"))
             .select(*ENTRY_KEY, "run_seq", "doc_id", "id", "launch_ts", "date_utc", F.unix_micros("launch_ts").alias("launch_micros")))
    if stored_ids is not None:
        # Of the stored ids only those that were delivered take part in the join.
        known = stored_ids.join(cands.select("id").distinct(), "id", "left_semi").select("id", F.lit(True).alias("pre_stored"))
        cands = cands.join(known, "id", "left")
    else:
        cands = cands.withColumn("pre_stored", F.lit(None).cast("boolean"))
    # Fixed here, before anything is appended: later reads of the stored
    # table must not see this load's own rows.
    cands = checkpointed(cands.withColumn("pre_stored", F.coalesce("pre_stored", F.lit(False)))
                         .repartition(n_parts, "id"))

    fresh = cands.where(~F.col("pre_stored")).select("id", "run_seq", "page_no", "pos",
                                                     "launch_ts", "launch_micros")
    cursors = {r: start for r in run_seqs}
    iterations = 0
    while True:
        iterations += 1
        cursor_df = _cursor_frame(spark, cursors)
        latest = (_winners(fresh, cursor_df)
                  .groupBy(F.col("w.run_seq").alias("run_seq"))
                  .agg(F.max("w.launch_micros").alias("m"))
                  .collect())
        nxt = _advance(run_seqs, start, {int(r["run_seq"]): r["m"] for r in latest})
        if nxt == cursors or iterations > len(run_seqs) + 1:
            break
        cursors = nxt

    cursor_df = _cursor_frame(spark, cursors)
    winners = (_winners(fresh, cursor_df)
               .select("id", F.col("w.run_seq").alias("win_run_seq"),
                       F.col("w.page_no").alias("win_page_no"), F.col("w.pos").alias("win_pos")))

    win_order = F.struct(F.col("win_run_seq"), F.col("win_page_no"), F.col("win_pos"))
    own_order = _entry_order()
    cand_out = (cands.join(cursor_df.select("run_seq", "cursor"), "run_seq")
                .join(winners, "id", "left")
                .withColumn("outcome",
                            F.when(F.col("cursor").isNotNull() & (F.col("launch_ts") <= F.col("cursor")),
                                   F.lit("late"))
                            .when(F.col("pre_stored"), F.lit("duplicate"))
                            .when(own_order == win_order, F.lit("inserted"))
                            .otherwise(F.lit("duplicate"))))

    other = (entries.where(F.col("refused") | ~F.col("valid") | F.col("upcoming"))
             .join(cursor_df.select("run_seq", "cursor"), "run_seq")
             .withColumn("pre_stored", F.lit(None).cast("boolean"))
             .withColumn("outcome",
                         F.when(F.col("refused"), F.lit("refused"))
                         .when(~F.col("valid"), F.lit("rejected"))
                         .otherwise(F.lit("upcoming"))))

    cols = [*ENTRY_KEY, "run_seq", "doc_id", "id", "outcome", "cursor", "launch_ts",
            "date_utc", "pre_stored"]
    outcomes = cand_out.select(*cols).unionByName(other.select(*cols))

    won = cand_out.where(F.col("outcome") == "inserted").select("run_seq", "page_no", "pos")
    inserted = entries.join(won, ["run_seq", "page_no", "pos"], "left_semi").select(
        "id", "fetch_run", "run_seq", "page_no", "pos", "launch_ts", "doc", *load_columns(F.col("doc")))

    ins_per_run = inserted.groupBy("run_seq").agg(
        F.count("*").alias("inserted"), F.max("launch_ts").alias("run_latest"))
    cur_before = cursor_df.select(
        "run_seq", F.col("cursor").alias("cursor_before"))
    runs_out = (runs.join(cur_before, "run_seq")
                .join(ins_per_run, "run_seq", "left")
                .withColumn("inserted", F.coalesce("inserted", F.lit(0)).cast("long"))
                .withColumn("cursor_after",
                            F.when(F.col("run_latest").isNull(), F.col("cursor_before"))
                            .otherwise(F.greatest("cursor_before", "run_latest")))
                .drop("run_latest"))
    return Replay(entries=entries, runs=runs_out, outcomes=outcomes, inserted=inserted,
                  candidates=cands, iterations=iterations, run_table=runs, cursors=cursors)
