"""Watches pages land and tells when a fetch run is whole.

Pages of a run land in any number of files, late, twice or never. A stream keeps,
for each run, which pages have landed and in which copy; the landed bodies stay
where they are. Each time pages of a run land, its new state is written to a table
of states, one folder for each micro-batch, so that a redone one writes the same
again. :func:`run_states` reads the latest state of each run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orbitflow.session import prepare, ship_package
from orbitflow.sources.landed import parse_envelope

LANDED_SCHEMA = T.StructType([
    T.StructField("page_uid", T.LongType(), True),
    T.StructField("fetch_run", T.LongType(), True),
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

#: What is kept of the chosen copy of each page, in arrays with one place per page.
KEPT = ("page_no", "landed", "page_uid", "fetched", "is_last")
KEPT_TYPE = "page_no array<int>, landed array<long>, page_uid array<long>, fetched array<long>, is_last array<boolean>"
STATE_TYPE = ("fetch_run long, first_fetched long, complete boolean, last_page int, missing_pages long, "
              "completed long")


def page_facts(landed: DataFrame) -> DataFrame:
    """What tells whether a run is whole, of each landed page. Times are epoch
    microseconds; ``is_last`` is true if the page reports no next page."""
    pages = parse_envelope(landed.where("page_no is not null and fetch_run is not null"))
    flag = F.try_variant_get("body_v", "$.hasNextPage", "variant")
    has_next = F.coalesce((F.schema_of_variant(flag) == "BOOLEAN") & F.try_variant_get(flag, "$", "boolean"), F.lit(False))
    return pages.select("fetch_run", "page_no", F.unix_micros("landed_at").alias("landed"), "page_uid",
                        F.unix_micros("fetched_at").alias("fetched"), (F.col("readable") & ~has_next).alias("is_last"))


def state_of(pages: dict[int, tuple]) -> tuple:
    """(first_fetched, complete, last_page, missing_pages, completed) of a run, from
    its chosen pages: page_no to (landed, page_uid, fetched, is_last)."""
    last = min((n for n, page in pages.items() if page[3]), default=None)
    until = last if last is not None else max(pages)
    landed = [page[0] for n, page in pages.items() if 1 <= n <= until]
    complete = last is not None and len(landed) == until
    return min(page[2] for page in pages.values()), complete, last, until - len(landed), max(landed) if complete else None


def follow_run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add landed pages to what is kept of their run. Of each page the copy that
    landed first counts, then the one with the smallest page_uid."""
    pages = {n: tuple(page) for n, *page in zip(*state.get)} if state.exists else {}
    for batch in batches:
        for n, *page in batch[list(KEPT)].itertuples(index=False, name=None):
            pages[n] = min(pages.get(n, tuple(page)), tuple(page))
    state.update(tuple(map(list, zip(*((n, *page) for n, page in sorted(pages.items()))))))
    yield pd.DataFrame([(key[0], *state_of(pages))], columns=[c.split()[0] for c in STATE_TYPE.split(", ")]).astype(
        {"last_page": "Int32", "completed": "Int64"})


def watch_runs(spark: SparkSession, landing: str, states: str, checkpoint: str, files_per_batch: int = 1000,
               available_now: bool = True) -> StreamingQuery:
    """Start following the pages that land under ``landing`` (parquet files of landed
    pages), and write the state of each touched run to ``states``.

    Runs are few and their states small, while each part of the state costs a task and
    files in every micro-batch: there are no more parts than cores."""
    prepare(spark)
    ship_package(spark)
    pages = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    followed = page_facts(pages).groupBy("fetch_run").applyInPandasWithState(
        follow_run, STATE_TYPE, KEPT_TYPE, "update", GroupStateTimeout.NoTimeout)

    def write(touched: DataFrame, batch: int) -> None:
        touched.write.mode("overwrite").parquet(f"{states}/batch={batch}")

    writer = followed.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    # A stream keeps the settings that it was started with.
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(partitions), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)


def run_states(spark: SparkSession, states: str) -> DataFrame:
    """One row per fetch run, as last written by :func:`watch_runs`: fetch_run,
    complete, last_page (null if unknown), missing_pages, completed_at, and ready_at,
    by which this run and all complete runs before it were whole. Runs are ordered
    by run_seq, from their earliest fetch on. Incomplete runs hold no other run back.
    """
    rows = spark.read.schema(f"{STATE_TYPE}, batch long").option("basePath", states).parquet(f"{states}/batch=*")
    latest = rows.groupBy("fetch_run").agg(F.max_by(F.struct(*rows.columns), "batch").alias("run")).select("run.*")
    order = Window.orderBy("first_fetched", "fetch_run")
    return latest.select(
        "fetch_run", "complete", "last_page", "missing_pages", F.timestamp_micros("completed").alias("completed_at"),
        F.when(F.col("complete"), F.timestamp_micros(F.max("completed").over(order))).alias("ready_at"),
        F.row_number().over(order).alias("run_seq"))
