"""Approximate reports against exact counts over the same tables."""

import pytest
from pyspark.sql import functions as F

from orbitflow import jobs
from orbitflow.plans import reports as R
from orbitflow.sources.stored import typed


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_customers_within_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    approx = {r.launch_year: r for r in jobs.approx_distinct_customers_by_year(spark, folder).collect()}
    records = spark.read.parquet(f"{folder}/launch_records.parquet")
    payloads = typed(records, "date_utc", "payloads").select(
        F.substring("doc.date_utc", 1, 4).try_cast("int").alias("y"), F.explode("doc.payloads").alias("p"))
    exact = {r.y: r for r in payloads.groupBy("y").agg(F.count("*").alias("payloads")).collect()}
    names = payloads.select("y", F.explode("p.customers").alias("c")).groupBy("y").agg(
        F.countDistinct("c").alias("n")).collect()
    distinct = {r.y: r.n for r in names}
    assert set(approx) == set(distinct)
    misses = 0
    for y, n in distinct.items():
        assert approx[y].payloads == exact[y].payloads
        got = approx[y].distinct_customers
        if n < 50:
            assert got == n
        elif abs(got - n) > 0.05 * n:
            misses += 1
    assert misses <= max(1, len(distinct) // 20)


def test_median_rank_within_one_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    records = spark.read.parquet(f"{folder}/launch_records.parquet")
    medians = {r.launch_year: r for r in R.approx_delay_median_by_year(records).collect()}
    delays = R._delay_hours(records).where("delay_hours IS NOT NULL").collect()
    by_year = {}
    for r in delays:
        by_year.setdefault(r.launch_year, []).append(r.delay_hours)
    assert set(medians) == set(by_year)
    for y, values in by_year.items():
        values.sort()
        n = len(values)
        target = -(-n // 2)
        slack = max(1, n // 100)
        ranks = [i + 1 for i, v in enumerate(values) if v == medians[y].median_delay_hours]
        assert medians[y].launches == n
        assert any(abs(k - target) <= slack for k in ranks)
