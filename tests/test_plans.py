"""Plan shape: pruned reads, no Python in the hot path, top-k without a full sort."""

from orbitflow import jobs
from orbitflow.operators.references import fill_in_payloads
from orbitflow.plans.documents import unpacked_pages

from landed import doc, landed


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_parse_only_the_fields_they_use(spark, sf001):
    p = plan(jobs.yearly_success_rate(spark, sf001))
    assert "from_json" in p and "payloads" not in p and "fairings" not in p
    assert "ReadSchema: struct<launch_data:string>" in p


def test_top_k_is_planned_without_a_full_sort(spark, sf001):
    p = plan(jobs.top_payload_mass(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert "SortMergeJoin" not in p


def test_no_python_in_validation_or_reports(spark, sf001):
    for name in ("typed_parse", "yearly_success_rate", "site_utilization", "crew_launch_counts"):
        p = plan(getattr(jobs, name)(spark, sf001))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
            assert marker not in p, (name, marker)


def test_per_launch_sums_need_no_shuffle(spark, sf001):
    p = plan(jobs.launch_total_mass(spark, sf001))
    assert "Exchange" not in p


def test_payload_records_are_not_sent_to_every_executor(spark):
    catalog = spark.createDataFrame(
        [("p1", "Probe", None, 5.0, None, None, [], [], [])],
        "payload_id string, name string, type string, mass_kg double, mass_lbs double, orbit string, "
        "customers array<string>, nationalities array<string>, manufacturers array<string>")
    filled = fill_in_payloads(unpacked_pages(landed(spark, [[[doc(payloads=["p1", "p2"])]]])), catalog).select("resolved", "unresolved")
    assert [tuple(r) for r in filled.collect()] == [(1, ["p2"])]
    assert "Broadcast" not in plan(filled)
