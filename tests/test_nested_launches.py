"""Stored launches as nested records: pruned reads, equal reports, refreshed payloads."""

import json

import pytest

from orbitflow.operators.references import RECORD, refresh_payloads
from orbitflow.plans import reports
from orbitflow.session import read_table, saved
from orbitflow.sources.stored import high_water_mark, nested

from conftest import rows_match
from landed import doc


@pytest.fixture(scope="module")
def layouts(spark, sf001):
    text = read_table(spark, sf001, "launch_records")
    return text, saved(nested(text), "nested-launches")


def test_a_report_reads_only_its_fields(layouts):
    plan = reports.yearly_success_rate(layouts[1])._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<doc:struct<success:boolean,date_utc:string>>" in plan


@pytest.mark.parametrize("report", [
    reports.yearly_success_rate, reports.top_payload_mass, reports.yearly_delay, reports.site_utilization,
    reports.crew_launch_counts, reports.flatten_failures, reports.serialize_documents, high_water_mark])
def test_reports_agree_over_both_layouts(layouts, report):
    text, records = (report(launches).collect() for launches in layouts)
    assert text and rows_match(text, records) == (True, "")


def test_payloads_are_refreshed_as_in_plain_python(spark):
    # Made-up payloads and catalog records.
    def payload(key, mass, **other):
        return {"name": "p", "type": None, "mass_kg": mass, "mass_lbs": None, "orbit": "LEO",
                "customers": ["a", "b"], "nationalities": [], "manufacturers": [], "id": key} | other
    launches = {"same": [payload("x", 5)], "lost": [payload("y", 7.0), payload("none", 1.0)],
                "order": [payload("z", None), payload("z", 2.0), payload("X", 9.0)], "empty": [], "unknown": [payload("none", None)]}
    catalog = {"x": payload("x", 5.0), "y": payload("y", None), "z": payload("z", 2.0, customers=["b", "a"]), "unused": payload("u", 1.0)}
    stored = nested(spark.createDataFrame(
        [(k, json.dumps(doc(id=k, payloads=v)), None) for k, v in launches.items()], "id string, launch_data string, ingested_at timestamp"))
    ddl = ("payload_id string, name string, type string, mass_kg double, mass_lbs double, orbit string, "
           "customers array<string>, nationalities array<string>, manufacturers array<string>, updated_at timestamp")
    records = spark.createDataFrame([(k, *[v[c] for c in RECORD], None) for k, v in catalog.items()], ddl)

    def mass(payloads):
        known = [p["mass_kg"] for p in payloads if p["mass_kg"] is not None]
        return sum(known) if known else None
    expected = {}
    for key, before in launches.items():
        after = [catalog.get(p["id"], p) for p in before]
        expected[key] = (len(before), sum(p["id"] in catalog for p in before),
                         sum(old != new for old, new in zip(before, after)), mass(before), mass(after), after)
    once = refresh_payloads(stored, records)
    assert {r.id: (*r.refresh, [p.asDict() for p in r.doc.payloads]) for r in once.collect()} == expected
    again = refresh_payloads(once.drop("refresh"), records)
    assert again.where("refresh.changed > 0").isEmpty()
