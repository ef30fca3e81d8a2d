"""Latest versions, crew roles and SQL names, against plain readings."""

import json

from orbitflow import jobs
from orbitflow.plans import landed_reports as LR
from orbitflow.plans import reports as R

from landed import doc, landed, stored


def test_latest_delivery_replaces_the_stored_launch(spark):
    # All launches are made up for the test.
    old = stored(spark, [doc(id="a", success=True), doc(id="b", name="Kept")])
    pages = landed(spark, [[[doc(id="a", name="First"), doc(id="c", date_utc="2001-01-01T00:00:00Z")]],
                           [[doc(id="a", name="Last", success=None), doc(id="d", upcoming=True), 7]]])
    rows = LR.merged_launches(LR.merge_latest_versions(pages, old)).collect()
    assert sorted((r.id, r.was_stored, r.version_run, r.name, r.success) for r in rows) == [
        ("a", True, 2, "Last", None), ("b", True, None, "Kept", None), ("c", False, 1, "Alpha", None)]


def test_crew_member_counts_once_per_launch(spark):
    # Crew members are made up for the test.
    crew = [{"crew": "m1", "role": "Pilot"}, {"crew": "m1", "role": "Commander"}, "m2"]
    rows = R.crew_launch_counts(stored(spark, [doc(id="a", crew=crew), doc(id="b", crew=crew[:1])])).collect()
    assert sorted((r.crew_id, r.launches, r.roles) for r in rows) == [("m1", 2, ["Commander", "Pilot"]), ("m2", 1, [])]


def test_loaded_tables_answer_sql_by_name(spark, data_root):
    rows = jobs.loaded_tables_sql(spark, f"{data_root}/sf0.001").collect()
    assert abs(sum(r.share_percent for r in rows) - 100) < 1e-6
    held = {}
    for r in spark.table("raw_launches").select("launch_data").collect():
        d = json.loads(r.launch_data)
        year = held.setdefault(int(d["date_utc"][:4]), [0, 0])
        year[0] += 1
        year[1] += d["success"] is True
    assert {r.launch_year: [r.launches, r.successful_launches] for r in rows} == held
    assert [r.launch_year for r in rows] == sorted(held)
