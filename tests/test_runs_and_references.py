"""Complete runs and loads with payload ids, against plain versions."""

import math
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orbitflow import jobs
from orbitflow.plans.replay import replay
from orbitflow.session import read_table, work_dir
from orbitflow.streaming.runs import run_states, watch_runs

from landed import LANDED_DDL
from plain_load import entries, instant, load, read_runs, run_state
from test_validation_bruteforce import as_double


def plain_states(rows):
    out, ready = {}, None
    for run, pages in read_runs(rows):
        complete, last, missing, at = run_state(pages)
        if complete:
            ready = at if ready is None else max(ready, at)
        out[run] = complete, last, missing, at, ready if complete else None
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_completed_runs_match_a_plain_reading(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    found = {r.fetch_run: tuple(r)[1:] for r in jobs.completed_runs(spark, path).collect()}
    assert found == plain_states(read_table(spark, path, "feed_pages").collect())


def test_late_repeated_and_missing_pages(spark):
    """Made-up pages of three runs land in five files, followed in two goes."""
    start = datetime(2025, 1, 1)

    def page(uid, run, number, landed_hour, more):
        body = {True: '{"docs": [], "hasNextPage": true}', False: '{"docs": []}', None: '{"docs": ['}[more]
        return uid, run, number, start + timedelta(days=run), start + timedelta(days=run, hours=landed_hour), body

    files = [[page(1, 1, 1, 1, True), page(2, 2, 2, 1, False)], [page(3, 1, 3, 2, False), page(3, 1, 3, 2, False)],
             [page(4, 2, 1, 90, None), page(5, 3, 1, 1, True)], [page(6, 1, 2, 60, True)], [page(7, 1, 2, 50, True), page(8, 3, 1, 5, False)]]
    root, rows = work_dir(spark, "watch"), []
    for some in (files[:3], files[3:]):
        for file in some:
            spark.createDataFrame(file, LANDED_DDL).coalesce(1).write.mode("append").parquet(f"{root}/landing")
            rows += file
        watch_runs(spark, f"{root}/landing", f"{root}/states", f"{root}/progress", files_per_batch=1).awaitTermination()
        found = {r.fetch_run: tuple(r)[1:6] for r in run_states(spark, f"{root}/states").collect()}
        assert found == plain_states(spark.createDataFrame(rows, LANDED_DDL).collect())
    assert {run: state[0] for run, state in found.items()} == {1: True, 2: True, 3: False}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_unpopulated_runs_load_as_in_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    catalog = {r.payload_id: r.asDict() | {"id": r.payload_id} for r in read_table(spark, path, "payload_catalog").collect()}
    runs, dropped = [], {}
    for run, pages in read_runs(read_table(spark, path, "feed_pages").collect()):
        if run_state(pages)[0]:
            runs.append((run, pages))
            for _, _, doc in entries(pages):
                if isinstance(doc, dict) and isinstance(doc.get("payloads"), list):
                    dropped[id(doc)] = sum(isinstance(p, str) and p not in catalog for p in doc["payloads"])
                    doc["payloads"] = [catalog[p] if isinstance(p, str) else p for p in doc["payloads"] if not isinstance(p, str) or p in catalog]
    stored = {r.id: instant(r.at) for r in read_table(spark, path, "launch_records")
              .select("id", F.get_json_object("launch_data", "$.date_utc").alias("at")).collect()}
    expected = {}
    for launch, (run, doc) in load(runs, stored).items():
        masses = [as_double(p["mass_kg"]) for p in doc.get("payloads", []) if p.get("mass_kg") is not None]
        expected[launch] = run, doc["name"], len(doc.get("payloads", [])), math.fsum(masses) if masses else None, dropped.get(id(doc), 0)
    found = {r.id: (r.fetch_run, r.name, r.payload_count, r.known_mass_kg, r.unresolved) for r in jobs.load_unpopulated_runs(spark, path).collect()}
    assert found.keys() == expected.keys() and found
    for launch, row in found.items():
        assert row == pytest.approx(expected[launch])


def test_page_bodies_are_read_once_and_documents_not_shuffled_by_id(spark, odd):
    result = replay(spark, read_table(spark, odd, "landed_pages"), read_table(spark, odd, "launch_records"))
    assert "doc" not in result.candidates.columns and "entry" not in result.candidates.columns
    plan = result.outcomes._jdf.queryExecution().executedPlan().toString()
    assert "body#" not in plan and "landed_pages" not in plan
