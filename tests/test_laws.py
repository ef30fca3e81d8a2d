"""Laws the load results must obey, checked on the odd tables (nulls,
repeated rows and repeated keys), and unpacking checked against a plain
Python reading of the same page bodies."""

import json

import pytest
from pyspark.sql import functions as F

from orbitflow.plans import landed_reports as LR
from orbitflow.plans.replay import replay
from orbitflow.session import read_table


@pytest.fixture(scope="module")
def tables(spark, odd):
    return read_table(spark, odd, "landed_pages"), read_table(spark, odd, "launch_records")


@pytest.fixture(scope="module")
def replayed(spark, tables):
    landed, stored = tables
    return replay(spark, landed, stored)


def test_unpack_matches_a_plain_reading(tables):
    landed, _ = tables
    rows = landed.collect()
    chosen = {}
    for r in rows:
        key = (r.fetch_run, r.page_no)
        if key not in chosen or (r.landed_at, r.page_uid) < (chosen[key].landed_at, chosen[key].page_uid):
            chosen[key] = r
    expected = {}
    for (run, page), r in chosen.items():
        try:
            env = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(env, dict) or not isinstance(env.get("docs"), list):
            continue
        for pos, d in enumerate(env["docs"]):
            doc_id = d.get("id") if isinstance(d, dict) and isinstance(d.get("id"), str) else None
            expected[(run, page, pos)] = (doc_id, d)
    got = {(e.fetch_run, e.page_no, e.pos): (e.doc_id, json.loads(e.entry))
           for e in LR.page_unpack(landed).collect()}
    assert got == expected


def test_every_entry_has_one_outcome(tables, replayed):
    landed, _ = tables
    outcomes = LR.document_outcomes(replayed)
    assert outcomes.count() == LR.page_unpack(landed).count()
    assert outcomes.select("fetch_run", "page_no", "pos").distinct().count() == outcomes.count()


def test_counts_add_up(replayed):
    for c in LR.run_counts(replayed).collect():
        if c.refused:
            assert (c.rejected, c.upcoming, c.late, c.duplicate, c.inserted) == (0, 0, 0, 0, 0)
        else:
            assert c.entries == c.rejected + c.upcoming + c.late + c.duplicate + c.inserted


def test_inserted_ids_are_new_and_unique(tables, replayed):
    _, stored = tables
    ids = [r.id for r in replayed.inserted.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert not set(ids) & {r.id for r in stored.select("id").collect()}
    per_run = {r.fetch_run: r.inserted for r in LR.run_counts(replayed).collect()}
    from_outcomes = (LR.document_outcomes(replayed).where(F.col("outcome") == "inserted")
                     .groupBy("fetch_run").count().collect())
    assert {r.fetch_run: r["count"] for r in from_outcomes} == {k: v for k, v in per_run.items() if v}


def test_cursor_moves_forward_run_by_run(replayed):
    runs = sorted(LR.cursor_history(replayed).collect(), key=lambda r: r.run_seq)
    for prev, cur in zip(runs, runs[1:]):
        assert cur.cursor_before == prev.cursor_after
    for r in runs:
        assert r.cursor_before is None or r.cursor_after >= r.cursor_before


def test_late_rows_are_at_or_before_their_cursor(replayed):
    for r in LR.late_documents(replayed).collect():
        assert r.launch_ts <= r.cursor


def test_raising_since_never_adds_rows(tables):
    landed, _ = tables
    early = {tuple(r[:3]) for r in LR.source_since(landed, "2025-01-01T00:00:00Z").collect()}
    late = {tuple(r[:3]) for r in LR.source_since(landed, "2026-01-01T00:00:00Z").collect()}
    assert late <= early


def test_backfill_does_not_depend_on_how_the_empty_table_is_given(spark, tables):
    landed, stored = tables
    empty = stored.limit(0)
    a = sorted(tuple(r) for r in LR.run_ingestion_rows(replay(spark, landed, None)).collect())
    b = sorted(tuple(r) for r in LR.run_ingestion_rows(replay(spark, landed, empty)).collect())
    assert a == b and a
