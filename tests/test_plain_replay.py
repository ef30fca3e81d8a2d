"""Reports over landed documents against a plain Python replay of the odd tables."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orbitflow import jobs
from orbitflow.session import read_table

from plain_load import deliveries, instant, load, read_runs
from test_validation_bruteforce import KINDS, TOP, as_bool, valid


@pytest.fixture(scope="module")
def rows(spark, odd):
    return deliveries(read_runs(read_table(spark, odd, "landed_pages").collect()))


@pytest.fixture(scope="module")
def stored(spark, odd):
    return {r.id: json.loads(r.launch_data) for r in read_table(spark, odd, "launch_records").collect()}


def keys(df, *columns):
    found = [(r.fetch_run, r.page_no, r.pos, *(r[c] for c in columns)) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_past_launches_and_the_cursor(spark, odd, rows, stored):
    past = {(run, page, pos, d["id"]): instant(d["date_utc"]) for _, run, page, pos, _, d in rows if valid(d) and not as_bool(d["upcoming"])}
    assert keys(jobs.drop_upcoming(spark, odd), "id") == set(past) and past
    cursor = max(instant(d["date_utc"]) for d in stored.values())
    assert keys(jobs.newer_than_cursor(spark, odd), "id") == {k for k, at in past.items() if at > cursor}


def test_first_copies_of_absent_ids(spark, odd, rows, stored):
    first = {}
    for _, run, page, pos, refused, d in rows:
        if not refused and valid(d) and not as_bool(d["upcoming"]) and d["id"] not in stored:
            first.setdefault(d["id"], (run, page, pos))
    assert {r.id: (r.fetch_run, r.page_no, r.pos) for r in jobs.insert_if_absent(spark, odd).collect()} == first and first


def test_rejects_are_counted_by_kind(spark, odd, rows):
    found = Counter()
    for r in jobs.rejects_by_error(spark, odd).collect():
        found[r.fetch_run] += r.rejected
        assert r.kind in ("not_object", "missing_required", "bad_date", "wrong_type")
    assert found == Counter(run for _, run, _, _, _, d in rows if not valid(d))
    plain = Counter(run for _, run, _, _, _, d in rows if not isinstance(d, dict))
    assert {r.fetch_run: r.rejected for r in jobs.rejects_by_error(spark, odd).where("kind = 'not_object'").collect()} == plain


def test_upcoming_launches_by_latest_delivery(spark, odd, rows):
    last = {d["id"]: (run, d) for _, run, _, _, refused, d in rows if not refused and valid(d)}
    expected = {i: (run, d["name"], d["date_utc"]) for i, (run, d) in last.items() if as_bool(d["upcoming"])}
    assert {r.id: (r.fetch_run, r.name, r.date_utc) for r in jobs.upcoming_schedule(spark, odd).collect()} == expected


def test_duplicates_and_revisions(spark, odd, rows, stored):
    sent = defaultdict(list)
    for _, run, _, _, refused, d in rows:
        if not refused and valid(d):
            sent[d["id"]].append(run)
    won = load(read_runs(read_table(spark, odd, "landed_pages").collect()), {i: instant(d["date_utc"]) for i, d in stored.items()})
    expected = {i: (len(runs), len(set(runs)), i in stored, won.get(i, (None,))[0]) for i, runs in sent.items() if len(runs) > 1 or i in stored}
    found = {r.id: (r.deliveries, r.runs, r.already_stored, r.inserted_by_run) for r in jobs.duplicate_deliveries(spark, odd).collect()}
    assert found == expected and found
    for r in jobs.revision_conflicts(spark, odd).collect():
        assert 0 < r.conflicts <= len(sent[r.id]) - (r.id in won) and r.runs <= r.conflicts


def test_documents_keep_their_values_in_stored_form(spark, odd, rows, stored):
    documents = {(run, page, pos): d for _, run, page, pos, _, d in rows if valid(d)}
    found = jobs.normalize_documents(spark, odd).collect()
    assert {(r.fetch_run, r.page_no, r.pos) for r in found} == set(documents)
    for r in found:
        sent, kept = documents[r.fetch_run, r.page_no, r.pos], json.loads(r.doc)
        for name, kind, _ in TOP:
            if name != "launch_delay_seconds":
                assert kept[name] == (None if sent.get(name) is None else KINDS[kind](sent[name])), name
        assert [p["id"] for p in kept["payloads"]] == [p["id"] for p in sent.get("payloads", [])]
    again = {r.id: json.loads(r[1]) for r in jobs.serialize_documents(spark, odd).collect()}
    assert again.keys() == stored.keys()
    for i, doc in again.items():
        assert {k: v for k, v in doc.items() if v is not None} == {k: v for k, v in stored[i].items() if v is not None}


def test_fresh_summary_replaces_its_row(spark, odd, stored):
    found = jobs.upsert_summary(spark, odd).where(F.col("id") == 1).collect()
    assert [(r.total_launches, r.successful_launches) for r in found] == [(len(stored), sum(d["success"] is True for d in stored.values()))]
