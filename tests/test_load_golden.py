"""Two small batches loaded into an empty table: outcomes, cursor and reports.

The documents are made up for the test; expected values are worked out by
hand from the load rules.
"""

import json

import pytest

from orbitflow.plans import landed_reports as LR
from orbitflow.plans import reports as R
from orbitflow.plans import summary as S
from orbitflow.plans.documents import doc_json
from orbitflow.plans.replay import replay

from landed import DROP, doc, landed, stored


def at(day_time):
    return day_time + ":00.000Z"


def payloads(*masses):
    return [{"id": f"p{i}", "name": f"P{i}", "mass_kg": m} for i, m in enumerate(masses)]


BATCH_1 = [
    doc(id="a", name="Alpha", flight_number=1, date_utc=at("2019-03-01T12:00"),
        static_fire_date_utc=at("2019-02-28T10:30"), success=True, launchpad="pad1",
        payloads=payloads(1000, 500)),
    doc(id="b", name="Beta", flight_number=2, date_utc=at("2019-06-01T00:00"),
        static_fire_date_utc=None, success=False, launchpad="pad1", payloads=payloads(None)),
    doc(id="c", name="Gamma", flight_number=3, date_utc=at("2020-01-01T11:01"),
        static_fire_date_utc=at("2020-01-01T10:59"), success=None, launchpad="pad2", payloads=[]),
    doc(id="d", name="Alpha", flight_number=4, date_utc=at("2020-05-01T00:00"),
        static_fire_date_utc=at("2020-05-01T01:00"), success=True, launchpad="pad1",
        payloads=payloads(1500, None)),
    doc(id="e", name="Delta", flight_number=5, date_utc=at("2020-07-01T00:00"),
        static_fire_date_utc=at("2020-06-29T00:00"), success=True, launchpad="pad2",
        payloads=payloads(300)),
    doc(id="f", name="Future", flight_number=6, date_utc=at("2030-01-01T00:00"),
        success=None, launchpad="pad1", upcoming=True, payloads=payloads(9000)),
    doc(id="a", name="Copy", flight_number=7, date_utc=at("2020-08-01T00:00"),
        success=False, launchpad="pad2", payloads=payloads(9000)),
    doc(id="g", name="Broken", flight_number=8, date_utc=at("2020-09-01T00:00"),
        success=True, launchpad=DROP, payloads=payloads(9000)),
]

BATCH_2 = [
    doc(id="h", name="Tie", flight_number=9, date_utc=at("2020-07-01T00:00"), success=True,
        payloads=payloads(9000)),
    doc(id="i", name="Old", flight_number=10, date_utc=at("2018-01-01T00:00"), success=True,
        payloads=payloads(9000)),
    doc(id="e", name="Revised", flight_number=11, date_utc=at("2021-01-01T00:00"), success=False,
        launchpad="pad2", payloads=payloads(9000)),
    doc(id="j", name="Echo", flight_number=12, date_utc=at("2021-02-01T00:00"),
        static_fire_date_utc=at("2021-02-01T00:00"), success=True, launchpad="pad3",
        payloads=payloads(2000)),
]

EXPECTED = {
    (1, 0): "inserted", (1, 1): "inserted", (1, 2): "inserted", (1, 3): "inserted",
    (1, 4): "inserted", (1, 5): "upcoming", (1, 6): "duplicate", (1, 7): "rejected",
    (2, 0): "late", (2, 1): "late", (2, 2): "duplicate", (2, 3): "inserted",
}


@pytest.fixture(scope="module")
def loaded(spark):
    return replay(spark, landed(spark, [[BATCH_1], [BATCH_2]]), None)


def test_every_entry_has_its_outcome(loaded):
    got = {(r.fetch_run, r.pos): r.outcome for r in LR.document_outcomes(loaded).collect()}
    assert got == EXPECTED


def test_delays_and_cursors(loaded):
    delays = {r.id: r.launch_delay_seconds for r in loaded.inserted.collect()}
    assert delays == {"a": 91800, "b": None, "c": 120, "d": -3600, "e": 172800, "j": 0}
    runs = {r.fetch_run: r for r in LR.cursor_history(loaded).collect()}
    assert runs[1].cursor_before is None
    assert runs[1].cursor_after.isoformat().startswith("2020-07-01T00:00")
    assert runs[2].cursor_before == runs[1].cursor_after
    assert runs[2].cursor_after.isoformat().startswith("2021-02-01T00:00")


def test_reports_over_the_loaded_table(spark, loaded):
    docs = [(r.id, r.doc_json) for r in loaded.inserted.select("id", doc_json("doc").alias("doc_json")).collect()]
    table = stored(spark, [json.loads(d) for _, d in docs])
    assert [tuple(r) for r in R.yearly_success_rate(table).collect()] == [
        (2019, 2, 1, 50.0), (2020, 3, 2, pytest.approx(66.66666666666667)), (2021, 1, 1, 100.0)]
    assert [tuple(r) for r in R.top_payload_mass(table).collect()] == [
        ("Echo", "j", 2000.0), ("Alpha", "a", 1500.0), ("Alpha", "d", 1500.0), ("Delta", "e", 300.0)]
    assert [tuple(r) for r in R.yearly_delay(table).collect()] == [(2019, 25.0, 25), (2020, 24.0, 48)]
    assert [tuple(r) for r in R.site_utilization(table).collect()] == [
        ("pad1", 3, 1000.0), ("pad2", 2, 150.0), ("pad3", 1, 2000.0)]
    m = S.summary_metrics(table).collect()[0]
    assert (m.total_launches, m.successful_launches, m.average_payload_mass_kg,
            m.average_launch_delay_seconds) == (6, 4, 1325.0, 52224.0)


def test_replay_of_a_loaded_batch_inserts_nothing(spark, loaded):
    docs = [r.doc_json for r in loaded.inserted.select(doc_json("doc").alias("doc_json")).collect()]
    table = stored(spark, [json.loads(d) for d in docs])
    again = replay(spark, landed(spark, [[BATCH_1], [BATCH_2]]), table)
    assert again.inserted.count() == 0


def test_empty_table_summary(spark):
    empty = stored(spark, [])
    m = S.summary_metrics(empty).collect()[0]
    assert (m.total_launches, m.successful_launches, m.average_payload_mass_kg,
            m.average_launch_delay_seconds) == (0, None, None, None)


def test_unreadable_page_refuses_its_run(spark):
    # A truncated body, made up for the test.
    runs = [[BATCH_1], [BATCH_2, '{"docs": [{"id": "x"']]
    r = replay(spark, landed(spark, runs), None)
    outcomes = {r.fetch_run: set() for r in LR.document_outcomes(r).collect()}
    for row in LR.document_outcomes(r).collect():
        outcomes[row.fetch_run].add(row.outcome)
    assert outcomes[2] == {"refused"}
    counts = {c.fetch_run: c for c in LR.run_counts(r).collect()}
    assert counts[2].refused and counts[2].unreadable_pages == 1 and counts[2].inserted == 0
