"""Validation, coercion and date rules on single made-up documents."""

import json

import pytest

from orbitflow.plans import landed_reports as LR
from orbitflow.plans.documents import typed_entries

from landed import DROP, doc, landed

CASES = [
    ("template", doc(), True),
    ("id absent", doc(id=DROP), False),
    ("name null", doc(name=None), False),
    ("patch absent", doc(links={"reddit": {}, "flickr": {}}), False),
    ("payloads null", doc(payloads=None), False),
    ("payload as bare id", doc(payloads=["p1"]), False),
    ("payload without name", doc(payloads=[{"id": "p1"}]), False),
    ("number entry", 3, False),
    ("flight number text", doc(flight_number="7"), True),
    ("flight number 7.0", doc(flight_number=7.0), True),
    ("flight number 1.5", doc(flight_number=1.5), False),
    ("name is a number", doc(name=5), False),
    ("net is 2", doc(net=2), False),
    ("net is 1", doc(net=1), True),
    ("net is yes", doc(net="yes"), True),
    ("net is On", doc(net="On"), True),
    ("extra field", doc(foo=1), True),
    ("mixed crew", doc(crew=["x", {"k": 1}]), True),
    ("date junk", doc(date_utc="junk"), False),
    ("date is a year", doc(date_utc="2020"), False),
    ("month 13", doc(date_utc="2020-13-01T00:00:00Z"), False),
    ("compact date", doc(date_utc="20200101T000000Z"), False),
    ("static fire junk", doc(static_fire_date_utc="junk"), True),
    ("static fire empty", doc(static_fire_date_utc=""), True),
    ("null core", doc(cores=[None]), False),
    ("core with text flight", doc(cores=[{"flight": "3"}]), True),
    ("ships with a number", doc(ships=["s", 4]), False),
    ("ships with a null", doc(ships=["s", None]), False),
    ("ships of a null alone", doc(ships=[None]), False),
    ("ships as an object", doc(ships={"0": "s"}), False),
    ("ships of texts", doc(ships=["s", "4", ""]), True),
]


@pytest.fixture(scope="module")
def typed(spark):
    page = [c[1] for c in CASES]
    rows = typed_entries(landed(spark, [[page]])).orderBy("pos").collect()
    return {CASES[r.pos][0]: r for r in rows}


@pytest.mark.parametrize("name,_doc,valid", CASES, ids=[c[0] for c in CASES])
def test_validity(typed, name, _doc, valid):
    assert typed[name].valid is valid, typed[name].faults


def test_defaults_and_coercion(typed):
    d = typed["template"].doc
    assert d.payloads == [] and d.cores == [] and d.crew == [] and d.success is None
    assert typed["flight number text"].doc.flight_number == 7
    assert typed["flight number 7.0"].doc.flight_number == 7
    assert typed["net is yes"].doc.net is True and typed["net is On"].doc.net is True
    assert typed["template"].doc.ships == [] and typed["ships of texts"].doc.ships == ["s", "4", ""]


def test_faults_in_lists_of_texts(typed):
    def faults(name):
        return [tuple(f) for f in typed[name].faults]
    assert faults("ships with a number") == [("ships[1]", "wrong type")]
    assert faults("ships with a null") == [("ships[1]", "null")]
    assert faults("ships of a null alone") == [("ships[0]", "null")]
    assert faults("ships as an object") == [("ships", "wrong type")]
    assert typed["net is 1"].doc.net is True
    assert typed["core with text flight"].doc.cores[0].flight == 3
    assert "foo" not in typed["extra field"].doc.asDict()


def test_fault_paths(typed):
    faults = {(f.path, f.problem) for f in typed["payload without name"].faults}
    assert faults == {("payloads[0].name", "missing")}
    assert {(f.path, f.problem) for f in typed["number entry"].faults} == {("$", "not an object")}
    assert {(f.path, f.problem) for f in typed["payloads null"].faults} == {("payloads", "null list")}
    assert {(f.path, f.problem) for f in typed["date junk"].faults} == {("date_utc", "no instant")}


def test_quarantine_reports_missing_id_as_na(spark):
    rows = LR.quarantine_invalid(landed(spark, [[[doc(id=DROP), doc(id="ok")]]])).collect()
    assert [(r.doc_id, r.pos) for r in rows] == [("N/A", 0)]
    assert json.loads(rows[0].raw) == json.loads(json.dumps(doc(id=DROP)))


def test_delay_rules(spark):
    docs = [
        doc(id="stale", launch_delay_seconds=99),
        doc(id="early", date_utc="2020-01-01T00:00:00.000Z", static_fire_date_utc="2020-01-01T00:00:01.500Z"),
        doc(id="late", date_utc="2020-01-01T00:00:01.200Z", static_fire_date_utc="2020-01-01T00:00:00.000Z"),
        doc(id="one zone", date_utc="2020-01-01T00:00:00Z", static_fire_date_utc="2019-12-31T00:00:00"),
        doc(id="no zones", date_utc="2020-01-01T00:00:00", static_fire_date_utc="2019-12-31T00:00:00"),
        doc(id="offset", date_utc="2020-12-31T23:30:00-05:00", static_fire_date_utc="2021-01-01T04:00:00Z"),
    ]
    got = {r.id: r.launch_delay_seconds for r in LR.enrich_delay(landed(spark, [[docs]])).collect()}
    assert got == {"stale": None, "early": -1, "late": 1, "one zone": None, "no zones": 86400,
                   "offset": 1800}


def test_required_field_report(spark):
    docs = [doc(id=DROP, payloads=[{"name": "x"}, "bare", None]), doc(links=5, crew=None), 7]
    rows = {(r.pos, r.path) for r in LR.required_field_errors(landed(spark, [[docs]])).collect()}
    assert rows == {(0, "id"), (0, "payloads[0].id"), (1, "crew")}
