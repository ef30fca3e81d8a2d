"""Validity and coerced key fields checked against a plain Python reading
of the same rules, entry by entry, on the given landed pages."""

import json
import re
from datetime import datetime

import pytest

from orbitflow.plans import landed_reports as LR
from orbitflow.session import read_table

INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
NUM_TEXT = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
TRUE = {"1", "t", "y", "true", "yes", "on"}
FALSE = {"0", "f", "n", "false", "no", "off"}
MISSING = object()


def as_long(v):
    if isinstance(v, bool):
        return MISSING
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() else MISSING
    if isinstance(v, str) and INT_TEXT.match(v):
        return int(v)
    return MISSING


def as_bool(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) and v in (0, 1):
        return v == 1
    if isinstance(v, str) and v.lower() in TRUE | FALSE:
        return v.lower() in TRUE
    return MISSING


def as_double(v):
    if isinstance(v, bool):
        return MISSING
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM_TEXT.match(v):
        return float(v)
    return MISSING


def as_str(v):
    return v if isinstance(v, str) else MISSING


KINDS = {"s": as_str, "l": as_long, "b": as_bool, "d": as_double}


def field_ok(obj, name, kind, required):
    if name not in obj or obj[name] is None:
        return not required
    return KINDS[kind](obj[name]) is not MISSING


def str_list_ok(obj, name):
    if name not in obj:
        return True
    v = obj[name]
    return isinstance(v, list) and all(isinstance(x, str) for x in v)


def object_ok(v, spec, lists=()):
    if not isinstance(v, dict):
        return False
    return all(field_ok(v, n, k, r) for n, k, r in spec) and all(str_list_ok(v, n) for n in lists)


PAYLOAD = [("name", "s", True), ("id", "s", True), ("type", "s", False), ("orbit", "s", False),
           ("mass_kg", "d", False), ("mass_lbs", "d", False)]
CORE = [("core", "s", False), ("flight", "l", False), ("gridfins", "b", False), ("legs", "b", False),
        ("reused", "b", False), ("landing_attempt", "b", False), ("landing_success", "b", False),
        ("landing_type", "s", False), ("landpad", "s", False)]
TOP = [("id", "s", True), ("name", "s", True), ("rocket", "s", True), ("launchpad", "s", True),
       ("date_utc", "s", True), ("date_local", "s", True), ("date_precision", "s", True),
       ("flight_number", "l", True), ("date_unix", "l", True), ("net", "b", True), ("tbd", "b", True),
       ("upcoming", "b", True), ("auto_update", "b", True), ("static_fire_date_utc", "s", False),
       ("static_fire_date_unix", "l", False), ("window", "l", False), ("success", "b", False),
       ("details", "s", False), ("launch_library_id", "s", False), ("launch_delay_seconds", "l", False)]


def has_instant(text):
    if not INSTANT.match(text):
        return False
    t = text if re.search(r"(Z|[+-]\d{2}:\d{2})$", text) else text + "Z"
    try:
        datetime.fromisoformat(t.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def valid(d):
    if not object_ok(d, TOP, ("ships", "capsules")):
        return False
    links = d.get("links")
    if not object_ok(links, [(n, "s", False) for n in ("presskit", "webcast", "youtube_id", "article", "wikipedia")]):
        return False
    if not (object_ok(links.get("patch", MISSING), [("small", "s", False), ("large", "s", False)])
            and object_ok(links.get("reddit", MISSING), [(n, "s", False) for n in ("campaign", "launch", "media", "recovery")])
            and object_ok(links.get("flickr", MISSING), [], ("small", "original"))):
        return False
    f = d.get("fairings")
    if f is not None and not object_ok(f, [(n, "b", False) for n in ("reused", "recovery_attempt", "recovered")], ("ships",)):
        return False
    for name in ("failures", "crew", "payloads", "cores"):
        if name in d and not isinstance(d[name], list):
            return False
    if not all(object_ok(p, PAYLOAD, ("customers", "nationalities", "manufacturers")) for p in d.get("payloads", [])):
        return False
    if not all(object_ok(c, CORE) for c in d.get("cores", [])):
        return False
    return has_instant(d["date_utc"])


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1", "odd"])
def test_validity_matches_plain_rules(spark, data_root, folder_name):
    landed = read_table(spark, f"{data_root}/{folder_name}", "landed_pages")
    entries = {(e.fetch_run, e.page_no, e.pos): json.loads(e.entry) for e in LR.page_unpack(landed).collect()}
    typed = {(t.fetch_run, t.page_no, t.pos): t for t in LR.typed_parse(landed).collect()}
    assert set(entries) == set(typed)
    mismatches = [k for k, d in entries.items() if valid(d) != typed[k].valid]
    assert not mismatches, [(k, entries[k]) for k in mismatches[:2]]
    for k, d in entries.items():
        t = typed[k]
        if t.valid:
            assert (t.id, t.name, t.flight_number, t.net, t.upcoming, t.date_unix) == (
                d["id"], d["name"], as_long(d["flight_number"]), as_bool(d["net"]),
                as_bool(d["upcoming"]), as_long(d["date_unix"]))
