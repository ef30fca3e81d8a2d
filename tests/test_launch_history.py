"""Versions of launches over time, on made-up deliveries."""

import json

from pyspark.sql import functions as F

from orbitflow.functions.coerce import numbers_by_value
from orbitflow.plans.landed_reports import launch_history, revision_conflicts
from orbitflow.plans.replay import replay

from landed import doc, landed, stored

LISTS = dict.fromkeys(("failures", "crew", "ships", "capsules", "payloads", "cores"), [])
FLICKR = {"patch": {}, "reddit": {}, "flickr": {"small": [], "original": []}}


def test_versions_of_launches(spark):
    failed = {"failures": [{"time": 100, "reason": "a \" 1"}]}
    runs = [
        [[doc(id="a"), doc(id="b", upcoming=True), doc(id="b", upcoming=True), 5]],
        [[doc(id="a", name="Beta"), doc(id="c", **failed)], "{"],  # a refused run counts
        [[doc(id="a"), doc(id="b"), doc(id="c", failures=[{"reason": "a \" 1", "time": 100.0}])], [doc(id="a", launch_delay_seconds=7)]],
    ]
    known = stored(spark, [doc(id="a", **LISTS | {"links": FLICKR}), doc(id="d", **LISTS | {"links": FLICKR})])
    rows = launch_history(landed(spark, runs), known).collect()
    got = {(r.id, r.version): (r.from_run, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day,
                               r.deliveries, json.loads(r.launch_data)["name"]) for r in rows}
    assert len(rows) == len(got)
    assert got == {
        ("a", 1): (None, None, 3, 1, "Alpha"), ("a", 2): (2, 3, 4, 1, "Beta"), ("a", 3): (3, 4, None, 2, "Alpha"),
        ("b", 1): (1, 2, 4, 2, "Alpha"), ("b", 2): (3, 4, None, 1, "Alpha"),
        ("c", 1): (2, 3, None, 2, "Alpha"), ("d", 1): (None, None, None, 0, "Alpha")}


def test_conflicts_compare_numbers_by_value(spark):
    known = stored(spark, [doc(id=k, **LISTS | {"links": FLICKR, "crew": [{"seat": 100}]}) for k in "ab"])
    pages = landed(spark, [[[doc(id="a", crew=[{"seat": 100.0}]), doc(id="b", crew=[{"seat": 101}])]]])
    assert [r.id for r in revision_conflicts(replay(spark, pages, known), known).collect()] == ["b"]


def test_equal_numbers_have_equal_text(spark):
    texts = ['{"a":[1e2,-0],"b":"1e2 \\" 5"}', '{"a":[100.0,0.0],"b":"1e2 \\" 5"}', '{"a":[100,0],"b":"100 \\" 5"}',
             "[9007199254740993]", "[9007199254740992]", "[1e-15]", "[2e-15]", '["' + "x\\\\" * 200_000 + '"]']
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select("k", numbers_by_value(F.col("t")).alias("t"))
    got = dict(rows.collect())
    assert got[0] == got[1] and len(set(got.values())) == len(texts) - 1
    assert got[7] == texts[7]
