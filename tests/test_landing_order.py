"""Pages landed out of run order, and copies of pages (made-up rows)."""

import json
import random
from datetime import datetime, timedelta

from orbitflow.plans import landed_reports as LR

from landed import LANDED_DDL, doc

T0 = datetime(2025, 1, 1)


def body(*ids):
    return json.dumps({"docs": [doc(id=i) for i in ids], "hasNextPage": False})


def test_late_landed_page_counts_overtaking_runs(spark):
    rows = [
        # run 1, page 2 lands two days late, after runs 2 and 3 began landing
        (1, 1, 1, T0, T0 + timedelta(minutes=1), body("a")),
        (2, 1, 2, T0, T0 + timedelta(days=2), body("b")),
        (3, 2, 1, T0 + timedelta(hours=1), T0 + timedelta(hours=1), body("c")),
        (4, 3, 1, T0 + timedelta(days=1), T0 + timedelta(days=1), body("d")),
        # a retry of run 3's page lands later still; the first copy is read
        (5, 3, 1, T0 + timedelta(days=1), T0 + timedelta(days=3), body("d")),
    ]
    landed = spark.createDataFrame(rows, LANDED_DDL)
    got = [(r.fetch_run, r.page_no, r.overtaken_by) for r in LR.late_landed_pages(landed).collect()]
    assert got == [(1, 2, 2)]


def test_ten_thousand_runs_agree_with_a_plain_count(spark):
    # Run k is fetched in minute k; one page in ten lands up to 300 minutes late, often at the same moment as others.
    draw = random.Random(5)
    lands = [[k + (draw.randrange(300) if draw.random() < 0.1 else 0) for _ in range(2)] for k in range(10_000)]
    rows = [(2 * k + p, k, p + 1, T0 + timedelta(minutes=k), T0 + timedelta(minutes=at), body())
            for k, pages in enumerate(lands) for p, at in enumerate(pages)]
    expected = {(k, p + 1): sum(min(later) < at for later in lands[k + 1:k + 301])
                for k, pages in enumerate(lands) for p, at in enumerate(pages)}
    found = LR.late_landed_pages(spark.createDataFrame(rows, LANDED_DDL)).collect()
    assert {(r.fetch_run, r.page_no): r.overtaken_by for r in found} == {k: n for k, n in expected.items() if n}
    assert len(found) > 1_000


def test_copies_add_no_entries(spark):
    rows = [
        (7, 1, 1, T0, T0 + timedelta(seconds=5), body("a", "b")),
        (3, 1, 1, T0, T0 + timedelta(seconds=9), body("a", "b")),
        (3, 1, 1, T0, T0 + timedelta(seconds=9), body("a", "b")),
    ]
    landed = spark.createDataFrame(rows, LANDED_DDL)
    entries = LR.page_unpack(landed).collect()
    assert [(e.pos, e.doc_id) for e in entries] == [(0, "a"), (1, "b")]
    health = sorted((h.page_uid, h.chosen) for h in LR.page_health(landed).collect())
    assert health == [(3, False), (3, False), (7, True)]
