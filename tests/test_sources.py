"""Paged source, JDBC ranges and payload population, on made-up inputs."""

import json
import os
import re
import tempfile
import uuid
from datetime import datetime, timezone

import pytest

from orbitflow.operators.references import fill_in_payloads
from orbitflow.plans import landed_reports as LR
from orbitflow.plans.documents import unpacked_pages
from orbitflow.plans.fetch import fetch_and_load
from orbitflow.plans.ingest import LaunchWarehouse
from orbitflow.sources.paged import FolderPages, last_page, register

from landed import doc, landed


def write_pages(n_docs, limit=50, drop_last_flag=False):
    root = tempfile.mkdtemp(prefix="pages-")
    pages = max(1, -(-n_docs // limit))
    for p in range(1, pages + 1):
        docs = [doc(id=f"d{i}") for i in range((p - 1) * limit, min(p * limit, n_docs))]
        env = {"docs": docs, "hasNextPage": p < pages}
        if drop_last_flag and p == pages:
            env.pop("hasNextPage")
        os.makedirs(os.path.join(root, f"page_no={p}"))
        with open(os.path.join(root, f"page_no={p}", "part-0.txt"), "w") as fh:
            fh.write(json.dumps(env))
    return root, pages


@pytest.mark.parametrize("n_docs", [0, 1, 50, 51, 449, 1000])
def test_last_page_from_next_flags(n_docs):
    root, pages = write_pages(n_docs)
    found, requests = last_page(FolderPages(root))
    assert found == pages
    assert requests <= 2 * max(1, pages).bit_length() + 1


def test_missing_next_flag_ends_the_request():
    root, pages = write_pages(120, drop_last_flag=True)
    assert last_page(FolderPages(root))[0] == pages == 3


def test_paged_read_returns_every_document_once(spark):
    root, _ = write_pages(449)
    register(spark)
    df = (spark.read.format("launch_pages").option("fetcher", "orbitflow.sources.paged:FolderPages")
          .option("root", root).option("pagesPerPartition", 2).load())
    ids = [json.loads(r.doc)["id"] for r in df.collect()]
    assert sorted(ids) == sorted(f"d{i}" for i in range(449))
    assert df.rdd.getNumPartitions() == 5


def test_several_requests_are_read_in_one_load(spark):
    roots = [write_pages(n)[0] for n in (120, 0, 51)]
    register(spark)
    pages = spark.read.format("launch_pages").option("fetcher", "orbitflow.sources.paged:FolderPages")
    rows = pages.option("roots", json.dumps(roots)).load().collect()
    assert sorted((r.request, json.loads(r.doc)["id"]) for r in rows) == sorted(
        [(0, f"d{i}") for i in range(120)] + [(2, f"d{i}") for i in range(51)])
    assert pages.option("roots", "[]").load().isEmpty()


def test_missing_folder_of_pages_is_an_error():
    with pytest.raises(FileNotFoundError):
        last_page(FolderPages(os.path.join(tempfile.mkdtemp(prefix="pages-"), "none")))
    with pytest.raises(Exception):
        last_page(FolderPages("hdfs://no-such-host.invalid:1/pages"))


def test_bare_payload_ids_are_populated_from_the_catalog(spark):
    # Catalog rows and ids are made up for the test.
    catalog = spark.createDataFrame(
        [("p1", "One", "Satellite", 10.0, None, "LEO", ["C"], ["N"], ["M"])],
        "payload_id string, name string, type string, mass_kg double, mass_lbs double, orbit string, "
        "customers array<string>, nationalities array<string>, manufacturers array<string>")
    docs = [doc(id="x", payloads=["p1", {"id": "p0", "name": "Zero"}, "missing"]),
            doc(id="y", payloads=[{"id": "p2", "name": "Two"}])]
    pages = landed(spark, [[docs]])
    summary, documents = LR.populate_payloads(pages, catalog)
    s = summary.collect()
    assert [(r.doc_id, r.payload_ids, r.resolved, r.dropped) for r in s] == [("x", ["p1", "p0"], 1, 1)]
    populated = json.loads(documents.collect()[0].entry)
    assert [p["id"] for p in populated["payloads"]] == ["p1", "p0"]
    assert populated["payloads"][0]["mass_kg"] == 10.0 and populated["id"] == "x"
    refs = LR.unresolved_payload_refs(pages, catalog).collect()
    assert [(r.pos, r.ref_pos, r.payload_id) for r in refs] == [(0, 2, "missing")]


def test_a_catalog_is_not_sent_whole_to_every_executor(spark):
    # A made-up catalog in a file, whose size Spark knows.
    path = os.path.join(tempfile.mkdtemp(prefix="catalog-"), "catalog")
    spark.sql("select 'p1' payload_id, 'One' name, 'Satellite' type, 10D mass_kg, 1D mass_lbs, 'LEO' orbit, array('C') customers, "
              "array('N') nationalities, array('M') manufacturers").write.parquet(path)
    filled = fill_in_payloads(unpacked_pages(landed(spark, [[[doc(payloads=["p1"])]]])), spark.read.parquet(path))
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[payload_id", plan) and not re.search(r"BroadcastHashJoin \[payload_id", plan)


def test_requests_sent_at_once_load_as_one_after_the_other(spark):
    """What the source holds is made up: launches by day, one more of them at each load."""
    def held(days):
        root = tempfile.mkdtemp(prefix="held-")
        with open(os.path.join(root, "part-0.txt"), "w") as fh:
            for day in days:
                at = datetime(2020, 1, day, tzinfo=timezone.utc)
                fh.write(f"{round(at.timestamp() * 1_000_000)}\t{json.dumps(doc(id=f'd{day}', date_utc=at.isoformat()))}\n")
            if not days:
                fh.write("unreadable\n")
        return root

    requests = {7: held([1, 3]), 5: held([]), 6: held([1, 2, 3, 4])}
    results = []
    for calls in ([requests], [{run: root} for run, root in requests.items()]):
        wh = LaunchWarehouse(tempfile.mkdtemp(prefix="warehouse-"))
        done = [r for call in calls for r in fetch_and_load(spark, wh, call, tempfile.mkdtemp(prefix="landing-"), "orbitflow.sources.paged:FolderDocuments")]
        results.append((done, sorted(r.id for r in wh.stored(spark).collect())))
    assert results[0] == results[1]
    third = datetime(2020, 1, 3, tzinfo=timezone.utc)
    assert results[0] == ([(7, None, False, 1, 2, 2), (5, third, True, None, None, 0), (6, third, False, 1, 1, 1)], ["d1", "d3", "d4"])
