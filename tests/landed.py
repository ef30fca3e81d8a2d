"""Builders of small landed-page tables for tests (all rows are made up)."""

import copy
import json
from datetime import datetime, timedelta

LANDED_DDL = ("page_uid bigint, fetch_run bigint, page_no int, fetched_at timestamp, "
              "landed_at timestamp, body string")

# The smallest valid launch document; every test document starts from it.
TEMPLATE = {
    "id": "a", "name": "Alpha", "flight_number": 1, "rocket": "rocket1", "launchpad": "pad1",
    "date_utc": "2019-03-01T12:00:00.000Z", "date_unix": 1551441600,
    "date_local": "2019-03-01T12:00:00+00:00", "date_precision": "hour",
    "net": False, "tbd": False, "upcoming": False, "auto_update": True,
    "links": {"patch": {}, "reddit": {}, "flickr": {}},
}


def doc(**changes):
    d = copy.deepcopy(TEMPLATE)
    for k, v in changes.items():
        if v is _DROP:
            d.pop(k, None)
        else:
            d[k] = v
    return d


class _Drop:
    pass


_DROP = _Drop()
DROP = _DROP


def page_rows(runs, start=datetime(2025, 1, 1)):
    """Rows of a landed_pages table: ``runs`` is a list of runs, each a list
    of pages, each a list of documents (or a raw body string)."""
    rows, uid = [], 0
    for r, pages in enumerate(runs, start=1):
        fetched = start + timedelta(days=r)
        for p, docs in enumerate(pages, start=1):
            if isinstance(docs, str):
                body = docs
            else:
                body = json.dumps({"docs": docs, "hasNextPage": p < len(pages)})
            rows.append((uid, r, p, fetched + timedelta(seconds=p),
                         fetched + timedelta(seconds=p, milliseconds=500), body))
            uid += 1
    return rows


def landed(spark, runs):
    return spark.createDataFrame(page_rows(runs), LANDED_DDL)


def stored(spark, docs):
    rows = [(d["id"], json.dumps(d), datetime(2024, 1, 1)) for d in docs]
    return spark.createDataFrame(rows, "id string, launch_data string, ingested_at timestamp")
