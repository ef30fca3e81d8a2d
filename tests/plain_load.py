"""The load rules in plain Python, page by page and run by run, for comparison."""

import json
from collections import defaultdict
from datetime import datetime, timezone

from test_validation_bruteforce import as_bool, valid


def instant(text):
    at = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return at if at.tzinfo else at.replace(tzinfo=timezone.utc)


def read_runs(pages):
    """Runs in order: (fetch_run, its chosen pages by number, each a row and its
    envelope, None if unreadable)."""
    chosen = {}
    for r in pages:
        key = r.fetch_run, r.page_no
        if key not in chosen or (r.landed_at, r.page_uid) < (chosen[key].landed_at, chosen[key].page_uid):
            chosen[key] = r
    runs = defaultdict(dict)
    for (run, page), r in chosen.items():
        try:
            envelope = json.loads(r.body)
        except ValueError:
            envelope = None
        runs[run][page] = r, envelope if isinstance(envelope, dict) else None
    return sorted(runs.items(), key=lambda x: (min(r.fetched_at for r, _ in x[1].values()), x[0]))


def run_state(pages):
    """(complete, last_page, missing_pages, completed_at) of a run's chosen pages."""
    last = min((n for n, (_, e) in pages.items() if e is not None and e.get("hasNextPage") is not True), default=None)
    wanted = range(1, (last or max(pages)) + 1)
    missing = sum(n not in pages for n in wanted)
    complete = last is not None and not missing
    return complete, last, missing, max(pages[n][0].landed_at for n in wanted) if complete else None


def entries(pages):
    for page in sorted(pages):
        docs = (pages[page][1] or {}).get("docs")
        for pos, doc in enumerate(docs if isinstance(docs, list) else ()):
            yield page, pos, doc


def deliveries(runs):
    """Every entry of every run: (run_seq, fetch_run, page_no, pos, refused, document)."""
    return [(k, run, page, pos, any(e is None for _, e in pages.values()), doc)
            for k, (run, pages) in enumerate(runs) for page, pos, doc in entries(pages)]


def load(runs, stored):
    """Load runs over ``stored`` (id to launch instant): {id: (fetch_run, document)}."""
    stored, out = dict(stored), {}
    for run, pages in runs:
        if any(e is None for _, e in pages.values()):
            continue
        cursor = max(stored.values(), default=None)
        for _, _, doc in entries(pages):
            if valid(doc) and not as_bool(doc["upcoming"]):
                at = instant(doc["date_utc"])
                if (cursor is None or at > cursor) and doc["id"] not in stored:
                    stored[doc["id"]] = at
                    out[doc["id"]] = run, doc
    return out
