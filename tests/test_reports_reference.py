"""Reports compared with their reference SQL, run by DuckDB over the same tables."""

import pytest

from orbitflow import jobs
from orbitflow.plans.reference_sql import names, reference_sql

from conftest import duck_rows, rows_match

ORDERED = {"yearly_success_rate", "top_payload_mass", "yearly_delay", "site_utilization",
           "pad_success_rate", "rocket_yearly_launches"}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_report_matches_reference(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    df = getattr(jobs, name)(spark, folder)
    ours = [tuple(r) for r in df.collect()]
    ref = duck_rows(folder, reference_sql(name))
    ok, why = rows_match(ours, ref)
    assert ok, f"{name}: {why}"
    if name in ORDERED:
        assert [r[0] for r in ours] == [r[0] for r in ref]
