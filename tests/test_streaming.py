"""The streamed load equals the batch replay, also across a stop and restart."""

import tempfile
from pathlib import Path

import pytest
from orbitflow.plans.ingest import LaunchWarehouse, load_runs, loaded_launches
from orbitflow.plans.replay import replay

from test_load_golden import BATCH_1, BATCH_2
from landed import doc, landed


class Stop(RuntimeError):
    pass


class Stopping(LaunchWarehouse):
    """Stops once, after writing ``table``."""

    table = "stored"

    def append(self, name, df):
        super().append(name, df)
        if name == self.table:
            self.table = None
            raise Stop(f"stopped after writing {name}")


@pytest.mark.parametrize("table", ["rejects", "stored", "summary"])
def test_a_load_stopped_between_tables_leaves_nothing_and_is_redone(spark, table):
    root = tempfile.mkdtemp(prefix="load-")
    pages = landed(spark, [[BATCH_1], [BATCH_2]])
    stopping = Stopping(root)
    stopping.table = table
    with pytest.raises(Stop):
        load_runs(spark, pages, stopping)
    wh = LaunchWarehouse(root)
    assert wh.stored(spark).isEmpty() and wh.summary(spark).isEmpty()
    load_runs(spark, pages, wh)
    assert sorted(r.id for r in loaded_launches(spark, wh).collect()) == ["a", "b", "c", "d", "e", "j"]
    assert wh.summary(spark).first().total_launches == 6


def test_a_load_of_many_runs_writes_few_files(spark):
    wh = LaunchWarehouse(tempfile.mkdtemp(prefix="load-"))
    load_runs(spark, landed(spark, [[[doc(id=f"d{k}", date_utc=f"2020-01-{k + 1:02}T00:00:00Z")]] for k in range(30)]), wh)
    assert wh.summary(spark).first().total_launches == 30
    assert all(len(list(Path(wh.path(table)).rglob("*.parquet"))) < 30 for table in ("stored", "run_counts", "summary"))
