import math
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

TABLES = ("launch_records", "landed_pages", "payload_catalog", "summary_state")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orbitflow-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("orbitflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple(("", 0) if x is None else (type(x).__name__, x if not isinstance(x, tuple) else str(x))
                 for x in row)


def rows_match(a, b, rel=1e-9):
    """Two bags of rows are equal, doubles within a relative tolerance."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} != {len(b)}"
    na = sorted((tuple(_norm(x) for x in r) for r in a), key=lambda r: str(r))
    nb = sorted((tuple(_norm(x) for x in r) for r in b), key=lambda r: str(r))
    if na == nb:
        return True, ""
    # Fall back to a tolerant comparison for doubles, matching on the other columns.
    def strip(r):
        return tuple(None if isinstance(x, tuple) and x and x[0] == "f" else x for x in r)
    ia = sorted(na, key=lambda r: str(strip(r)))
    ib = sorted(nb, key=lambda r: str(strip(r)))
    for ra, rb in zip(ia, ib):
        for x, y in zip(ra, rb):
            if isinstance(x, tuple) and x and x[0] == "f" and isinstance(y, tuple) and y and y[0] == "f":
                if not math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""


def duck_rows(folder, sql):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]
