"""Session settings the library relies on, and table loading by folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs. Times are instants, shown in UTC; page bodies may
# repeat a JSON key (the last value wins, as in common JSON readers).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that help at any scale but that a cluster may already tune.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, as in a local test session, a fresh local folder
    is made and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local[") and sc.master != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="orbitflow-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def landing(folder: str, name: str) -> str:
    """Table ``name`` as a place where files land. It is given as a pattern, since a
    stream refuses the plain path of a table that is one file."""
    return table_path(folder, name) + "*"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


ARROW_ROWS, PYTHON_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000
_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per context.

    Jobs that run Python on executors (the paged source) need it; where the
    package is installed on every executor this only adds a small archive.
    Batches sent to Python are kept to PYTHON_ROWS rows, since rows may hold
    long texts and workers keep the memory of their largest batch.
    """
    if int(spark.conf.get(ARROW_ROWS)) not in range(1, PYTHON_ROWS):
        spark.conf.set(ARROW_ROWS, str(PYTHON_ROWS))
    sc = spark.sparkContext
    key = id(sc)
    if key in _SHIPPED:
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="orbitflow-pkg-")
    archive = shutil.make_archive(os.path.join(archive_dir, "orbitflow"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="orbitflow")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the checkpoint directory.

    A reliable checkpoint runs the plan for its count and again to write its
    files; caching first makes the write read the cached rows instead. The
    cache is released once the files exist, and the result keeps the
    partitioning of ``df``.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a parquet table under the checkpoint directory
    and read back: a lineage cut that reads back columnar and compressed.
    Unlike :func:`checkpointed`, the partitioning of ``df`` is not kept."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
