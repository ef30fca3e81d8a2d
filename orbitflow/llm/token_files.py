"""Counts the tokens of each document in flat files of token ids.

The files have no index: documents follow each other, each closed by an
end-of-document id. Files are read in blocks by many tasks. A vectorised search
finds the separators of a block; a running scan over the blocks' summaries, not
their tokens, tells each block which document it continues.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitflow.llm.tokens import Tokenizer
from orbitflow.session import saved, ship_package


def _store(location: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or address; Spark writes local ones with one slash."""
    if location.startswith("file:/") and not location.startswith("file://"):
        location = "file://" + location[len("file:"):]
    return pa.fs.FileSystem.from_uri(location)


def write_token_files(docs: DataFrame, folder: str, tokenizer: Tokenizer, kind: str = "<u2") -> DataFrame:
    """Write the tokens of ``docs`` (doc_id, text) to flat files in ``folder``, one
    for each task, and return which documents they hold: (file, nth, doc_id).

    ``kind`` is the numpy type of an id. A null text has no tokens. A task that
    runs again writes a new file; only files in the returned table count.
    """
    if tokenizer.end > np.iinfo(kind).max:
        raise ValueError(f"token ids up to {tokenizer.end} do not fit in {kind}")
    ship_package(docs.sparkSession)
    store, path = _store(folder)
    store.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, nth = f"{uuid.uuid4().hex}.tokens", 0
        store, path = _store(folder)
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for text in batch.column("text"):
                    text = text.as_py()
                    out.write(np.array([*(tokenizer.encode(text) if text else ()), tokenizer.end], kind).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(batch), pa.string()), pa.array(range(nth, nth + len(batch)), pa.int64()),
                     batch.column("doc_id")], names=["file", "nth", "doc_id"])
                nth += len(batch)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return saved(docs.select("doc_id", "text").mapInArrow(write, f"file string, nth long, doc_id {doc_id}"), "token-order")


def count_tokens(spark: SparkSession, folder: str, files: DataFrame, end: int, kind: str = "<u2",
                 block: int = 1 << 22) -> DataFrame:
    """(file, nth, start, n_tokens) for each document of ``files`` (file) in
    ``folder``. ``start`` is its first token; the separator does not count.

    An empty document has 0 tokens. Tokens after the last separator are a last
    document; an empty file has none.
    """
    ship_package(spark)
    width = np.dtype(kind).itemsize

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            names = batch.column("file").to_pylist()
            found = [store.get_file_info(f"{path}/{n}").size // width for n in names]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found, pa.int64())], names=["file", "size"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            ends = []
            for name, start, size in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "size"))):
                with store.open_input_file(f"{path}/{name}") as source:
                    tokens = np.frombuffer(source.read_at(min(block, size - start) * width, start * width), kind)
                found = np.flatnonzero(tokens == end) + start
                if start + len(tokens) == size and (not len(tokens) or tokens[-1] != end):
                    found = np.append(found, size)  # the file ends inside a document
                ends.append(found)
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("at"), pa.array(ends, pa.list_(pa.int64()))],
                                             names=["file", "at", "ends"])

    blocks = (files.select("file").distinct().mapInArrow(sizes, "file string, size long").where("size > 0")
              .select("file", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block).cast("long"))).alias("at"))
              .repartition("file", "at"))
    found = saved(blocks.mapInArrow(scan, "file string, at long, ends array<long>"), "separators")
    earlier = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("file", "at", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    summary = summary.select("file", "at", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                             F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("previous"))
    stitched = found.join(summary, ["file", "at"]).select(
        "file", "before", "ends", F.concat(F.array("previous"), "ends").alias("starts"), F.posexplode("ends").alias("k", "end"))
    start = F.get("starts", F.col("k")) + 1
    return stitched.select("file", (F.col("before") + F.col("k")).alias("nth"), start.alias("start"),
                           (F.col("end") - start).alias("n_tokens"))
