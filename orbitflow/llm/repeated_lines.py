"""Removes later copies of runs of lines that repeat within or across documents.

A suffix array over the sequences of line ids is built by distributed prefix
doubling: the rank of 2n lines follows from the ranks of their two halves.
Suffixes that share a rank form an interval whose common prefix has at least
that many lines; suffixes alone in their interval drop out, so the work shrinks
to what really repeats. A repeat counts from ``min_words`` words on. Its
smallest runs of that size, from either end, are the prefixes of intervals of
known depth; together they cover exactly the maximal repeated runs.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.llm.keys import WORD, document_key, word_count
from orbitflow.session import saved, ship_package


def _numbered(lines: DataFrame, columns: list[str], name: str) -> DataFrame:
    """The distinct values of ``columns`` found in two rows or more, with ranks
    in their order. A sorted table's row ids rise from one partition to the next."""
    return (lines.groupBy(*columns).agg(F.count("*").alias("n")).where("n > 1").drop("n")
            .orderBy(*columns).withColumn(name, F.monotonically_increasing_id()))


def _runs(batches: Iterator[pd.DataFrame], min_words: int, levels: int) -> Iterator[pd.DataFrame]:
    """The smallest runs of at least ``min_words`` words from each line on, and
    up to each line, named by their length and the ranks of two parts covering them."""
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            lines = sorted(row.lines, key=lambda x: x["at"])
            at = np.array([x["at"] for x in lines])
            ranks = [np.array([-1 if x[f"r{k}"] is None else x[f"r{k}"] for x in lines]) for k in range(levels)]
            total = np.cumsum([0] + [x["words"] for x in lines])
            after = np.searchsorted(total, total[:-1] + min_words)  # end of the run from each line
            before = np.searchsorted(total, total[1:] - min_words, "right") - 1  # start of the run up to it
            n = np.arange(len(lines))
            spans = {(int(a), int(b)) for a, b in [*zip(n, after), *zip(before, n + 1)] if a >= 0 and b <= len(n)}
            for a, b in spans:
                k = (b - a).bit_length() - 1
                left, right = (ranks[k][a], ranks[k][b - (1 << k)]) if k < levels else (-1, -1)
                if left >= 0 and right >= 0:
                    out.append((b - a, left, right, row.doc, at[a], at[b - 1]))
        yield pd.DataFrame(out, columns=["length", "left", "right", "doc", "first", "last"])


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc, spans): for each document with later copies, the line numbers
    (first, last) of each. The first copy is that of the smallest doc_id, then
    the earliest. Blank lines neither count nor break a run."""
    ship_package(docs.sparkSession)
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("text")))
    worded = F.filter(numbered, lambda x: x["text"].rlike(WORD))
    lines = (docs.where("text is not null").select(document_key().alias("doc"), F.posexplode(worded))
             .select("doc", F.col("pos").alias("seq"), F.col("col.line").alias("at"),
                     F.xxhash64("col.text").alias("id"), word_count(F.col("col.text")).alias("words")).distinct())
    lines = saved(lines, "lines")
    run = Window.partitionBy("doc").orderBy("seq")
    lines = lines.join(_numbered(lines, ["id"], "r0"), "id").drop("id")
    # Lines that occur once end a run; what is left between them is a part.
    lines = lines.withColumn("part", F.col("seq") - F.row_number().over(run))
    lines = saved(lines.withColumn("size", F.sum("words").over(Window.partitionBy("doc", "part")))
                  .where(F.col("size") >= min_words).drop("size"), "repeated")
    levels, run = 1, Window.partitionBy("doc", "part").orderBy("seq")
    while 1 << levels <= min_words:
        half = f"r{levels - 1}"
        lines = lines.withColumn("next", F.lead(half, 1 << (levels - 1)).over(run))
        pairs = _numbered(lines.where(F.col(half).isNotNull() & F.col("next").isNotNull()), [half, "next"], f"r{levels}")
        lines = saved(lines.join(pairs, [half, "next"], "left").drop("next"), "ranks")
        levels += 1
        if lines.where(F.col(f"r{levels - 1}").isNotNull()).isEmpty():
            break
    ranks = [f"r{k}" for k in range(levels)]
    parts = lines.groupBy("doc", "part").agg(F.collect_list(F.struct("at", "words", *ranks)).alias("lines"))
    schema = f"length int, left long, right long, doc {lines.schema['doc'].dataType.simpleString()}, first int, last int"
    runs = saved(parts.select("doc", "lines").mapInPandas(lambda b: _runs(b, min_words, levels), schema), "runs")
    name, place = ["length", "left", "right"], F.struct("doc", "first", "last")
    origin = runs.groupBy(*name).agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = runs.join(origin, name).where(place != F.col("origin"))
    # A copy that overlaps its origin starts after it.
    start = F.when(F.col("doc") == F.col("origin.doc"), F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    return later.select("doc", F.struct(start.alias("first"), "last").alias("span")).groupBy("doc").agg(
        F.collect_set("span").alias("spans"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without later copies of repeated runs of lines.

    Adds n_lines_removed, replacing any column of that name. A null text stays
    null; a text that is a copy throughout becomes empty. Rows with equal doc_id
    and text are one document, so they are no copies of each other.
    """
    spans = repeated_lines(docs, min_words)
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    joined = rows.join(spans, F.col("key").eqNullSafe(F.col("doc")), "left")
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda x, i: ~F.exists("spans", lambda s: i.between(s["first"], s["last"])))
    copied = F.col("spans").isNotNull()
    text = F.when(copied, F.array_join(kept, "\n")).otherwise(F.col("row.text"))
    removed = F.when(copied, F.size(lines) - F.size(kept)).otherwise(0)
    names = [c for c in docs.columns if c != "n_lines_removed"]
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in names],
                         removed.alias("n_lines_removed"))
