"""Removes every byte covered by a long string that occurs more than once.

Equal strings are brought together without comparing documents: the position of
the smallest hash in a string depends on its bytes alone. It fixes a core that all
strings with about that position share. Strings whose core occurs once are unique.
The others are gathered by core, as pieces that hold many overlapping strings;
pieces that are equal as a whole are counted, and the suffix array of the different
pieces of a core tells which of their strings recur.

A core with very many different pieces is cut again, into pieces with longer
cores, until the pieces left are single strings and a count settles them. So no
task holds a frequent passage with all its surroundings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitflow.llm.batches import mix
from orbitflow.llm.suffixes import suffix_array
from orbitflow.session import saved, ship_package

#: Bytes hashed to choose a string's position.
GRAM = 24
#: Longer texts are cut, with an overlap; it keeps positions within 24 bits.
LONGEST = 1 << 22
#: How far apart strings with a common core may start, from wide to single strings.
WIDTHS = (128, 16, 1)
_BYTES = np.random.Generator(np.random.PCG64(71)).integers(1, 2**63, 256, dtype=np.uint64)
_UP = 0x9E3779B97F4A7C15
_DOWN = pow(_UP, -1, 1 << 64)


def _powers(base: int, n: int, kept: dict = {}) -> np.ndarray:
    if len(kept.get(base, ())) < n:
        kept[base] = np.cumprod(np.r_[np.uint64(1), np.full(max(n, 1 << 16), base, np.uint64)], dtype=np.uint64)
    return kept[base][:n]


def pieces(texts: Sequence[bytes], length: int, width: int) -> tuple[np.ndarray, ...]:
    """All strings of ``length`` bytes in some texts, as runs of neighbours with a
    common core: text, first start, number of starts, hash of the core, hash of the run."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(_UP, len(data)), out=prefix[1:])
    back = _powers(_DOWN, len(data) + 1)

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((prefix[end] - prefix[start]) * back[start])

    grams = mix((prefix[GRAM:] - prefix[:-GRAM]) * back[:len(data) - GRAM + 1])
    low = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    reach, size = length - GRAM + 1, 1
    while 2 * size <= reach:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:n], low[reach - size:reach - size + n])
    start = np.arange(n)
    place = (low & np.uint64(0xFFFFFF)).astype(np.int64)
    step = (place - start) // width
    text = np.repeat(np.arange(len(texts)), sizes)[:n]
    ends = np.cumsum(sizes)
    inside = start + length <= ends[text]
    new = (np.diff(place, prepend=-1) != 0) | (np.diff(step, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)
    first = np.flatnonzero(new & inside)
    # Within a text, strings that fit come before those that do not.
    stop = np.minimum(np.r_[np.flatnonzero(new), n][np.searchsorted(np.flatnonzero(new), first) + 1],
                      ends[text[first]] - length + 1)
    core = place[first] - step[first] * width
    key = mix(hashed(core, core + length - width + 1) + step[first].astype(np.uint64))
    return text[first], first - (ends - sizes)[text[first]], stop - first, key, hashed(first, stop + length - 1)


def _cut(length: int, width: int):
    """Worker function from (id, data) to the pieces of all texts."""
    def rows(ids: list[int], offsets: list[int], texts: list[bytes]) -> pa.RecordBatch:
        text, start, n, key, whole = pieces(texts, length, width)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(ids, np.int64)[text]), pa.array(start + np.array(offsets, np.int64)[text]), pa.array(n),
             pa.array(key.view(np.int64)), pa.array(whole.view(np.int64))], names=["id", "start", "n", "core", "piece"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets, texts, total = [], [], [], 0
            for own, data in zip(batch.column("id").to_pylist(), batch.column("data")):
                data = data.as_py()
                for at in range(0, max(len(data) - length + 1, 0), LONGEST):
                    part = data[at:at + LONGEST + length - 1]
                    if total and total + len(part) > 1 << 20:
                        yield rows(ids, offsets, texts)
                        ids, offsets, texts, total = [], [], [], 0
                    ids.append(own)
                    offsets.append(at)
                    texts.append(part)
                    total += len(part)
            if texts:
                yield rows(ids, offsets, texts)
    return cut


def recurring(texts: Sequence[bytes], length: int) -> list[tuple[int, int, int]]:
    """(text, first start, number of starts) of the strings of ``length`` bytes
    that occur more than once in ``texts``, off their suffix array."""
    symbols = np.zeros(sum(map(len, texts)) + len(texts) + 1, np.int64)
    starts, at = [], 0
    for text in texts:
        starts.append(at)
        symbols[at:at + len(text)] = np.frombuffer(text, np.uint8)
        symbols[at:at + len(text)] += 2
        symbols[at + len(text)] = 1
        at += len(text) + 1
    order = np.array(suffix_array(symbols))
    sizes = np.array([*map(len, texts), 0])
    text = np.searchsorted(np.array(starts), order, "right") - 1
    order = order[order - np.array(starts)[text] + length <= sizes[text]]
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    # Neighbours in the order with a common prefix of the full length.
    same = np.concatenate([np.zeros(0, bool)] + [
        (windows[order[k:k + 4096][:-1]] == windows[order[k + 1:k + 4096]]).all(axis=1)
        for k in range(0, max(len(order) - 1, 0), 4095)])
    found = np.zeros(len(symbols) + 1, bool)
    found[order[:-1][same]] = found[order[1:][same]] = True
    edge = np.flatnonzero(np.diff(found.astype(np.int8), prepend=0))
    text = np.searchsorted(np.array(starts), edge[::2], "right") - 1
    return [(int(t), int(a - starts[t]), int(b - a)) for t, a, b in zip(text, edge[::2], edge[1::2])]


def _sorted_groups(length: int):
    """Worker function over pieces ordered by core: the recurring strings of each core."""
    def solve(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        found = recurring([r[2] for r in rows], length)
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[t][1] for t, _, _ in found], pa.int64()), pa.array([a for _, a, _ in found], pa.int64()),
             pa.array([n for _, _, n in found], pa.int64())], names=["piece", "offset", "n"])

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("core", "piece", "data"))):
                if total > 1 << 15 and row[0] != held[-1][0]:
                    yield solve(held)
                    held, total = [], 0
                held.append(row)
                total += len(row[2])
        if held:
            yield solve(held)
    return groups


def repeated_strings(texts: DataFrame, length: int, widths: Sequence[int] = WIDTHS, crowd: int = 500) -> DataFrame:
    """(id, start, n): runs of starts of strings of ``length`` bytes that occur
    more than once in ``texts`` (id, data). Cores with more than ``crowd``
    different pieces are cut again with the next width."""
    parts = saved(texts.mapInArrow(_cut(length, widths[0]), "id long, start long, n long, core long, piece long"), "pieces")
    common = parts.groupBy("core").agg(F.count("*").alias("rows")).where("rows > 1")
    parts = saved(parts.join(common, "core").drop("rows"), "common-pieces")
    kinds = parts.groupBy("core", "piece").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "n")).alias("at"))
    kinds = saved(kinds, "kinds")
    whole = kinds.where("copies > 1").select("piece")
    result = parts.join(whole, "piece", "left_semi").select("id", "start", "n")
    if len(widths) == 1:
        return result
    crowds = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    mixed = saved(kinds.join(crowds, "core").select("core", "piece", "copies", "kinds", "at.*"), "mixed")
    wanted = mixed.groupBy("id").agg(F.collect_list(F.struct("core", "piece", "copies", "kinds", "start", "n")).alias("wanted"))
    cut = texts.join(wanted, "id").select("id", "data", F.explode("wanted").alias("w"))
    bytes_of = F.substring("data", F.col("w.start").cast("int") + 1, (F.col("w.n") + length - 1).cast("int"))
    cut = saved(cut.select("w.core", "w.piece", "w.kinds", bytes_of.alias("data")).dropDuplicates(["piece"]), "different-pieces")
    calm = (cut.where(F.col("kinds") <= crowd).select("core", "piece", "data").repartition("core")
            .sortWithinPartitions("core", "piece").mapInArrow(_sorted_groups(length), "piece long, offset long, n long"))
    crowded = cut.where(F.col("kinds") > crowd)
    if not crowded.isEmpty():
        again = repeated_strings(crowded.select(F.col("piece").alias("id"), "data"), length, widths[1:], crowd)
        calm = calm.union(again.select("id", "start", "n"))
    inner = saved(calm.toDF("piece", "offset", "found"), "inner")
    return result.union(parts.join(inner, "piece").select("id", F.col("start") + F.col("offset"), "found"))


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs``
    (doc_id, text): its UTF-8 bytes without those covered by a string of
    ``length`` bytes that starts anywhere else, in any row.

    All copies go, the first too. A null text counts as empty. Equal rows are
    copies of each other.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("id"),
                       F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))
    found = repeated_strings(rows.select("id", "data"), length)
    spans = found.distinct().groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            for data, own in zip(batch.column("data"), batch.column("spans")):
                data, own = np.frombuffer(data.as_py(), np.uint8), own.as_py() or ()
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, [s["start"] for s in own], 1)
                np.add.at(change, [s["start"] + s["n"] + length - 1 for s in own], -1)
                gone = np.cumsum(change[:-1]) > 0
                counts.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(3)),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(spans, "id", "left").select("doc_id", "data", "spans").mapInArrow(
        remove, f"doc_id {doc_type}, n_bytes long, n_removed long, n_spans long, kept binary")
