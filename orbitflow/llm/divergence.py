"""How far the sources of each language differ in the words they use.

Words are runs of letters and other characters beyond ASCII. Workers count
them as numbers: a word of up to 8 bytes is packed into one 64-bit word, one of
up to 16 bytes into two, and both are sorted by radix, 16 bits at a time.
Longer words are kept as bytes and sorted in a bucket for each length. Equal
words then stand side by side, and their runs are counted.

All sums and probabilities are whole numbers, so results do not depend on the
order in which partial counts meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.session import saved, ship_package

#: Probabilities are parts of this; each word counts as seen ``PRIOR`` times more.
UNIT, PRIOR = 1_000_000_000, 5
#: Text bytes counted at once, and probabilities compared at once.
CHUNK_BYTES, CHUNK_CELLS = 8 << 20, 1 << 16

_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = _LETTER[0x80:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def radix_order(order: np.ndarray, words: np.ndarray) -> np.ndarray:
    """``order``, sorted stably by the 64-bit numbers that it points to."""
    for shift in range(0, 64, 16):
        digits = (words >> np.uint64(shift)).astype(np.uint16)
        if digits.min() != digits.max():
            order = order[np.argsort(digits[order], kind="stable")]
    return order


def _runs(changed: np.ndarray, doc: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, length and number of documents of each run of equal words in
    one group; ``changed`` tells where another word starts."""
    changed = changed | (np.diff(group, prepend=-1) != 0)
    starts = np.flatnonzero(changed)
    new_doc = (np.diff(doc, prepend=-1) != 0) | changed
    return starts, np.diff(starts, append=len(doc)), np.add.reduceat(new_doc, starts, dtype=np.int64)


def count_words(data: np.ndarray, ends: np.ndarray, group: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Counts the words of several texts, the UTF-8 bytes of which lie end to end in
    ``data``. ``group`` numbers each text's group. Yields (words, their groups,
    occurrences, texts with the word) for short and long words apart."""
    inside = _LETTER[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = ends[(ends > 0) & (ends < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return
    lengths = np.flatnonzero(last) + 1 - starts
    # Texts are numbered group by group, so that sorting by text also sorts by group.
    by_group = np.argsort(group, kind="stable")
    place = np.empty(len(group), np.int64)
    place[by_group] = np.arange(len(group))
    doc, group = place[np.searchsorted(ends, starts, "right")], group[by_group]
    padded = np.concatenate([_LOWER[data], np.zeros(16, np.uint8)])
    packed = np.ndarray(len(data) + 8, ">u8", padded, strides=(1,))  # the 8 bytes from each place on
    masks = ~np.uint64(0) << np.arange(64, -1, -8, dtype=np.uint64)
    masks[0] = 0

    for low, high in ((0, 8), (8, 16)):
        of = np.flatnonzero((lengths > low) & (lengths <= high))
        if not len(of):
            continue
        words = [packed[starts[of] + k].astype(np.uint64) & masks[np.clip(lengths[of] - k, 0, 8)] for k in range(0, high, 8)]
        order = radix_order(np.arange(len(of)), doc[of].astype(np.uint64))
        for word in reversed(words):
            order = radix_order(order, word)
        words, docs = [w[order] for w in words], doc[of][order]
        changed = np.zeros(len(of), bool)
        for word in words:
            changed[1:] |= word[1:] != word[:-1]
        at, counts, texts = _runs(changed, docs, group[docs])
        letters = np.stack([w[at] for w in words], axis=1).astype(">u8").view(np.uint8).reshape(len(at), -1)
        used = letters != 0
        yield _strings(letters[used], used.sum(axis=1)), group[docs[at]], counts, texts

    long = np.flatnonzero(lengths > 16)
    long = long[np.lexsort((doc[long], lengths[long]))]
    for of in np.split(long, np.flatnonzero(np.diff(lengths[long])) + 1):
        if len(of):
            size = int(lengths[of[0]])
            words = np.lib.stride_tricks.sliding_window_view(padded, size)[starts[of]].copy().view(f"S{size}")[:, 0]
            order = np.argsort(words, kind="stable")
            words, docs = words[order], doc[of][order]
            at, counts, texts = _runs(np.concatenate([[False], words[1:] != words[:-1]]), docs, group[docs])
            yield _strings(np.frombuffer(words[at].tobytes(), np.uint8), np.full(len(at), size)), group[docs[at]], counts, texts


def _strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(data.tobytes())])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(waiting).combine_chunks()
        text = pa.concat_arrays(table["text"].chunks).cast(pa.large_binary())
        _, ends, data = text.buffers()
        ends = np.frombuffer(ends, np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
        keys = table.select(["lang", "source"]).to_pandas()
        names = keys.drop_duplicates(ignore_index=True)
        group = keys.merge(names.reset_index(), how="left")["index"].to_numpy()
        lang, source = pa.array(names["lang"], pa.string()), pa.array(names["source"], pa.string())
        for words, of, counts, texts in count_words(data, ends[1:] - ends[0], group):
            yield pa.RecordBatch.from_arrays([lang.take(pa.array(of)), source.take(pa.array(of)), words.cast(pa.string()),
                                              pa.array(counts), pa.array(texts)], ["lang", "source", "term", "n", "docs"])

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= CHUNK_BYTES:
            yield from counted(waiting)
            waiting, size = [], 0
    if size:
        yield from counted(waiting)


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each word in each source of a
    language, and the number of its documents that have it."""
    ship_package(docs.sparkSession)
    counted = docs.select("lang", "source", "text").mapInArrow(
        _count_batches, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed probability of a word seen ``n`` times, as parts of UNIT, plus 1."""
    parts = F.lit(UNIT).cast("decimal(10,0)") * (n + PRIOR).cast("decimal(19,0)")
    return F.expr("1L") + F.call_function("div", parts, (total + PRIOR * terms).cast("decimal(19,0)"))


def _compare(cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Distance of each two sources over one part of a language's words. ``cells``
    has the words that a source uses, ``sources`` the probability of all others."""
    at = pd.Series(range(len(sources)), index=sources["source"])
    terms, term = np.unique(cells["term"].to_numpy(object), return_inverse=True)
    shares = np.repeat(sources["unseen"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    shares[at[cells["source"]].to_numpy(), term] = cells["p"]
    out = [np.abs(shares - own).sum(axis=1) for own in shares]
    names = sources["source"].to_numpy(object)
    n = len(names)
    pairs = pd.DataFrame({"lang": sources["lang"].iloc[0], "source": np.repeat(names, n), "item": np.tile(names, n),
                          "value": np.concatenate(out)})
    return pairs[pairs["source"] != pairs["item"]]


def source_divergence(docs: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """How the sources of each language differ: (lang, source, part, item, value, rank).

    Takes (lang, source, text), null read as '', and ignores other columns. A
    language keeps the words that ``least_documents`` of its documents have; each
    source, and the language as a whole, gives every kept word a smoothed
    probability. Part ``pair`` has a row for each other source of the language:
    the sum of all differences, 0 if no word is kept. Part ``term`` has the
    ``top_terms`` words that the source uses most above the language. Equal
    values rank by item. An empty table gives no rows. The probabilities that all
    sources of a language give one word must fit one task.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = saved(word_counts(docs), "word-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
            .where(F.col("docs") >= least_documents).drop("docs"))
    cells = saved(counts.drop("docs").join(kept, ["lang", "term"]), "kept-words")

    sources = docs.select("lang", "source").distinct().join(
        cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    langs = (sources.groupBy("lang").agg(F.count("*").alias("sources"), F.coalesce(F.sum("total"), F.lit(0)).alias("lang_total"))
             .join(cells.groupBy("lang").agg(F.countDistinct("term").alias("terms")), "lang", "left").fillna(0, ["terms"]))
    parts = F.ceil(F.col("sources") * F.col("terms") / CHUNK_CELLS)
    sources = saved(sources.fillna(0, ["total"]).join(langs, "lang").withColumn("parts", F.greatest(F.lit(1), parts).cast("int"))
                    .withColumn("unseen", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)),
                    "sources")

    shares = cells.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", F.pmod(F.xxhash64("term"), "parts").cast("int").alias("part"),
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    every_part = sources.select("lang", "source", "unseen", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (shares.select("lang", "part", "source", "term", "p").groupBy("lang", "part")
             .cogroup(every_part.groupBy("lang", "part"))
             .applyInPandas(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    above = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns)
            .union(above.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top_terms).select(columns)))
