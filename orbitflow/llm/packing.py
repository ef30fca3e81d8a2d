"""Packs documents into token sequences of fixed capacity, by minimum bin slack.

Sequences are filled one after another. Each starts with the longest piece
left, and a subset-sum search over the lengths left, kept as one bit per
reachable sum, finds the pieces that fill it best; those are then removed.

Pieces of equal length are interchangeable, so the search needs only the number
of pieces of each length: at most as many numbers as a sequence has places,
whatever the size of the corpus. A combination that was the fullest once stays
so while its lengths last, so it is taken as often as they allow in one step.
The texts never leave the executors; every piece finds its sequence by its rank
among the pieces of its length.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitflow.llm.batches import slices
from orbitflow.session import ship_package

END_ID = 1
#: A stop after a word. The vocabulary parts it from the word anyway, and knows no
#: capitals, so words are looked up without both.
_STOP = re.compile(rb"([.,;:!?])(?<=[a-z0-9].)(?=[ \t-\r]|$)")


class _Words:
    """The ids of the words seen so far, and a tokenizer for others."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.between = self.tokenizer.encode("\0", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        # A word has no space, so this key is free; it stands for the end of a text.
        self.at = {b" ": 0}
        self.lengths, self.ids = np.ones(1, np.int64), np.full(1, END_ID, np.uint32)

    def learn(self, words: list[bytes]) -> None:
        """Encode words many at a time, with a NUL word after each; those that hold
        a NUL are encoded alone."""
        plain, odd = [w.decode() for w in words if b"\0" not in w], [w for w in words if b"\0" in w]
        runs = [" \0 ".join([*plain[k:k + 500], ""]) for k in range(0, len(plain), 500)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        ends = ids == self.between[0]
        alone = [np.array(self.tokenizer.encode(w.decode(), add_special_tokens=False).ids, np.uint32) for w in odd]
        self.at.update(zip([w for w in words if b"\0" not in w] + odd, range(len(self.at), len(self.at) + len(words))))
        self.lengths = np.concatenate([self.lengths, np.diff(np.flatnonzero(ends), prepend=-1) - 1, np.array(list(map(len, alone)), np.int64)])
        self.ids = np.concatenate([self.ids, ids[~ends], *alone])


#: The words of the vocabulary object last used. Spark reuses a worker's process for
#: later tasks of a job, which then know its words; another job starts anew.
_WORKER: dict[str, _Words] = {}


class WordVocabulary:
    """Tokenizes with a vocabulary that never joins words across white space, so
    each distinct word is encoded once per worker. At most ``remember`` words are
    kept, or those of one run of texts if they are more."""

    def __init__(self, path: str, remember: int = 1_000_000):
        with open(path, encoding="utf-8") as file:
            self.spec = file.read()
        self.remember, self.key = remember, uuid.uuid4().hex

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, each text followed by the end id, and
        the number of ids of each text."""
        if self.key not in _WORKER:
            _WORKER.clear()
            _WORKER[self.key] = _Words(self.spec)
        known = _WORKER[self.key]
        words, ends = [], np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            words += _STOP.sub(rb" \1", text.lower()).split()
            words.append(b" ")
            ends[k] = len(words)
        word = np.fromiter(map(known.at.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(word < 0)
        fresh = {words[k] for k in missing}
        if len(known.at) + len(fresh) > self.remember:
            known.forget()
            missing, fresh = np.arange(len(words)), set(words) - known.at.keys()
        if fresh:
            known.learn(sorted(fresh))
            word[missing] = [known.at[words[k]] for k in missing]
        lengths = known.lengths[word]
        after = np.cumsum(lengths)
        first = (np.cumsum(known.lengths) - known.lengths)[word]
        ids = known.ids[np.arange(after[-1]) + np.repeat(first - after + lengths, lengths)]
        return ids, np.diff(after[ends - 1], prepend=0)


def tokenized_pieces(docs: DataFrame, vocabulary: WordVocabulary, capacity: int) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``capacity``.

    Takes (doc_id, text) and ignores other columns. A null text counts as empty;
    an empty text has the end id alone. Repeated rows stay separate documents.
    Returns doc_id; piece, from 0; start, the number of the document's ids before
    the piece; length; ids, little-endian unsigned 32-bit numbers; and part and
    nth, which number the pieces of equal length within each task.
    """
    ship_package(docs.sparkSession)
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "piece int, start long, length long, ids binary, part int, nth long")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for run in slices(texts):
                ids, sizes = vocabulary.encode(texts[run])
                each = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), each)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each)
                length = np.minimum(sizes[doc] - piece * capacity, capacity)
                by_length = np.argsort(length, kind="stable")
                grouped = length[by_length]
                nth = np.empty(len(doc), np.int64)
                nth[by_length] = np.arange(len(doc)) - np.searchsorted(grouped, grouped) + seen[grouped]
                seen += np.bincount(length, minlength=capacity + 1)
                ends = np.concatenate([[0], np.cumsum(length * 4)])
                data = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + run.start)), pa.array(piece, pa.int32()),
                     pa.array(piece * capacity), pa.array(length), data.cast(pa.binary()),
                     pa.array(np.full(len(doc), part), pa.int32()), pa.array(nth)],
                    names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def fullest(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """The pieces, as (length, copies), that fill ``room`` best. ``counts`` are the
    pieces left of each length, longest first; of equally full choices, the
    search ends at the first it meets, so long pieces go before short ones."""
    sums, steps = 1, []  # bit s is set if some pieces add up to s
    inside = (2 << room) - 1
    for length, count in counts.items():
        if length > room:
            continue
        steps.append((length, count, sums))
        copies, left = 1, min(count, room // length)
        while left:
            copies = min(copies, left)
            sums |= (sums << length * copies) & inside
            left -= copies
            copies *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, count, before in reversed(steps):
        copies = 0
        while not before >> total & 1:
            total -= length
            copies += 1
        if copies:
            chosen.append((length, copies))
    return chosen


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to pack pieces, given their number by length: (how often, its pieces as
    (length, copies)) for each different sequence."""
    left = {n: counts[n] for n in sorted(counts, reverse=True) if counts[n]}
    out = []
    while left:
        first = next(iter(left))
        left[first] -= 1
        chosen = dict(fullest({n: c for n, c in left.items() if c}, capacity - first))
        left[first] += 1
        chosen[first] = chosen.get(first, 0) + 1
        times = min(left[n] // copies for n, copies in chosen.items())
        for n, copies in chosen.items():
            left[n] -= times * copies
            if not left[n]:
                del left[n]
        out.append((times, sorted(chosen.items(), reverse=True)))
    return out


@dataclass
class Places:
    """Where the pieces of each length go. One entry for each length of each
    different sequence: the ranks from ``rank`` on fill ``copies`` places in each
    sequence from ``sequence`` on, the first of them at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    copies: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, sequences: list[tuple[int, list[tuple[int, int]]]]) -> Places:
        rows, used, sequence = [], {}, 0
        for times, pieces in sequences:
            offset = 0
            for length, copies in pieces:
                rows.append((length, used.get(length, 0), sequence, copies, offset))
                used[length] = used.get(length, 0) + times * copies
                offset += length * copies
            sequence += times
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and offset of pieces, by length and rank within it."""
        at = np.empty(len(length), np.int64)
        for n in np.unique(length):
            low, high = np.searchsorted(self.length, (n, n + 1))
            mine = length == n
            at[mine] = low + np.searchsorted(self.rank[low:high], rank[mine], "right") - 1
        turn, place = np.divmod(rank - self.rank[at], self.copies[at])
        return self.sequence[at] + turn, self.offset[at] + place * length


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (see :func:`tokenized_pieces`) with sequence_id and offset, without
    part and nth. Each sequence is filled from offset 0 without gaps.

    ``pieces`` is read three times and must not change, so pass a saved table.
    """
    sizes = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places.of(fill_sequences(counts, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    place = F.pandas_udf(find, "sequence_id long, offset long")(F.col("length"), F.col("first") + F.col("nth"))
    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    return pieces.join(firsts, ["part", "length"]).select(*kept, place.alias("place")).select(*kept, "place.*")
