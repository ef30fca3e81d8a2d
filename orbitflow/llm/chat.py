r"""Formats conversations as training texts of bounded length.

A turn becomes ``<|turn:role|>``, a line break, its text, ``<|end|>`` and a line
break. Control strings inside roles and texts are escaped with a backslash and
come back unchanged when the text is read.

A long conversation is cut into windows of whole turns, chosen by prefix sums of
the turns' tokens. Each window repeats the system turn and a limited part of the
turns before it. Repeated turns are masked, so every assistant text is a
training target exactly once.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitflow.llm.tokens import Tokenizer
from orbitflow.session import ship_package

_TURN = re.compile(r"<\|turn:(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
TARGET_ROLE = "assistant"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|").replace("|>", "|\\>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class Turn(NamedTuple):
    role: str
    body: str
    before: int  # tokens of all earlier turns
    after: int  # the same with this turn

    @property
    def head(self) -> str:
        return f"<|turn:{self.role}|>\n"


def cut(turns: Iterable[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Windows of at most ``budget`` tokens, each with the number of leading turns
    that it repeats. A turn too long for that has a window of its own. Only the
    turns of one window are held at a time."""
    system: list[Turn] = []  # repeated from the second window on
    window: list[Turn] = []
    repeated = 0
    for turn in turns:
        fixed = sum(t.after - t.before for t in system if t is not window[0])
        if len(window) > repeated and fixed + turn.after - window[0].before > budget:
            again = [t for t in system if t is not window[0]]
            yield again + window, len(again) + repeated
            room = min(history, budget - (turn.after - turn.before) - sum(t.after - t.before for t in system))
            window = window[bisect_left([t.before for t in window], turn.before - max(0, room)):]
            repeated = len(window)
        window.append(turn)
        if turn.role == "system" and turn.before == 0:
            system = [turn]
    if len(window) > repeated:
        again = [t for t in system if t is not window[0]]
        yield again + window, len(again) + repeated


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, tokenizer: Tokenizer, budget: int = 2048, history: int = 512) -> DataFrame:
    """(conv_id, window, text, repeated, targets) from ``turns`` (conv_id, turn, role, text).

    ``repeated`` is the number of leading turns that an earlier window has too;
    ``targets`` are the (start, end) of the characters to learn. Turns are
    ordered by turn, null first, then role and text. A null role or text is
    empty. A conversation is streamed, so its length is not bound by memory.
    """
    ship_package(turns.sparkSession)
    conv = turns.schema["conv_id"].dataType.simpleString()

    def tokens(role: pd.Series, text: pd.Series) -> pd.Series:
        return pd.Series([len(tokenizer.encode(f"<|turn:{escape(r or '')}|>\n{escape(t or '')}<|end|>\n")) for r, t in zip(role, text)],
                         dtype="int64")

    def turns_of(rows: Iterable[dict]) -> Iterator[Turn]:
        total = 0
        for row in rows:
            yield Turn(escape(row["role"] or ""), escape(row["text"] or ""), total, total + row["tokens"])
            total += row["tokens"]

    def windows(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for conv_id, own in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                for number, (window, repeated) in enumerate(cut(turns_of(own), budget, history)):
                    text, targets, length = [], [], 0
                    for k, turn in enumerate(window):
                        start = length + len(turn.head)
                        if k >= repeated and turn.role == TARGET_ROLE:
                            targets.append({"start": start, "end": start + len(turn.body)})
                        text.append(f"{turn.head}{turn.body}<|end|>\n")
                        length += len(text[-1])
                    yield {"conv_id": conv_id, "window": number, "text": "".join(text), "repeated": repeated,
                           "targets": targets}
        yield from _batches(rows(), schema, 200)

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    arrow = pa.schema([("conv_id", _arrow_type(turns, "conv_id")), ("window", pa.int64()), ("text", pa.string()),
                       ("repeated", pa.int64()), ("targets", span)])
    # Tokens are counted before the turns are dealt, so that a long conversation is counted by many tasks.
    counted = turns.select("conv_id", "turn", "role", "text", F.pandas_udf(tokens, "long")("role", "text").alias("tokens"))
    return (counted.repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(lambda b: windows(b, arrow), f"conv_id {conv}, window long, text string, repeated long, "
                                                     "targets array<struct<start:long,end:long>>"))


def _arrow_type(table: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(table.schema[column].dataType)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def digests(windows: DataFrame) -> DataFrame:
    """What the windows of :func:`format_conversations` hold, one row for each
    conversation: the number and checksum of its turns, and the length and
    checksum of the learned text, all read back from the formatted text."""
    ship_package(windows.sparkSession)
    conv = windows.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", _arrow_type(windows, "conv_id")), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for conv_id, own in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                turns, loss, n, learned, length = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for row in own:
                    length += len(row["text"])
                    for role, text in read_turns(row["text"])[row["repeated"]:]:
                        turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                        n += 1
                    for span in row["targets"]:
                        text = unescape(row["text"][span["start"]:span["end"]])
                        loss.update(text.encode("utf-8", "surrogatepass"))
                        learned += len(text)
                yield {"conv_id": conv_id, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": learned,
                       "loss_sha256": loss.hexdigest(), "formatted_chars": length}
        yield from _batches(rows(), schema)

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(read, f"conv_id {conv}, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long"))
