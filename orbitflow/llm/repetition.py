"""Quality rules on repetition inside a text, read off a suffix array.

The suffixes of each text's word sequence are sorted by prefix doubling. The
longest common prefix of neighbours gives, for every word, the longest run
starting there that occurs again in the text: the intervals of common prefixes
are its maximal repeats. The union of their spans is the repeated part. A text
fails if that part, or one repeat, is too long.

Many short texts are sorted together, with arrays in place of loops.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitflow.llm.batches import hashed_words, mix, slices
from orbitflow.session import ship_package

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "repeated_fraction double, longest_repeat long, base_failed boolean, kept boolean")


@dataclass(frozen=True)
class Limits:
    """Limits of the rules. ``repeat_words``: shortest repeat that counts for
    ``fraction`` (of the text's words) and ``longest`` (words in one repeat)."""
    min_words: int = 50
    window: int = 3
    window_percent: int = 50
    repeat_words: int = 8
    fraction: float = 0.3
    longest: int = 200


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run starting there that also
    starts elsewhere in the same text. ``text`` numbers the words' texts, ascending."""
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    _, rank = np.unique(mix(words ^ mix(text.astype(np.uint64))), return_inverse=True)
    order = np.argsort(rank, kind="stable")
    first = np.flatnonzero(np.diff(rank[order], prepend=-1))
    rank[order] = np.repeat(first, np.diff(first, append=n))  # a group's rank: its first place in the order
    levels, length = [rank.copy()], 1
    group = np.bincount(rank, minlength=n)
    open_ = np.flatnonzero(group[rank] > 1)
    while len(open_):
        ahead = open_ + length
        following = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], -1)
        by = np.lexsort((following, rank[open_]))
        at, own, following = open_[by], rank[open_][by], following[by]
        new_group = np.diff(own, prepend=-1) != 0
        new = new_group | (np.diff(following, prepend=-2) != 0)
        place = np.arange(len(at))
        rank[at] = (own + np.maximum.accumulate(np.where(new, place, 0))
                    - np.maximum.accumulate(np.where(new_group, place, 0)))
        length *= 2
        levels.append(rank.copy())
        group = np.bincount(rank[at], minlength=n)
        open_ = at[group[rank[at]] > 1]
    order = np.argsort(rank, kind="stable")
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    near = np.flatnonzero(levels[0][a] == levels[0][b])
    for k in range(len(levels) - 1, -1, -1):
        x, y = a[near] + common[near], b[near] + common[near]
        inside = np.maximum(x, y) < n
        same = inside & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)])
        common[near[same]] += 1 << k
    out = np.zeros(n, np.int64)
    out[a] = common
    out[b] = np.maximum(out[b], common)
    return out


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def measure(texts: list[str], limits: Limits) -> pd.DataFrame:
    """The rule values and verdicts of some texts."""
    words, n_words = hashed_words([t.encode("utf-8", "surrogatepass") for t in texts])
    text = np.repeat(np.arange(len(texts)), n_words)
    repeats = longest_repeats(words, text)
    per_text = lambda flags: np.bincount(text, weights=flags, minlength=len(texts)).astype(np.int64)
    windows = np.flatnonzero(repeats >= limits.window)
    in_window = per_text(covered(windows, np.full(len(windows), limits.window), len(words)))
    long = np.flatnonzero(repeats >= limits.repeat_words)
    fraction = per_text(covered(long, repeats[long], len(words))) / np.maximum(n_words, 1)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text, repeats)
    base = (n_words < limits.min_words) | (100 * in_window > limits.window_percent * n_words)
    return pd.DataFrame({
        "n_words": n_words,
        "word_chars": [len(t) - sum(map(t.count, SPACES)) for t in texts],
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_dup_lines": [_repeated_lines(t) for t in texts],
        "n_repeat_words": in_window, "repeated_fraction": fraction, "longest_repeat": longest,
        "base_failed": base, "kept": ~base & (fraction <= limits.fraction) & (longest <= limits.longest)})


def repetition_of(text: Column, limits: Limits = Limits()) -> Column:
    """A struct of the rule values of ``text`` and the verdict ``kept``. A null
    text counts as an empty one, which has too few words to be kept."""
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch]
            yield pd.concat([measure(texts[part], limits) for part in slices(texts)] or [measure([], limits)],
                            ignore_index=True)
    return F.pandas_udf(measured, RESULT)(text)


def with_repetition(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``docs`` with the columns of :func:`repetition_of`, replacing any of these names."""
    ship_package(docs.sparkSession)
    new = [c.split()[0] for c in RESULT.split(", ")]
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    return docs.select(F.struct(*rest).alias("row"), repetition_of(F.col("text"), limits).alias("found")).select("row.*", "found.*")
