"""Vectorised word splitting for the operators that run in Python workers.

Words are maximal runs of characters other than space and the ASCII controls
tab to carriage return, which is how ``bytes.split()`` splits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15 | 3)
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash multiplier, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _STEP, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(texts: Sequence[str | None], size: int = 1 << 20) -> Iterator[slice]:
    """Cut a batch into runs of texts of about ``size`` characters, so that the
    arrays made from one run stay small. A longer text is a run of its own."""
    start = total = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and total + n > size:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(texts):
        yield slice(start, len(texts))


def hashed_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of all texts in order, and the number of
    words of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    # Bytes weigh by their place in the word, so the hash ignores where the word stands.
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    np.maximum(place, 0, out=place)
    place[space] = 0
    weighted = _BYTE_VALUES[data] * powers(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(weighted, starts)), counts


class WordMemory:
    """Scores words once per worker. ``score`` maps a list of words to one row
    of ``width`` numbers each; at most ``remember`` words, or those of one run
    of texts if they are more, are kept."""

    def __init__(self, score: Callable[[list[str]], np.ndarray], width: int, remember: int):
        self.score, self.remember = score, remember
        self.at: dict[str, int] = {}
        self.rows = np.zeros((0, width))

    def look_up(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all lower-case words in order, and the number of words of each text."""
        split = [t.lower().split() for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        words = [w for ws in split for w in ws]
        fresh = [w for w in dict.fromkeys(words) if w not in self.at]
        if fresh:
            if len(self.at) + len(fresh) > self.remember:
                self.at.clear()
                self.rows, fresh = self.rows[:0], list(dict.fromkeys(words))
            self.at.update(zip(fresh, range(len(self.at), len(self.at) + len(fresh))))
            self.rows = np.concatenate([self.rows, self.score(fresh)])
        return self.rows[np.fromiter(map(self.at.__getitem__, words), np.int64, len(words))], counts

    def sums(self, texts: Sequence[str]) -> np.ndarray:
        """The sum of the scores of each text's words; zeros for a text without words."""
        scores, counts = self.look_up(texts)
        out = np.zeros((len(counts), self.rows.shape[1]))
        some = np.flatnonzero(counts)
        if len(some):
            out[some] = np.add.reduceat(scores, (np.cumsum(counts) - counts)[some])
        return out
