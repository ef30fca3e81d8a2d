"""Byte-pair tokenization in workers, from a public vocabulary read on the driver."""

from __future__ import annotations

import base64
import re

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The pattern's library fails on white space much longer than this.
LONG_SPACE = 50_000
_SPACES = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_SPACE},}}")


class Tokenizer:
    """Encodes with a file of ranks. It travels to workers as those ranks and is
    built there once; no text is read as a special token."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.end = max(self.ranks.values()) + 1
        self._encoding = None

    def __getstate__(self):
        return self.__dict__ | {"_encoding": None}

    def _build(self, pattern: str):
        import tiktoken
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if self._encoding is None:
            self._encoding = self._build(PATTERN), self._build(r"(?s).+")
        by_pattern, whole = self._encoding
        if len(text) <= LONG_SPACE:
            return by_pattern.encode_ordinary(text)
        ids, at = [], 0
        for run in _SPACES.finditer(text):
            # The pattern takes a run as one piece, but for its last character if text follows.
            end = run.end() - (run.end() < len(text))
            ids += by_pattern.encode_ordinary(text[at:run.start()]) + whole.encode_ordinary(text[run.start():end])
            at = end
        return ids + by_pattern.encode_ordinary(text[at:])
