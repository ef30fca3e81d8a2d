"""Language identification with segmentation-marginalised unigrams.

Each language has one probability per piece of a fixed public vocabulary. The
probability of a word is the sum, over every way to cut it into pieces, of the
product of the pieces' probabilities; a forward pass over the word's characters
computes that sum without listing the cuts, however long the word is. Piece
probabilities are learned by expectation maximisation over the same lattice.

Words are scored once per worker and remembered, so a text costs little more
than splitting it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitflow.llm.batches import WordMemory, slices
from orbitflow.session import ship_package

UNDETERMINED = "und"
WORD_START = "▁"
#: Longer words are read in parts of this many characters.
PART = 24
_BASE = np.uint64(0x9FB21C651E98DF25)
_FILTER_BITS = 22


def public_pieces(model_file: str) -> list[str]:
    """The pieces of a sentencepiece vocabulary that a lower-case word can hold."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    known = {model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return sorted(p for p in known if p == p.lower() and WORD_START not in p[1:])


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, one row each padded with zeros, and their lengths."""
    table = np.array(words, dtype=f"<U{max(map(len, words))}")
    return table.view(np.uint32).reshape(len(words), -1), np.fromiter(map(len, words), np.int64, len(words))


def _parts(word: str) -> list[str]:
    marked = WORD_START + word
    return [marked[i:i + PART] for i in range(0, len(marked), PART)]


class Pieces:
    """Looks up which substrings of many words are vocabulary pieces."""

    def __init__(self, pieces: list[str]):
        codes, lengths = _codes(pieces)
        keys = np.zeros(len(pieces), np.uint64)
        for i in range(codes.shape[1]):
            keys = np.where(i < lengths, keys * _BASE + codes[:, i], keys)
        order = np.argsort(keys)
        self.keys, self.ids, self.longest = keys[order], order.astype(np.int32), int(lengths.max())
        self.unknown = len(pieces)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self._slot(keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def edges(self, codes: np.ndarray, lengths: np.ndarray) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
        """For each end position: (piece length, rows, piece ids) of the pieces that end there.
        A character that is no piece counts as the unknown piece."""
        n, width = codes.shape
        prefix = np.zeros((width + 1, n), np.uint64)
        for i in range(width):
            prefix[i + 1] = prefix[i] * _BASE + codes[:, i]
        power = np.cumprod(np.r_[np.uint64(1), np.full(self.longest, _BASE)], dtype=np.uint64)
        found = []
        for end in range(1, width + 1):
            inside, here = lengths >= end, []
            for size in range(1, min(end, self.longest) + 1):
                keys = prefix[end] - prefix[end - size] * power[size]
                rows = np.flatnonzero(self.seen[self._slot(keys)] & inside)
                at = np.minimum(np.searchsorted(self.keys, keys[rows]), len(self.keys) - 1)
                hit = self.keys[at] == keys[rows]
                if size == 1:
                    ids = np.full(n, self.unknown, np.int32)
                    ids[rows[hit]] = self.ids[at[hit]]
                    rows = np.flatnonzero(inside).astype(np.int32)
                    here.append((1, rows, ids[rows]))
                elif hit.any():
                    here.append((size, rows[hit].astype(np.int32), self.ids[at[hit]]))
            found.append(here)
        return found


def _forward(edges, n: int, probs: np.ndarray) -> np.ndarray:
    """alpha[i, row, language]: total probability of all cuts of the first i characters."""
    alpha = np.zeros((len(edges) + 1, n, probs.shape[1]))
    alpha[0] = 1
    for end, here in enumerate(edges, 1):
        for size, rows, ids in here:
            alpha[end, rows] += alpha[end - size, rows] * probs[ids]
    return alpha


@dataclass
class LanguageModel:
    pieces: Pieces
    languages: list[str]
    probs: np.ndarray  # piece (the unknown piece last) by language

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        marked = [WORD_START + w for w in words]
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        out = np.empty((len(words), len(self.languages)))
        order = np.argsort(sizes, kind="stable")
        short, long = np.split(order, [np.searchsorted(sizes[order], PART, side="right")])
        for at in np.array_split(short, max(1, len(short) // 4_000)):
            if len(at):
                codes, lengths = _codes([marked[i] for i in at])
                alpha = _forward(self.pieces.edges(codes, lengths), len(at), self.probs)
                out[at] = np.log(alpha[lengths, np.arange(len(at))])
        if len(long):
            out[long] = self._long_word_scores([marked[i] for i in long])
        return out

    def _long_word_scores(self, words: list[str]) -> np.ndarray:
        """The same for words of any length.

        The cuts of a part depend on what came before only through the forward
        values of the last few characters, as many as the longest piece has. A part
        turns these into the next ones by a small matrix, so the matrices of many
        parts are computed side by side and then applied in order.
        """
        back = self.pieces.longest
        values = np.zeros((len(words), len(self.languages), back))
        values[:, :, -1] = 1  # nothing has been read: one way to cut it, and none to start earlier
        out = np.zeros(values.shape[:2])
        parts = [(k, i) for k, w in enumerate(words) for i in range(0, len(w), PART)]
        for first in range(0, len(parts), 500):
            some = parts[first:first + 500]
            codes, lengths = _codes([words[k][max(0, i - back + 1):i + PART].rjust(
                back - 1 + min(PART, len(words[k]) - i), "\0") for k, i in some])
            steps = np.zeros((codes.shape[1] + 1, len(some), len(self.languages), back))
            steps[np.arange(back), :, :, np.arange(back)] = 1
            for end, here in enumerate(self.pieces.edges(codes, lengths), 1):
                for size, rows, ids in here if end >= back else ():
                    steps[end, rows] += steps[end - size, rows] * self.probs[ids][:, :, None]
            for row, (k, _) in enumerate(some):
                last = steps[lengths[row] - back + 1:lengths[row] + 1, row]
                now = np.einsum("elj,lj->le", last, values[k])
                scale = now.max(axis=1, keepdims=True)
                values[k] = now / scale
                out[k] += np.log(scale[:, 0])
        return out + np.log(values[:, :, -1])


def fit(labelled: DataFrame, pieces: list[str], documents_per_language: int = 600,
        rounds: int = 4, smoothing: float = 0.05) -> LanguageModel:
    """Learn piece probabilities from ``labelled`` (text, lang).

    About ``documents_per_language`` whole texts of each language are used,
    picked by a hash of the text; rows without text or lang are left out. Spark
    counts their words and the driver fits on those counts; of longer words it
    learns from parts of PART characters. Without any such row the model knows no
    language, and every text is undetermined.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(Pieces(pieces), [], np.zeros((len(pieces) + 1, 0)))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages
                           for x in (k, min(1.0, documents_per_language / sizes[k]))])[F.col("lang")]
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counts = (picked.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
              .where("word <> ''").groupBy("lang", "word").count().toPandas())
    table = Pieces(pieces)
    probs = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
    lattices = []
    for k, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        parts = pd.DataFrame({"part": own["word"].map(_parts), "n": own["count"]}).explode("part")
        parts = parts.groupby("part")["n"].sum() if len(parts) else pd.Series(dtype=float)
        for at in np.array_split(np.arange(len(parts)), max(1, len(parts) // 20_000)):
            if len(at):
                codes, lengths = _codes(list(parts.index[at]))
                lattices.append((k, table.edges(codes, lengths), lengths, parts.to_numpy(float)[at]))
    for _ in range(rounds):
        expected = np.full(probs.shape, smoothing)
        for k, edges, lengths, weight in lattices:
            own = probs[:, k:k + 1]
            alpha = _forward(edges, len(lengths), own)[:, :, 0]
            beta = np.zeros_like(alpha)
            beta[lengths, np.arange(len(lengths))] = 1
            scale = weight / alpha[lengths, np.arange(len(lengths))]
            for end in range(len(edges), 0, -1):
                for size, at, ids in edges[end - 1]:
                    onward = own[ids, 0] * beta[end, at]
                    np.add.at(expected[:, k], ids, alpha[end - size, at] * onward * scale[at])
                    beta[end - size, at] += onward
        probs = expected / expected.sum(axis=0)
    probs[-1] = probs[-1].min()  # an unknown character tells no language from another
    return LanguageModel(table, languages, probs)


def _predict(model: LanguageModel, remember: int):
    """A worker's scoring function over batches of texts."""
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memory = WordMemory(model.word_scores, len(model.languages), remember)
        for batch in batches:
            if not model.languages:
                yield pd.DataFrame({"lang_pred": [UNDETERMINED] * len(batch), "score": np.zeros(len(batch))})
                continue
            texts = [t if t is not None and any(map(str.isalpha, t)) else "" for t in batch]
            totals = np.concatenate([np.zeros((0, len(model.languages)))] + [
                memory.sums(texts[part]) for part in slices(texts)])
            best = totals.argmax(axis=1) if len(totals) else np.zeros(0, int)
            share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({
                "lang_pred": [model.languages[k] if t else UNDETERMINED for k, t in zip(best, texts)],
                "score": np.where([bool(t) for t in texts], share, 0.0)})
    return predict


def language_of(text: Column, model: LanguageModel, remember: int = 200_000) -> Column:
    """A struct (lang_pred, score): the likeliest language and its share of the
    likelihood over all languages, equal priors assumed.

    A null text, or one without a letter, gives ``und`` and 0. Of equally likely
    languages the first by name is taken. A worker remembers the scores of up to
    ``remember`` words.
    """
    return F.pandas_udf(_predict(model, remember), "lang_pred string, score double")(text)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with columns lang_pred and score, replacing any of these names."""
    ship_package(docs.sparkSession)
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(F.struct(*rest).alias("row"), language_of(F.col("text"), model).alias("found")).select("row.*", "found.*")
