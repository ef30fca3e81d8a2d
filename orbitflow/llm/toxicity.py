"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, hashed into a fixed number of
rows of an embedding table. The vectors of a passage's words are averaged and
a linear softmax reads the class off the average. Embeddings and softmax are
trained together, so an unseen misspelling of an insult is caught through the
n-grams it shares with the insult.

A text is scored passage by passage and takes the score of its worst passage:
a few insults count as much in a long text as in a short one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitflow.llm.batches import WordMemory, slices
from orbitflow.session import saved, ship_package

#: Lengths of the character n-grams; a word is marked at both ends.
GRAMS = (3, 4, 5)
BUCKETS = 1 << 17
PASSAGE_WORDS = 40


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all words, ordered by word, and their number per word."""
    text = "".join(f"<{w}>" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    owners, rows = [], []
    for n in GRAMS:
        at = np.flatnonzero(left >= n)
        key = np.full(len(at), n, np.uint64)
        for k in range(n):
            key = (key ^ codes[at + k]) * np.uint64(0x100000001B3)
            key ^= key >> np.uint64(29)
        owners.append(word[at])
        rows.append(((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % BUCKETS)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(rows)[order], np.bincount(owner, minlength=len(words))


@dataclass
class ToxicityModel:
    weight: np.ndarray  # each n-gram's share of the toxic log odds
    bias: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        rows, counts = subwords(words)
        return (np.add.reduceat(self.weight[rows], np.cumsum(counts) - counts) / counts)[:, None]


def _passages(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each passage, and its text, for texts of ``counts`` words.
    The passages of a text are about equally long."""
    each = -(-counts // PASSAGE_WORDS)
    text = np.repeat(np.arange(len(counts)), each)
    inner = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    return (np.cumsum(counts) - counts)[text] + inner * counts[text] // each[text], text


def _odds(words: np.ndarray, starts: np.ndarray, bias: float) -> np.ndarray:
    """Log odds of each passage. A very short one counts as half a passage, so
    that a single word decides little."""
    lengths = np.maximum(np.diff(starts, append=len(words)), PASSAGE_WORDS // 2)
    return np.add.reduceat(words, starts) / lengths + bias


def _worst(odds: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Index of the passage with the highest odds of each text."""
    order = np.lexsort((odds, text))
    return order[np.flatnonzero(np.diff(text[order], append=-1))]


def _members(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places of several runs, one run after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class _Parameters:
    """A value learned with steps that shrink as its gradients add up, row by row."""

    def __init__(self, value: np.ndarray, rate: float):
        self.value, self.rate = value.astype(np.float32), rate
        self.seen = np.full((len(value), 1), 1e-6, np.float32)

    def learn(self, gradient: np.ndarray, rows=slice(None)) -> None:
        self.seen[rows] += (gradient ** 2).mean(axis=1, keepdims=True)
        self.value[rows] -= self.rate * gradient / np.sqrt(self.seen[rows])


def train(texts: list[list[str]], labels: np.ndarray, size: int = 16, rounds: int = 6, rate: float = 0.05,
          rare: int = 4, seed: int = 7) -> ToxicityModel:
    """Train on texts given as lists of words. The first round uses whole texts,
    later ones the worst passage of each. N-grams of fewer than ``rare``
    distinct words stay at zero."""
    known = {w: k for k, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
    grams, each = subwords(list(known))
    grams, first = grams.astype(np.int32), np.cumsum(each) - each
    words = np.fromiter((known[w] for t in texts for w in t), np.int32)
    del known
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    starts, text = _passages(counts)
    lengths = np.diff(starts, append=len(words))
    rng = np.random.Generator(np.random.PCG64(seed))
    learned = np.bincount(grams, minlength=BUCKETS) >= rare
    table = _Parameters(rng.normal(0, 0.1, (BUCKETS, size)) * learned[:, None], rate)
    softmax = _Parameters(np.stack([np.zeros(size), rng.normal(0, 0.3, size)], axis=1), rate)
    bias = _Parameters(np.zeros((1, 2)), rate)
    balance = 0.5 / np.maximum(np.bincount(labels, minlength=2) / len(labels), 1e-9)

    def model() -> ToxicityModel:
        toward = softmax.value[:, 1] - softmax.value[:, 0]
        return ToxicityModel((table.value @ toward).astype(np.float64) * PASSAGE_WORDS,
                             float(bias.value[0, 1] - bias.value[0, 0]))

    for step in range(rounds):
        if step:
            now = model()
            scores = np.add.reduceat(now.weight[grams], first) / each
            worst = _worst(_odds(scores[words], starts, now.bias), text)
            parts = np.stack([starts[worst], lengths[worst]], axis=1)
        else:
            parts = np.stack([np.cumsum(counts) - counts, counts], axis=1)
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)):
            n = parts[batch, 1]
            inside = words[_members(parts[batch, 0], n)]
            used = grams[_members(first[inside], each[inside])]
            bag = np.repeat(np.repeat(np.arange(len(batch)), n), each[inside])
            share = (PASSAGE_WORDS / np.repeat(each[inside], each[inside]) / n[bag]).astype(np.float32)
            means = np.add.reduceat(table.value[used] * share[:, None], np.flatnonzero(np.diff(bag, prepend=-1)))
            odds = means @ softmax.value + bias.value
            off = np.exp(odds - odds.max(axis=1, keepdims=True))
            off /= off.sum(axis=1, keepdims=True)
            off[np.arange(len(batch)), labels[batch]] -= 1
            off *= balance[labels[batch]][:, None] / len(batch)
            back = off @ softmax.value.T
            rows, at = np.unique(used, return_inverse=True)
            change = np.stack([np.bincount(at, back[bag, k] * share, len(rows)) for k in range(size)], axis=1)
            softmax.learn(means.T @ off)
            bias.learn(off.sum(axis=0, keepdims=True))
            table.learn(change * learned[rows, None], rows)
    return model()


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int) -> pd.DataFrame:
    """At most ``per_class`` documents of each class: (doc_id, text, toxic).

    The ids are picked by a hash from ``labels`` alone; texts are then read for
    those ids only, so no text is shuffled and copies of a text don't matter. If
    none of a class's picks has a text with words, ten times as many are tried.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = saved(known.withColumn("order", F.xxhash64("doc_id")), "labels")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    found = []
    for toxic, size in sorted(sizes.items()):
        own, tried = known.where(F.col("toxic") == toxic), per_class
        while True:
            picked = own.orderBy("order", "doc_id").limit(tried)
            texts = (documents.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                     .groupBy("doc_id", "order").agg(F.min("text").alias("text")).orderBy("order", "doc_id").limit(per_class).toPandas())
            if len(texts) or tried >= size:
                found.append(texts.assign(toxic=toxic))
                break
            tried *= 10
    return pd.concat(found) if found else pd.DataFrame({"doc_id": [], "text": [], "toxic": []})


def fit(documents: DataFrame, labels: DataFrame, documents_per_class: int = 1500, **settings) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic), toxic
    being 0 or 1.

    At most ``documents_per_class`` whole texts of each class come to the driver
    and are trained on with the ``settings`` of :func:`train`. Documents without
    words or label are left out. A doc_id with several labels is toxic if one
    says so; of several texts the smallest counts. Without texts of both classes
    there is nothing to learn, and all score 0.
    """
    sample = labelled_sample(documents, labels, documents_per_class)
    if set(sample["toxic"]) != {0, 1}:
        return ToxicityModel(np.zeros(BUCKETS), -np.inf)
    sample = sample.sort_values(["text", "toxic"])
    return train([t.lower().split() for t in sample["text"]], sample["toxic"].to_numpy(), **settings)


def _score(model: ToxicityModel, remember: int):
    """A worker's scoring function over batches of texts."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memory = WordMemory(model.word_scores, 1, remember)
        for batch in batches:
            texts, out = [t or "" for t in batch], np.zeros(len(batch))
            for part in slices(texts):
                words, counts = memory.look_up(texts[part])
                if len(words):
                    starts, text = _passages(counts)
                    odds = _odds(words[:, 0], starts, model.bias)
                    worst = _worst(odds, text)
                    out[part.start + text[worst]] = 1 / (1 + np.exp(-np.clip(odds[worst], -500, 500)))
            yield pd.Series(out)
    return score


def toxicity_of(text: Column, model: ToxicityModel, remember: int = 300_000) -> Column:
    """The probability that ``text`` is toxic, of its worst passage. A null text,
    or one without words, has 0."""
    return F.pandas_udf(_score(model, remember), "double")(text)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column toxicity, replacing any of that name."""
    ship_package(docs.sparkSession)
    return docs.withColumn("toxicity", toxicity_of(F.col("text"), model))
