"""Hard negatives for training embedding models.

An anchor's hard negatives are the rows of other labels that come nearest below
one of its positives. Scores are whole-number inner products, computed exactly
with fast 32-bit floating-point matrix products: the components are reduced
modulo a few small primes, the reduced matrices are multiplied, and the Chinese
remainder theorem gives the signed score back from its remainders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.session import saved, ship_package

#: A block has at most about this many rows or anchors; scores are made for at most
#: this many pairs at a time.
BLOCK, CELLS = 1 << 15, 1 << 21
#: Primes below 2**10. A sum of 64 products of remainders, each at most half a
#: prime, stays below 2**24, up to which 32-bit floats hold whole numbers.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
DIMS = 64
#: Components beyond this make scores too long to be exact.
LARGEST = 1 << 28


def primes_for(bound: int) -> tuple[int, ...]:
    """As few primes as tell all whole numbers from -bound to bound apart."""
    product = 1
    for k, p in enumerate(PRIMES, 1):
        product *= p
        if product > 2 * bound:
            return PRIMES[:k]
    raise ValueError("vectors too long: their scores pass 2**57")


def _remainders(x: np.ndarray, p: int) -> np.ndarray:
    """Numbers between -p/2 and p/2 that are congruent to ``x``, which is whole."""
    return (x - p * np.rint(x / p)).astype(np.float32)


def products(a: np.ndarray, b: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, which hold whole numbers;
    exact if they lie within the range of ``primes``."""
    digits, weight, total = [], 1, np.zeros((len(a), len(b)), np.int64)
    for p in primes:
        left, right = _remainders(a, p), _remainders(b, p)
        rest = np.zeros((len(a), len(b)), np.float32)
        for d in range(0, a.shape[1], DIMS):
            rest += _remainders(left[:, d:d + DIMS] @ right[:, d:d + DIMS].T, np.float32(p))
        # Without the part known from earlier primes, the score is a multiple of
        # their product; its remainder gives the next digit.
        rest, known = rest.astype(np.int64), 1
        for digit, q in digits:
            rest -= digit * known
            known = known * q % p
        digit = rest * pow(known, -1, p) % p
        digits.append((digit, p))
        total += digit * weight
        weight *= p
    total[total > weight // 2] -= weight
    return total


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    out = np.zeros((len(vectors), size))
    for k, v in enumerate(vectors):
        out[k, :len(v)] = v
    return out


def _best(scores: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` highest scores, the first of equal ones first."""
    if len(scores) > n:
        among = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
        return among[np.argsort(-scores[among], kind="stable")[:n]]
    return np.argsort(-scores, kind="stable")


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame, size: int, primes: tuple[int, ...]) -> Iterator[tuple]:
    """Each anchor with its scores with all rows."""
    right, step = _matrix(rows["vector"], size), max(1, CELLS // max(1, len(rows)))
    for k in range(0, len(anchors), step):
        some = anchors.iloc[k:k + step]
        yield from zip(some.itertuples(), products(_matrix(some["vector"], size), right, primes))


def _frame(found: list[pd.DataFrame], columns: list[str]) -> pd.DataFrame:
    return pd.concat(found) if found else pd.DataFrame(columns=columns)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of each anchor and positive: (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Each
    component x counts as floor(scale * x). Positives are the ``positives`` other
    rows of the anchor's label with the highest scores; negatives are the first
    ``negatives`` rows of other labels whose score lies within ``window``, in
    percent of the positive's. Equal scores go by the smaller vec_id.

    Rows with a null vec_id, label, vector or component, or a component that is
    not finite, take no part. Of rows that share a vec_id the one with the
    smallest (label, vector) counts. Missing components of shorter vectors are 0.
    Anchors without positives, or positives without negatives in the window, give
    no rows; an empty table gives none. Scores must stay below 2**56.

    Every anchor meets every row, in blocks of bounded size.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    limit = F.lit(float(LARGEST))
    whole = F.transform("embedding", lambda x: F.greatest(-limit, F.least(limit, F.floor(x.cast("double") * scale))).cast("int"))
    usable = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .select("vec_id", F.struct("label", whole.alias("vector")).alias("row"), is_anchor.alias("is_anchor"))
            .groupBy("vec_id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
            .select("vec_id", "row.*", "is_anchor"))
    rows = saved(rows, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    extent = rows.agg(F.count("*").alias("rows"), F.count(F.when(F.col("is_anchor"), 1)).alias("anchors"),
                      F.max(square).alias("square"), F.max(F.size("vector")).alias("size")).first()
    size, bound = extent["size"] or 1, int(extent["square"] or 0) + 1
    if bound >= LARGEST ** 2:
        raise ValueError("vectors too long: their scores may pass 2**56")
    primes = primes_for(bound)

    # Every block of rows meets every block of anchors in one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_rows = max(1, -(-extent["rows"] // BLOCK), min(tasks, extent["rows"] // 1024))
    n_anchors = max(1, -(-extent["anchors"] // BLOCK))
    cell = ["row_block", "anchor_block"]

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(n_own)).cast("int")
        return df.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def meet(anchors: DataFrame, compare: Callable, schema: str) -> DataFrame:
        others = dealt(rows.drop("is_anchor"), "row_block", n_rows, "anchor_block", n_anchors)
        asking = dealt(anchors, "anchor_block", n_anchors, "row_block", n_rows)
        return others.groupBy(cell).cogroup(asking.groupBy(cell)).applyInPandas(compare, schema)

    def nearest(others: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        """The best positives of each anchor within one block of rows."""
        out, same = [], dict(list(others.sort_values("vec_id").groupby("label")))
        for label, mine in asking.groupby("label"):
            if label in same:
                ids = same[label]["vec_id"].to_numpy()
                for anchor, score in _scored(mine, same[label], size, primes):
                    best = _best(score, positives + 1)
                    best = best[ids[best] != anchor.vec_id][:positives]
                    out.append(pd.DataFrame({"anchor_id": anchor.vec_id, "other_id": ids[best], "score": score[best]}))
        return _frame(out, ["anchor_id", "other_id", "score"])

    def ranked(df: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
        return df.withColumn("rank", F.row_number().over(order))

    ids = vectors.schema["vec_id"].dataType.simpleString()
    anchors = rows.where("is_anchor").drop("is_anchor").toDF("vec_id", "label", "vector")
    best = ranked(meet(anchors, nearest, f"anchor_id {ids}, other_id {ids}, score long"), "anchor_id").where(F.col("rank") <= positives)
    best = saved(best.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = window

    def below(others: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        """The best negatives for each positive score of each anchor within one block of rows."""
        others, out = others.sort_values("vec_id"), []
        ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
        for anchor, score in _scored(asking, others, size, primes) if len(others) else ():
            limits = anchor.positive_scores
            near = np.flatnonzero((score * 100 >= low * limits.min()) & (score * 100 <= high * limits.max()) & (labels != anchor.label))
            hundred = score[near] * 100
            for limit in limits:
                inside = near[(hundred >= low * limit) & (hundred <= high * limit)]
                if len(inside):
                    first = inside[_best(score[inside], negatives)]
                    out.append(pd.DataFrame({"anchor_id": anchor.vec_id, "positive_score": limit, "other_id": ids[first], "score": score[first]}))
        return _frame(out, ["anchor_id", "positive_score", "other_id", "score"])

    limits = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    found = meet(anchors.join(limits, "vec_id"), below, f"anchor_id {ids}, positive_score long, other_id {ids}, score long")
    hard = ranked(found, "anchor_id", "positive_score").where(F.col("rank") <= negatives)
    return best.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
