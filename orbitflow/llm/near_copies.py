"""Near copies of documents, found with weighted minimum hashing by darts.

A document is its five-word shingles, each weighted by how often it occurs.
Every shingle has an endless row of hashed darts, each with a rank and a
coordinate; the earliest dart of each coordinate, over all shingles, is the
document's signature. Two documents share a coordinate's dart with a probability
equal to their weighted Jaccard similarity. Darts are thrown in order of rank and
only until every coordinate is hit, so a signature costs little more than reading
the shingles.

Of the documents that agree on a whole band of coordinates, one after the other
is compared with the rest, shingle by shingle, until they are in one group or no
more are joined. Texts of bands that still hold several groups are then joined
on their rarest shingles, one of which any two similar texts must share. Groups
are the connected components of the links that hold. No band is expanded into
pairs.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.llm.batches import hashed_words, mix, slices
from orbitflow.llm.keys import document_key, text_key
from orbitflow.session import saved, ship_package

SHINGLE = 5
BANDS, ROWS = 30, 6
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts: their text, hash and number of
    occurrences, ordered by text. A text of fewer than five words is one shingle."""
    words, counts = hashed_words([t.lower().encode("utf-8", "surrogatepass") for t in texts])
    text = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    at = np.flatnonzero((left >= SHINGLE) | (left == counts[text]))
    key = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        inside = left[at] > k
        key = np.where(inside, mix(key * _GOLDEN + words[np.minimum(at + k, len(words) - 1)]), key)
    order = np.lexsort((key, text[at]))
    text, key = text[at][order], key[order]
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(key, prepend=0) != 0) | (np.arange(len(key)) == 0))
    return text[first], key[first], np.diff(first, append=len(key))


def signatures(owner: np.ndarray, keys: np.ndarray, weights: np.ndarray, sets: int, size: int) -> np.ndarray:
    """``size`` coordinates for each of ``sets`` weighted sets. Element ``keys[i]``
    of set ``owner[i]`` weighs ``weights[i]``, above 0. An empty set has zeros.

    Each unit of an element's weight has its own darts, one for each unit of rank
    on average; the last, partial unit takes the darts that fall inside it.
    """
    units = np.ceil(weights).astype(np.int64)
    unit = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
    owner, part = np.repeat(owner, units), np.minimum(np.repeat(weights, units) - unit, 1.0)
    seeds = mix(np.repeat(keys, units) + unit.astype(np.uint64) * _GOLDEN)
    total = np.bincount(owner, weights=part, minlength=sets)
    reach = size * (np.log(size) + 2) / np.maximum(total, 1e-12)
    result, todo = np.zeros((sets, size), np.uint64), total > 0
    while todo.any():
        at = np.flatnonzero(todo[owner])
        dart, rank, slots, ranks, darts = seeds[at], np.zeros(len(at)), [], [], []
        while len(at):
            dart = mix(dart + _GOLDEN)
            rank = rank - np.log(((dart >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53)
            near = rank <= reach[owner[at]]
            at, dart, rank = at[near], dart[near], rank[near]
            place = mix(dart ^ _GOLDEN)
            hit = (place >> np.uint64(32)) * 2.0 ** -32 < part[at]
            slots.append(owner[at][hit] * size + ((place[hit] & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64))
            ranks.append(rank[hit])
            darts.append(dart[hit])
        slot, rank, dart = map(np.concatenate, (slots, ranks, darts))
        order = np.lexsort((rank, slot))
        first = order[np.flatnonzero(np.diff(slot[order], prepend=-1))]
        result.reshape(-1)[slot[first]] = dart[first]
        full = np.bincount(slot[first] // size, minlength=sets) == size
        todo &= ~full
        reach *= 2
    return result


def _bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        texts, out = [t or "" for t in batch], []
        for part in slices(texts):
            owner, keys, counts = shingles(texts[part])
            n = part.stop - part.start
            found = signatures(owner, keys, counts, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS))
            for k in range(ROWS):
                band = mix(band * _GOLDEN + found[:, :, k])
            some = np.bincount(owner, minlength=n) > 0
            out += [b if s else None for b, s in zip(band.view(np.int64), some)]
        yield pd.Series(out, dtype=object)


def _similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for a, b in batches:
        both, out = [x for pair in zip(a, b) for x in pair], []
        for k in range(0, len(both), 400):
            part = both[k:k + 400]
            owner, keys, counts = shingles(part)
            order = np.lexsort((keys, owner // 2))
            pair, keys, counts = owner[order] // 2, keys[order], counts[order]
            same = np.flatnonzero((np.diff(keys) == 0) & (np.diff(pair) == 0))
            shared = np.bincount(pair[same], np.minimum(counts[same], counts[same + 1]), len(part) // 2)
            out.append(shared / np.maximum(np.bincount(pair, counts, len(part) // 2) - shared, 1))
        yield pd.Series(np.concatenate(out) if out else np.zeros(0))


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of keys whose texts have at least ``threshold`` shingle similarity."""
    both = (pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a"))
    return saved(both.select("a", "b", F.pandas_udf(_similarity, "double")("text_a", "text_b").alias("similarity"))
                 .where(F.col("similarity") >= threshold).select("a", "b"), "similar")


def _weighted_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = list(batch["text"])
        for part in slices(texts):
            owner, keys, counts = shingles(texts[part])
            size = np.bincount(owner, counts, part.stop - part.start).astype(np.int64)
            rows = batch[["node", "top"]].iloc[part].iloc[owner]
            yield rows.assign(size=size[owner], shingle=keys.view(np.int64), weight=counts)


def rare_shingle_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of keys in ``texts`` (node, top, text), of different top,
    that can have at least ``threshold`` similarity. No such pair is left out.

    Shingles are ordered from rare to frequent. All that two texts share comes at
    or after the first shingle they share, so that one stands where enough of
    either text is still to come: ``threshold`` of the longer text, and more of
    the shorter one, whose every shingle counts for a larger part."""
    all_shingles = saved(texts.mapInPandas(
        _weighted_shingles, "node long, top long, size long, shingle long, weight long"), "open-shingles")
    shared = all_shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    onward = Window.partitionBy("node").orderBy(F.desc("texts"), "shingle").rowsBetween(Window.unboundedPreceding, 0)
    part = F.sum("weight").over(onward) / F.col("size") + 1e-9
    rare = saved(all_shingles.join(shared, "shingle").withColumn("part", part).where(F.col("part") >= threshold)
                 .select("shingle", "node", "top", "size", "part"), "rare-shingles")
    short = rare.where(F.col("part") >= 2 * threshold / (1 + threshold)).alias("s")
    return (short.join(rare.alias("l"), "shingle")
            .where((F.col("s.size") <= F.col("l.size"))
                   & (F.least(F.col("s.part") * F.col("s.size"), F.col("l.part") * F.col("l.size"))
                      >= threshold / (1 + threshold) * (F.col("s.size") + F.col("l.size")))
                   & (F.col("s.top") != F.col("l.top")))
            .select(F.least("s.node", "l.node").alias("a"), F.greatest("s.node", "l.node").alias("b")).distinct())


def similar_groups(docs: DataFrame, threshold: float = 0.8, broadcast_keys: int = 2_000_000) -> DataFrame:
    """(node, top) for each text with a different text of at least ``threshold``
    shingle similarity: its key and the smallest key of its group.

    In each round one text of every band is compared with those of other groups
    in the band and then leaves it. First comes the text that shares most with
    others, which joins most of a group at once; later one of the smallest group.
    Bands within one group are done. When a round joins nothing, the texts of all
    bands that are left are compared where :func:`rare_shingle_pairs` allows it.

    Only texts that share a band are compared. Up to ``broadcast_keys`` of their
    keys, eight bytes each, are sent to every executor to pick these texts where
    they are read; with more keys, all texts are shuffled once instead."""
    ship_package(docs.sparkSession)
    texts = docs.where("text is not null").select(text_key(F.col("text")).alias("node"), "text")
    bands = saved(texts.select("node", F.explode(F.pandas_udf(_bands, "array<long>")("text")).alias("band")), "bands")
    shared = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
    members = saved(bands.join(shared.where("low < high").select("band", "n"), "band").distinct(), "shared-bands")
    central = saved(members.groupBy("node").agg((-F.sum("n")).alias("order")), "shared-keys")
    needed = central.select("node")
    if central.count() <= broadcast_keys:
        needed = F.broadcast(needed)
    texts = saved(texts.join(needed, "node", "left_semi").dropDuplicates(["node"]), "shared-texts")
    members = members.join(central, "node").select("band", "node", "order", F.col("node").alias("top"))
    groups = None
    while True:
        members = saved(members, "members")
        first = (members.groupBy("band").agg(F.min(F.struct("order", "node", "top")).alias("first"),
                                             F.min("top").alias("low"), F.max("top").alias("high"))
                 .where("low < high").select("band", "first"))
        rest = saved(members.join(first, "band").where("node <> first.node"), "rest")
        pairs = rest.where("top <> first.top").select(
            F.least("node", "first.node").alias("a"), F.greatest("node", "first.node").alias("b")).distinct()
        found = _similar(pairs, texts, threshold)
        done = groups is not None and found.isEmpty()
        if done:
            several = rest.groupBy("band").agg(F.min("top").alias("low"), F.max("top").alias("high")).where("low < high")
            left = saved(rest.join(several.select("band"), "band", "left_semi").select("node", "top").distinct(), "open-keys")
            if left.isEmpty():
                return groups
            found = _similar(rare_shingle_pairs(texts.join(left, "node"), threshold), texts, threshold)
        links = found if groups is None else found.union(groups.select("top", "node"))
        groups = components(links)
        if done:
            return groups
        sizes = groups.groupBy("top").agg(F.count("*").alias("order"))
        members = (rest.select("band", "node").join(groups.join(sizes, "top"), "node", "left")
                   .select("band", "node", F.coalesce("order", F.lit(0)).alias("order"), F.coalesce("top", "node").alias("top")))


def components(links: DataFrame) -> DataFrame:
    """(node, top): the smallest node of each linked node's component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then itself and its smaller ones, to its smallest neighbour.
    """
    def regroup(edges: DataFrame, smaller: bool) -> DataFrame:
        if smaller:
            near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        else:
            near = edges.select("a", "b").union(edges.select("b", "a")).toDF("u", "v")
        top = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("top"))
        handed = near.join(top, "u")
        moved = handed.where("v <> top" if smaller else "v > u").select(F.col("top").alias("a"), F.col("v").alias("b"))
        return (moved.union(top.where("u <> top").select("top", "u")) if smaller else moved).distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before, now = None, state(links)
    while before != now:
        links = saved(regroup(regroup(links, smaller=False), smaller=True), "components")
        before, now = now, state(links)
    return links.select(F.col("b").alias("node"), F.col("a").alias("top"))


def _placed(docs: DataFrame, threshold: float) -> DataFrame:
    """(doc_id, node, no_text, top) for each row of ``docs``: its text's key and group."""
    tops = similar_groups(docs, threshold)
    rows = docs.select("doc_id", text_key(F.col("text")).alias("node"), F.col("text").isNull().alias("no_text"))
    return saved(rows.join(tops, "node", "left")
                 .select("doc_id", "node", "no_text", F.coalesce("top", "node").alias("top")), "placed")


def group_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, group_id) for each row of ``docs``: group_id is the smallest doc_id
    among the document's exact and near copies, itself included.

    Case does not count. Texts without a word are in a group only with equal
    texts. A null text is in a group of its own. A row without doc_id is grouped
    like any other but names no group unless no other row can.
    """
    placed = _placed(docs, threshold)
    names = placed.where("not no_text").groupBy("top").agg(F.min("doc_id").alias("group_id"))
    return (placed.where("not no_text").join(names, "top").select("doc_id", "group_id")
            .union(placed.where("no_text").select("doc_id", F.col("doc_id").alias("group_id"))))


def drop_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of each group of copies in ``docs``, that with the smallest doc_id.
    Different texts with equal doc_id are different documents. Of rows with equal
    doc_id and text one stays, also without a text. Rows without doc_id stay."""
    placed = (_placed(docs, threshold).where("doc_id is not null")
              .groupBy(F.struct(F.col("doc_id").alias("id"), F.col("node").alias("text")).alias("document"), "no_text", "top")
              .agg(F.count("*").alias("n")))
    texts = placed.where("not no_text")
    first = texts.groupBy("top").agg(F.min("document").alias("first"))
    copies = texts.join(first, "top").where("document <> first").select("document")
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    same = F.col("key").eqNullSafe(F.col("document"))
    kept = rows.join(copies, same, "left_anti")
    repeated = saved(placed.where("n > 1").select("document"), "repeated-documents")
    if not repeated.isEmpty():
        kept = kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["key"]))
    return kept.select("row.*")
