"""Repeated lines and strings, near copies and benchmark leaks against plain Python."""

import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from orbitflow.llm import contamination, near_copies, repeated_lines, substrings
from orbitflow.llm.suffixes import suffix_array

DOCS = "doc_id long, text string"


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(0)
    for _ in range(500):
        symbols = np.r_[rng.integers(1, rng.integers(2, 5), rng.integers(0, 40)), 0]
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


def test_repeated_strings_match_counting_all(spark):
    rng = random.Random(2)
    passages = ["".join(rng.choice("abcdef ") for _ in range(n)) for n in (300, 180, 170, 500, 161)]
    rows = [(900, None), (901, ""), (902, "é" * 200), (902, "é" * 200)]
    for k in range(100):
        parts = [rng.choice([rng.choice(passages), "".join(rng.choice("abc") for _ in range(60)), "ab" * rng.randint(0, 120)])
                 for _ in range(rng.randint(0, 4))]
        rows.append((k, "".join(parts)))
    length = 160
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    expected = []
    for (doc_id, _), text in zip(rows, data):
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone |= set(range(i, i + length))
        expected.append((doc_id, len(text), len(gone), sum(i - 1 not in gone for i in gone),
                         bytes(b for i, b in enumerate(text) if i not in gone)))
    docs = spark.createDataFrame(rows, DOCS)
    found = [(*r[:4], bytes(r.kept)) for r in substrings.remove_repeated_strings(docs, length).collect()]
    assert sorted(found) == sorted(expected)
    # A small crowd sends frequent passages through every width.
    texts = docs.selectExpr("xxhash64(doc_id, text) id", "encode(coalesce(text, ''), 'UTF-8') data")
    starts = lambda found: {(r[0], r[1] + k) for r in found.collect() for k in range(r[2])}
    assert starts(substrings.repeated_strings(texts, length, crowd=3)) == starts(substrings.repeated_strings(texts, length))


def test_repeated_lines_match_listing_all_runs(spark):
    rng = random.Random(1)
    words = 7
    rows = [(i, "\n".join(rng.choice(["a a", "b b b", "c", "d d d d", "", "e "]) for _ in range(rng.randint(0, 14))))
            for i in range(60)]
    first, gone = {}, {i: set() for i, _ in rows}
    for doc, text in rows:
        lines = [(i, x) for i, x in enumerate(text.split("\n")) if x.strip()]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(x for _, x in lines[a:b + 1])
                if sum(len(x.split()) for x in run) >= words:
                    origin = first.setdefault(run, (doc, a, b))
                    start = max(a, origin[2] + 1) if origin[0] == doc else a
                    if origin != (doc, a, b) and start <= b:
                        # Blank lines inside a run go with it.
                        from_line = lines[a][0] if origin[0] != doc else max(lines[a][0], lines[origin[2]][0] + 1)
                        gone[doc] |= set(range(from_line, lines[b][0] + 1))
    docs = spark.createDataFrame(rows + [(None, None), (99, None)], DOCS)
    found = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs, words).collect()}
    for doc, text in rows:
        assert found[doc] == "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone[doc]), doc
    assert found[99] is None and len(found) == 62
    assert repeated_lines.drop_repeated_lines(docs.where("false")).count() == 0


def test_darts_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    keys, weights = rng.integers(0, 2**62, 300).astype(np.uint64), rng.random(300) * 3 + 0.1
    other = weights * rng.choice([1, 0.5], 300)
    found = near_copies.signatures(np.repeat([0, 1], 300), np.r_[keys, keys], np.r_[weights, other], 2, 4096)
    assert abs((found[0] == found[1]).mean() - np.minimum(weights, other).sum() / np.maximum(weights, other).sum()) < 0.03


def test_near_copies(spark):
    rng = random.Random(4)
    base = [f"w{rng.randint(0, 10**6)}" for _ in range(200)]
    edited = base[:100] + ["changed"] + base[101:]
    far = base[:100] + [f"v{k}" for k in range(100)]
    rows = [(5, " ".join(base)), (3, " ".join(base).upper()), (4, " ".join(edited)), (1, " ".join(far)),
            (7, ""), (6, ""), (8, None), (9, None), (10, "one two"), (11, "one two"), (None, " ".join(base))]
    docs = spark.createDataFrame(rows, DOCS)
    found = dict(map(tuple, near_copies.group_near_copies(docs).collect()))
    assert found == {5: 3, 3: 3, 4: 3, 1: 1, 7: 6, 6: 6, 8: 8, 9: 9, 10: 10, 11: 10, None: 3}
    assert {r.doc_id for r in near_copies.drop_near_copies(docs).collect()} == {3, 1, 6, 8, 9, 10, None}
    assert near_copies.drop_near_copies(docs.where("false")).count() == 0


def plain_similar(texts, threshold=0.8):
    """Pairs of texts with at least ``threshold`` weighted shingle similarity, by counting all they share."""
    bags, holders, shared = [], {}, Counter()
    for i, text in enumerate(texts):
        words = text.lower().encode().split()
        bags.append(Counter(tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))))
        for shingle, n in bags[i].items():
            for j, m in holders.setdefault(shingle, []):
                shared[j, i] += min(n, m)
            holders[shingle].append((i, n))
    return {(i, j) for (i, j), n in shared.items() if n >= threshold * (bags[i].total() + bags[j].total() - n)}


def plain_groups(texts):
    top = list(range(len(texts)))
    for i, j in sorted(plain_similar(texts)):
        top = [min(top[i], top[j]) if t in (top[i], top[j]) else t for t in top]
    return top


def family_of_texts(rng, n):
    """Made-up texts that share most of a page, and of which only some are near copies."""
    page = [f"w{rng.randint(0, 10**6)}" for _ in range(150)]
    texts = []
    for k in range(n):
        own = list(rng.choice(texts).split()) if k % 3 == 2 else page[:]
        for _ in range(rng.randint(1, 4)):
            own[rng.randrange(len(own))] = f"v{rng.randint(0, 10**6)}"
        texts.append(" ".join(own + own[:7] * rng.choice([0, 0, 1, 6])))
    return texts


def test_rare_shingles_leave_out_no_similar_pair(spark):
    texts = family_of_texts(random.Random(8), 60) + ["", "one two", "one two three"]
    rows = spark.createDataFrame([(k, k, t) for k, t in enumerate(texts)], "node long, top long, text string")
    pairs = {tuple(r) for r in near_copies.rare_shingle_pairs(rows, 0.8).collect()}
    similar = plain_similar(texts)
    assert similar and similar <= pairs and len(pairs) < 60 * 59 / 2
    together = rows.withColumn("top", F.lit(1))
    assert near_copies.rare_shingle_pairs(together, 0.8).isEmpty()


def test_near_copy_groups_match_comparing_all_pairs(spark, odd):
    rng = random.Random(9)
    texts = [t for _ in range(6) for t in family_of_texts(rng, 25)]
    given = [r.text for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("text").distinct().collect() if r.text]
    for texts in (texts, given):
        docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
        found = dict(map(tuple, near_copies.group_near_copies(docs).collect()))
        assert [found[k] for k in range(len(texts))] == plain_groups(texts)


def test_near_copies_with_repeated_ids(spark):
    # Made-up texts.
    base, other = (" ".join(f"{c}{k}" for k in range(50)) for c in "ab")
    rows = [(3, base), (5, base), (5, other), (3, base), (7, None), (7, None), (None, "alone"), (None, "alone")]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(3, base), (5, other), (7, None), (None, "alone"), (None, "alone")], key=str)


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 102), (101, 102)]
    found = dict(map(tuple, near_copies.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 0 for k in range(1, 41)} | {101: 100, 102: 100}


def test_reworded_benchmark_items_are_found(spark):
    # Made-up questions.
    item = "A train from Oslo travels 60 km in 4 hours. How far does Mia get in 8 hours?"
    rows = [(1, "Well then. " + item.upper()), (2, item.replace("Oslo", "Rome").replace("60", "90").replace("Mia", "Bert")),
            (3, "A train from Oslo is late today."), (4, None), (5, ""), (6, item + " And more.")]
    items = spark.createDataFrame([(9, item), (8, "too short"), (7, None)], "item_id long, text string")
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.document.id: r for r in contamination.find_contamination(docs, items).collect()}
    assert set(found) == {1, 2, 6} and found[1].verbatim and found[6].verbatim and not found[2].verbatim
    assert {3, 4, 5} <= {r.doc_id for r in contamination.drop_contaminated(docs, items).collect()}
    assert contamination.drop_contaminated(docs, items.where("false")).count() == 6
    # One number of the item stands for two in the document.
    twice = "Add 5 apples to 5 pears and then 5 plums to 5 figs to get the sum"
    mixed = spark.createDataFrame([(1, "Add 1 apples to 2 pears and then 3 plums to 4 figs to get the sum")], DOCS)
    assert contamination.find_contamination(mixed, spark.createDataFrame([(1, twice)], "item_id long, text string")).isEmpty()


def test_benchmark_item_after_a_similar_question_is_found(spark):
    # Made-up questions.
    item = "Each day Tom pays Ann 3 dollars for lunch. After a week Ann gives Tom 3 dollars back."
    similar = "Each day Bob pays Eve 7 dollars for lunch. How much is that? "
    edited = item.replace("After a week", "After a long and rainy week")
    rows = [(1, similar + item), (2, similar * 9 + item + " " + similar), (3, similar * 9), (4, similar + edited)]
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    found = contamination.find_contamination(spark.createDataFrame(rows, DOCS), items, 0.7).collect()
    assert {r.document.id: r.verbatim for r in found} == {1: True, 2: True, 4: True}
    found = contamination.find_contamination(spark.createDataFrame(rows, DOCS), items).collect()
    assert {1, 2} == {r.document.id for r in found if r.share == 1.0}


def test_benchmark_item_in_another_case_is_found(spark):
    # Made-up questions.
    item = "On the 4th day a train from Oslo travels 60 km to Rome. How far does Mia get in 8 hours?"
    forms = [item, item.lower(), item.upper(), item.title()]
    docs = spark.createDataFrame(list(enumerate(forms)), DOCS)
    items = spark.createDataFrame(list(enumerate(forms)), "item_id long, text string")
    found = contamination.find_contamination(docs, items).collect()
    assert {(r.document.id, r.item_id) for r in found if r.verbatim and r.share == 1.0} == {(d, i) for d in range(4) for i in range(4)}


def test_benchmark_item_all_over_a_long_text(spark):
    """Every window of the text meets the benchmark; none may carry the whole text along."""
    item = "the train from Lyon to Paris leaves at 12 and carries 300 people over 400 km of track"
    docs = spark.createDataFrame([(0, " ".join([item] * 1200))], DOCS)
    found = contamination.find_contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.document.id, r.item_id, r.share, r.verbatim) for r in found] == [(0, 7, 1.0, True)]
