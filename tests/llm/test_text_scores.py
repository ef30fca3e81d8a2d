"""Language, toxicity and repetition rules on small made-up texts."""

import functools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbitflow.llm import language, queries, repetition, toxicity
from orbitflow.llm.batches import hashed_words

PIECES = ["▁the", "▁", "the", "der", "d", "e", "r", "t", "h", "a", "n", "an", "ab"]


def test_word_probability_sums_all_cuts():
    rng = np.random.default_rng(3)
    probs = rng.random((len(PIECES) + 1, 2))
    model = language.LanguageModel(language.Pieces(PIECES), ["x", "y"], probs)

    @functools.cache
    def by_hand(text, k):
        if not text:
            return 1.0
        total = 0.0
        for n in range(1, len(text) + 1):
            if text[:n] in PIECES:
                total += probs[PIECES.index(text[:n]), k] * by_hand(text[n:], k)
            elif n == 1:
                total += probs[-1, k] * by_hand(text[1:], k)
        return total

    words = ["the", "thander", "zab", "a", "ß", "thander" * 3 + "ab", "thander" * 3 + "abc", "derthean" * 13]
    expected = [[np.log(by_hand("▁" + w, k)) for k in (0, 1)] for w in words]
    np.testing.assert_allclose(model.word_scores(words), expected)
    # Far below the smallest float, a word twice as long is still about twice as unlikely.
    once, twice = model.word_scores(["derthean" * 5_000, "derthean" * 10_000])
    np.testing.assert_allclose(twice, 2 * once, rtol=1e-3)


def test_language_of_odd_rows(spark):
    rows = [("the hen and the hat are there", "en")] * 3 + [("der hund und der hut sind da", "de")] * 3
    model = language.fit(spark.createDataFrame(rows + [(None, "en"), ("x", None)], "text string, lang string"),
                         language.public_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    asked = spark.createDataFrame([(1, "the hat", 9), (2, "der hut", 9), (3, None, 9), (4, "", 9), (5, "12 !?", 9),
                                   (6, "hat " * 20000, 9)], "doc_id long, text string, score int").withColumn("found", F.lit(7))
    found = {r.doc_id: r for r in language.with_language(asked, model).collect()}
    assert {r.found for r in found.values()} == {7}
    assert [found[k].lang_pred for k in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert found[3].score == 0 and 0.5 < found[1].score <= 1
    nothing = language.fit(asked.where("false").withColumn("lang", F.lit("en")), PIECES)
    assert {r.lang_pred for r in language.with_language(asked, nothing).collect()} == {"und"}


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))


def test_language_held_out_accuracy(spark, data_root, documents):
    found = queries.document_languages(spark, os.path.join(data_root, "sf0.1")).where("held_out")
    right = found.join(documents, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_toxicity_finds_misspelled_insults(spark):
    # Made-up sentences; the insults stand for toxic text.
    rng = np.random.default_rng(5)
    plain = ["meadow", "river", "cloud", "paper", "window", "garden", "silver", "morning", "letter", "bridge"]
    rows = []
    for k in range(300):
        words = list(rng.choice(plain, 60))
        if k % 2:
            words[int(rng.integers(60))] = str(rng.choice(["idiot", "stupid", "moron"]))
        rows.append((k, " ".join(words), k % 2))
    rows = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(rows, rows, rare=1)  # there are only a few words
    asked = [(1, "paper river idiiot window cloud garden"), (2, "paper river letter window cloud garden"), (3, None), (4, "")]
    found = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(
        spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert found[1] > 0.5 > found[2] and found[3] == found[4] == 0


def test_toxicity_learns_from_both_classes_whatever_repeats(spark):
    # Made-up texts: thousands of copies of one toxic text, and toxic rows without words.
    rows = [(k, "you idiot " * 5, 1) for k in range(3000)] + [(k, f"river w{k} meadow", 0) for k in range(3000, 3400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    sample = toxicity.labelled_sample(docs, docs, 300)
    assert sample.groupby("toxic").size().to_dict() == {0: 300, 1: 300}
    assert set(sample["doc_id"]) <= set(range(3400)) and sample["doc_id"].is_unique
    few = docs.withColumn("text", F.when((F.col("toxic") == 0) | (F.col("doc_id") == 7), F.col("text")))
    assert toxicity.labelled_sample(few, docs, 20).groupby("toxic").size().to_dict() == {0: 20, 1: 1}
    model = toxicity.fit(docs.withColumn("toxicity", F.lit("x")), docs, rare=1)
    found = toxicity.with_toxicity(docs.where("doc_id in (0, 3001)").withColumn("toxicity", F.lit("x")), model)
    assert {r.doc_id: r.toxicity > 0.5 for r in found.collect()} == {0: True, 3001: False}
    nothing = toxicity.fit(docs.where("false"), docs.where("false"))
    assert max(r.toxicity for r in toxicity.with_toxicity(docs.limit(3), nothing).collect()) < 1e-9


def test_longest_repeats_match_comparing_all_pairs():
    rng = np.random.default_rng(0)
    for _ in range(100):
        texts = [" ".join(rng.choice(list("abc"), rng.integers(0, 25))) for _ in range(3)]
        words, counts = hashed_words([t.encode() for t in texts])
        expected = []
        for words_of_text in map(str.split, texts):
            n = len(words_of_text)
            for i in range(n):
                longest = 0
                for j in set(range(n)) - {i}:
                    k = 0
                    while max(i, j) + k < n and words_of_text[i + k] == words_of_text[j + k]:
                        k += 1
                    longest = max(longest, k)
                expected.append(longest)
        assert repetition.longest_repeats(words, np.repeat(np.arange(3), counts)).tolist() == expected


def test_repetition_rules(spark):
    varied = " ".join(f"w{k}" for k in range(300))
    passage = " ".join(f"p{k}" for k in range(60))
    texts = [None, "", varied, "a b " * 40, f"{varied}\n{passage}\n{passage}\n{passage}\n{passage}", "x\n\nx\n#* y", "a b c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "kept int, text string")
    found = repetition.with_repetition(rows.withColumnRenamed("kept", "id").withColumn("found", F.lit(7))).orderBy("id").collect()
    assert {r.found for r in found} == {7}
    assert [r.kept for r in found] == [False, False, True, False, False, False, False]
    assert [r.base_failed for r in found] == [True, True, False, True, False, True, True]
    assert (found[4].n_words, found[4].n_repeat_words, found[4].longest_repeat, found[4].n_dup_lines) == (540, 240, 180, 3)
    assert (found[5].word_chars, found[5].n_symbols, found[5].n_dup_lines) == (5, 2, 1)
    assert found[6].n_words == 2
    assert repetition.with_repetition(rows.where("false")).count() == 0
