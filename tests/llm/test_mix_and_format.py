"""Mixing, chat formatting and token files."""

import os
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from orbitflow.llm import chat, mixture, token_files
from orbitflow.llm.tokens import Tokenizer
from orbitflow.session import work_dir


def tokenizer():
    return Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_targets_are_shared_until_none_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 500, "c": 0, "d": 300, "e": 40, None: 150}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixture.source_targets(rows, (5, 2, 1), 1.5, 2).collect()}
    weight, left, open_, expected = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1])), 1500.0, set(sizes), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if 2 * sizes[s] <= level * weight[s]}
        expected |= {s: 2.0 * sizes[s] for s in full} if full else {s: level * weight[s] for s in open_}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full if full else set()
    assert {k: round(v, 6) for k, v in found.items()} == {k: round(v, 6) for k, v in expected.items()}


def test_mix_meets_targets_and_is_repeatable(spark):
    rng = np.random.default_rng(1)
    rows = [(k, "w " * int(rng.integers(0, 60)), f"s{k % 4}" if k % 9 else None) for k in range(800)]
    docs = spark.createDataFrame(rows + [(900, None, "s1"), (3, rows[3][1], rows[3][2])], "doc_id long, text string, source string")
    docs = docs.withColumn("target", F.lit("clash"))
    mixed = mixture.mix_sources(docs)
    found = mixed.select("row.doc_id", "row.source", "row.target", "size", mixed["target"].alias("goal"), "copies").collect()
    taken, goal = defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        goal[r.source] = r.goal
    assert len(found) == 802 and all(abs(taken[s] - goal[s]) <= 30 for s in goal)
    again = mixture.mix_sources(docs.repartition(5)).select("row.doc_id", "copies").collect()
    assert sorted(map(tuple, again)) == sorted((r.doc_id, r.copies) for r in found)
    assert mixture.mix_sources(docs.where("false")).count() == 0


def test_likelier_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    mixed = mixture.mix_sources(docs, share=0.3, document_weight=F.when(F.col("doc_id") % 2 == 0, 3).otherwise(1))
    shares = {r[0]: r[1] for r in mixed.groupBy(F.col("row.doc_id") % 2).agg(F.avg("copies")).collect()}
    assert abs(shares[0] - 0.45) < 0.03 and abs(shares[1] - 0.15) < 0.03


def test_conversations_come_back_and_are_learned_once(spark):
    # Made-up turns, some with the template's own control strings.
    said = ["<|turn:user|>\n", "<|end|>\n", "\\", "\\<|", "<|>", "plain text " * 30, "", None, "a\nb"]
    rows = [(c, t, ["system", "user", "assistant"][min(t, 1 + t % 2)] if t else "system", said[(c + t) % len(said)])
            for c in range(4) for t in range(60)] + [(9, None, None, None), (9, 1, "assistant", "x"), (9, 1, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, tokenizer(), budget=400, history=120).collect()
    found, learned = defaultdict(list), defaultdict(list)
    for w in sorted(windows, key=lambda w: (w.conv_id, w.window)):
        turns_in = chat.read_turns(w.text)
        assert w.window == 0 or w.repeated > 0 and (w.conv_id == 9 or turns_in[0][0] == "system")
        assert len(tokenizer().encode(w.text)) <= 400
        found[w.conv_id] += turns_in[w.repeated:]
        learned[w.conv_id] += [chat.unescape(w.text[s.start:s.end]) for s in w.targets]
    assert len(windows) > 8
    for conv in (0, 1, 2, 3, 9):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert found[conv] == own and learned[conv] == [t for role, t in own if role == "assistant"]


def test_token_files_are_counted_across_blocks(spark):
    texts = [None, "", "one two three", "word " * 500, "", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    tokens, folder = tokenizer(), work_dir(spark, "token-test")
    order = token_files.write_token_files(docs, folder, tokens)
    for block in (1, 7, 1 << 20):
        counts = token_files.count_tokens(spark, folder, order, tokens.end, block=block)
        found = {r.doc_id: r.n_tokens for r in order.join(counts, ["file", "nth"]).collect()}
        assert found == {k: len(tokens.encode(t or "")) for k, t in enumerate(texts)}


def test_long_white_space_changes_no_tokens(monkeypatch):
    texts = ["a    b", "    ", "x \n\n\t  ", "  \u00a0 y z   1", "a b c", " \n" * 9 + "!"]
    ordinary = tokenizer()
    expected = [ordinary.encode(t) for t in texts]
    monkeypatch.setattr("orbitflow.llm.tokens.LONG_SPACE", 2)
    monkeypatch.setattr("orbitflow.llm.tokens._SPACES", re.compile(r"[\t-\r \xa0]{2,}"))
    assert [ordinary.encode(t) for t in texts] == expected
    monkeypatch.undo()
    for text in (" " * 10_000_000, "a" + "\n" * 10_000_000 + "b", "a" * 10_000_000, "!" * 10_000_000):
        ids = ordinary.encode(text)
        names = {i: b for b, i in ordinary.ranks.items()}
        assert b"".join(names[i] for i in ids) == text.encode()


def test_long_white_space_in_turns_and_files(spark):
    text = "a" + " " * 2_000_000 + "b"
    turns = spark.createDataFrame([(1, 0, "user", text)], "conv_id long, turn long, role string, text string")
    assert chat.read_turns(chat.format_conversations(turns, tokenizer()).first().text) == [("user", text)]
    assert chat.format_conversations(turns.where("false"), tokenizer()).count() == 0
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    for rows, n in ((docs, [len(tokenizer().encode(text))]), (docs.where("false"), [])):
        folder = work_dir(spark, "token-test")
        order = token_files.write_token_files(rows, folder, tokenizer())
        assert [r.n_tokens for r in token_files.count_tokens(spark, folder, order, tokenizer().end).collect()] == n
