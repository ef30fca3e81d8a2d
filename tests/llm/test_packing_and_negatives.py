"""Packing, hard negatives and source divergence against plain versions."""

import os
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from orbitflow.llm import divergence, negatives, packing, queries
from orbitflow.session import saved


def sequences_one_by_one(lengths, capacity):
    """How full each sequence is if each starts with the longest piece and takes the best of all subsets."""
    left, out = sorted(lengths, reverse=True), []
    while left:
        first, *rest = left
        subsets = [c for n in range(len(rest) + 1) for c in combinations(rest, n) if sum(c) <= capacity - first]
        out.append(first + max(map(sum, subsets)))
        best = dict(Counter(n for n in packing.fullest(dict(sorted(Counter(rest).items(), reverse=True)), capacity - first)))
        assert first + sum(n * k for (n, k) in best) == out[-1]
        left = sorted((Counter(left) - Counter([first]) - Counter({n: k for n, k in best})).elements(), reverse=True)
    return out


def test_sequences_are_filled_as_by_trying_all_subsets():
    rng = np.random.default_rng(2)
    for _ in range(60):
        lengths = rng.integers(1, 21, rng.integers(1, 11)).tolist()
        plan = packing.fill_sequences(dict(Counter(lengths)), 20)
        full = [sum(n * k for n, k in pieces) for times, pieces in plan for _ in range(times)]
        assert sorted(full) == sorted(sequences_one_by_one(lengths, 20))
        assert Counter(n for times, pieces in plan for n, k in pieces for _ in range(times * k)) == Counter(lengths)


def test_packed_pieces_hold_all_tokens(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = [None, "", "one Two  three's, A.b. c!? (d). \".\" É. 5.", "word " * 100, "a\x1cb c <|endoftext|>. \0 x\0y\0", "x" * 90_000, "é́ ́Σας", "word " * 100, "q " * 63]
    docs = spark.createDataFrame([(k % 7, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    packed = packing.pack(saved(packing.tokenized_pieces(docs, packing.WordVocabulary(path), 64), "pieces"), 64).collect()
    expected = [(k % 7, plain.encode(t or "", add_special_tokens=False).ids + [1]) for k, t in enumerate(texts)]
    wanted = Counter((d, k // 64, k, len(ids[k:k + 64]), np.array(ids[k:k + 64], "<u4").tobytes()) for d, ids in expected for k in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in packed) == wanted
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(r.length for r in packed) // 64) + 1
    nothing = saved(packing.tokenized_pieces(docs.where("false"), packing.WordVocabulary(path), 64), "pieces")
    assert packing.pack(nothing, 64).count() == 0


def test_packing_documents_wastes_little(spark, sf001):
    packed = queries.packed_sequences(spark, sf001).agg(F.countDistinct("sequence_id"), F.sum("length")).first()
    assert packed[0] <= -(-packed[1] // 4096) + 1
    empty = [r.ids_crc32 for r in queries.packed_sequences(spark, sf001).where("length = 1").collect()]
    assert set(empty) <= {crc32(b"\1\0\0\0")}


def test_products_are_exact():
    rng = np.random.default_rng(4)
    for top, dims in ((80, 64), (3000, 200), (1 << 22, 10)):
        a, b = rng.integers(-top, top, (7, dims)), rng.integers(-top, top, (9, dims))
        b[0] = a[0]
        exact = a.astype(object) @ b.T.astype(object)
        bound = int(max((a.astype(object) ** 2).sum(axis=1).max(), (b.astype(object) ** 2).sum(axis=1).max()))
        assert (negatives.products(a.astype(float), b.astype(float), negatives.primes_for(bound)) == exact).all()


def plain_negatives(rows):
    out = set()
    for a, label, v in rows:
        if a % 5 == 0:
            score = {i: (int(np.dot(v, w)), own) for i, own, w in rows}
            order = sorted(score, key=lambda i: (-score[i][0], i))
            for p in [i for i in order if i != a and score[i][1] == label][:5]:
                s = score[p][0]
                hard = [i for i in order if score[i][1] != label and 50 * s <= 100 * score[i][0] <= 95 * s][:3]
                out |= {(a, p, k, i, s, score[i][0]) for k, i in enumerate(hard, 1)}
    return out


def test_negatives_match_comparing_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [(k, int(rng.integers(0, 3)), [float(x) for x in rng.integers(-3, 6, 5)]) for k in range(300)]
    rows += [(400 + k, 1, [2.0, 2.0, 1.0, 0.0, 3.0]) for k in range(40)] + [(500, 0, [4.0, 1.0])]
    odd = [(None, 1, [1.0]), (600, None, [1.0]), (601, 1, None), (605, 1, [None]), (610, 1, [float("nan")]), (615, 1, [float("inf")])]
    vectors = spark.createDataFrame(rows + odd + rows[:50], "vec_id long, label int, embedding array<float>").withColumn("score", F.lit("x"))
    known = [(i, label, np.array(v + [0.0] * (5 - len(v)))) for i, label, v in rows]
    for block in (1 << 15, 50):
        monkeypatch.setattr(negatives, "BLOCK", block)
        found = negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0, scale=1).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_negatives(known)
    assert negatives.mine_hard_negatives(vectors.where("false"), F.lit(True)).count() == 0
    assert negatives.mine_hard_negatives(vectors, F.lit(False)).count() == 0


def test_divergence_matches_sql(spark, odd, monkeypatch):
    import duckdb
    with open(os.path.join(os.path.dirname(divergence.__file__), "source_divergence.sql")) as file:
        sql = file.read()
    rng = np.random.default_rng(8)
    words = ["a", "B", "b", "eightchr", "ninechars", "Sixteencharsword", "seventeencharword", "SEVENTEENCHARWORD", "é", "日本語の長い単語", "z" * 300]
    made_up = [(" -".join(rng.choice(words, 12)), ["x", None][k % 2], f"s{k % 5}" if k % 7 else None) for k in range(400)]
    made_up += [(None, "x", "empty"), ("", "no words", "p"), ("1 2", "no words", "q"), ("q\x00r", None, "s1"), ("b" * 200_000, "x", "s1")]
    small = spark.createDataFrame(made_up, "text string, lang string, source string").withColumn("n", F.lit(1)).repartition(3)
    monkeypatch.setattr(divergence, "CHUNK_CELLS", 20)
    for docs in (small, spark.read.parquet(os.path.join(odd, "documents.parquet"))):
        con = duckdb.connect()
        con.register("documents", docs.select("text", "lang", "source").toArrow())
        expected = con.execute(sql).fetchall()
        assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == sorted(expected)
    assert divergence.source_divergence(small.where("false")).count() == 0
