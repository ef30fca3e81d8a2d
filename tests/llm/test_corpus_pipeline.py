"""The training mix, stage by stage, on documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ITEM = "A train from Oslo travels 60 km in 4 hours. How far does it get in 8 hours?"


def page(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "and", "river", "house", "walks", "under", "green", "there"]) + str(rng.randint(0, 999)) * (k % 3 == 0)
                    for k in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    passage = page(0)
    rows = [(1, page(1), "en", "a"), (2, page(1) + " end", "en", "b"),
            (3, passage + "\n" + page(3), "en", "a"), (4, page(4) + "\n" + passage, "en", "b"),
            (5, page(5) + " " + ITEM.replace("60", "90"), "en", "a"), (6, "12 34 !", "en", "a"), (7, None, None, None),
            (8, "", "en", None), (9, page(9), "en", None), (9, page(9), "en", None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({"n_chars": F.length("text"), "found": F.lit(1), "found_language": F.lit(2), "copy": F.lit(3)})
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        kept[name] = sorted(r.doc_id for r in docs.collect())
        if name != "mixture":
            assert docs.columns == columns
        if name == "repeated lines":
            texts = {r.doc_id: r.text for r in docs.collect()}
            assert texts[3] == page(0) + "\n" + page(3) and texts[4] == page(4)
    assert kept["language"] == [1, 2, 3, 4, 5, 9, 9]
    assert kept["repeated lines"] == [1, 2, 3, 4, 5, 9, 9]  # a repeated row is one document, not a copy of lines
    assert kept["near copies"] == [1, 3, 4, 5, 9]
    assert kept["benchmark"] == [1, 3, 4, 9]
    assert set(kept["mixture"]) <= {1, 3, 4, 9} and sorted(docs.columns) == sorted(columns)


def test_an_empty_table_gives_an_empty_mix(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
