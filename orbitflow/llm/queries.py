"""The operators applied to a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitflow.llm import (chat, contamination, divergence, language, mixture, near_copies, negatives, packing,
                           repeated_lines, repetition, substrings, token_files, toxicity)
from orbitflow.llm.tokens import Tokenizer
from orbitflow.session import read_table, saved, ship_package, work_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Every fifth document, by a checksum of its id, is kept from training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def language_model(documents: DataFrame) -> language.LanguageModel:
    return language.fit(documents.where(~held_out()),
                        language.public_pieces(tokenizer_file("piece_bpe_32k.model")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = read_table(spark, folder, "documents")
    found = language.with_language(documents.select("doc_id", "text"), language_model(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether to keep it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return repetition.with_repetition(documents).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out())
    model = toxicity.fit(documents, labels)
    return (toxicity.with_toxicity(documents, model)
            .select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents whose language can be told: they have a letter, and one
    language is likelier than all others together."""
    ship_package(documents.sparkSession)
    judged = documents.select(F.struct("*").alias("row"),
                              language.language_of(F.col("text"), language_model(documents)).alias("found"))
    return judged.where("found.score >= 0.5").select("row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's target."""
    mixed = mixture.mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    found = contamination.find_contamination(read_table(spark, folder, "documents").select("doc_id", "text"),
                                             read_table(spark, folder, "benchmark"))
    return found.select("document.id", "item_id", "share", "verbatim").withColumnRenamed("id", "doc_id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of repeated runs of lines."""
    return repeated_lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of exact and near copies of every document, named by its smallest doc_id."""
    return near_copies.group_near_copies(read_table(spark, folder, "documents").select("doc_id", "text"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Checksums of what formatting keeps of every conversation, read back from the formatted text."""
    windows = saved(chat.format_conversations(conversations, Tokenizer(tokenizer_file("byte_bpe_50k.tiktoken"))), "chat")
    return chat.digests(windows)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, counted in flat token files written from the texts."""
    tokenizer, files = Tokenizer(tokenizer_file("byte_bpe_50k.tiktoken")), work_dir(spark, "tokens")
    order = token_files.write_token_files(read_table(spark, folder, "documents"), files, tokenizer)
    counts = token_files.count_tokens(spark, files, order, tokenizer.end)
    return order.join(counts, ["file", "nth"]).select("doc_id", "file", "start", "n_tokens")


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    kept = substrings.remove_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in the words they use."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in token sequences of 4096 ids."""
    vocabulary = packing.WordVocabulary(tokenizer_file("word_bpe_49k.json"))
    pieces = packing.tokenized_pieces(read_table(spark, folder, "documents"), vocabulary, 4096)
    digests = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return packing.pack(saved(digests, "pieces"), 4096)


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth vector."""
    return negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
