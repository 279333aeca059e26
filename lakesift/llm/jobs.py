"""The corpus operations applied to the tables of a folder, each with its production settings.

Every job takes the session and the folder of ``<table>.parquet`` and returns one row per row of
the table it works on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.llm import (contamination, exact_duplicates, language, minhash, quality, repeats, sentence_pieces,
                          shards, simhash, token_counts, web_pages)
from lakesift.llm.texts import held_out

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model(folder: str | None = None) -> str:
    """Path of the SentencePiece model in a folder of tokenizers, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shuffled shards."""
    return shards.shard_documents(_table(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    return repeats.remove_repeats(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return sentence_pieces.round_trip_digests(_table(spark, folder, "documents"), piece_model())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return web_pages.extract_main_text(_table(spark, folder, "pages"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = _table(spark, folder, "documents")
    model = language.train_languages(docs.where(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language.language("text", model).alias("r"))
    return found.select("doc_id", "held_out", "r.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), piece_model())


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def document_shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the first of those that share most of its word shingles."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)
