"""Prepares the documents of a folder for training a language model.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before
kept and the folder of input tables; all but the last return documents with unchanged columns.
``run`` applies them to the folder's documents and stores the result of each step, so a failure
repeats one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.llm import contamination, exact_duplicates, language, sentence_pieces, simhash
from lakesift.llm.jobs import piece_model
from lakesift.session import stored

ROW_ID = "_pipeline_row_id"


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """Add ROW_ID, which tells all rows apart and orders them like ``doc_id``.

    It is the document's id where every row has one of its own; otherwise rows are numbered in
    the order of their ids, those without one last.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count():
        ordered = docs.orderBy(F.asc_nulls_last("doc_id"))
        return stored(ordered.withColumn(ROW_ID, F.monotonically_increasing_id()), "numbered")
    return docs.withColumn(ROW_ID, F.col("doc_id"))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or unlike all known languages."""
    model = language.train_languages(docs)
    return docs.where(language.language("text", model)["accepted"])


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of documents with equal texts."""
    rows = _with_row_ids(docs)
    kept = exact_duplicates.exact_duplicates(rows, id_col=ROW_ID).where("kept").select(ROW_ID)
    return rows.join(kept, ROW_ID, "left_semi").drop(ROW_ID)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    rows = _with_row_ids(docs)
    groups = simhash.near_duplicates(rows, shingle_words=3, max_bits=3, id_col=ROW_ID)
    kept = groups.where(F.col(ROW_ID) == F.col("component_id")).select(ROW_ID)
    return rows.join(kept, ROW_ID, "left_semi").drop(ROW_ID)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a substantial part comes from the benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = _with_row_ids(docs)
    found = contamination.contamination(rows, items, id_col=ROW_ID).where("contaminated").select(ROW_ID)
    return rows.join(found, ROW_ID, "left_anti").drop(ROW_ID)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, the byte span of each token in the text, and the text decoded
    from the ids."""
    model = piece_model()
    tokens = docs.select("doc_id", "lang", "source", sentence_pieces.pieces("text", model).alias("pieces"))
    return tokens.select("doc_id", "lang", "source", "pieces.*",
                         sentence_pieces.decoded("pieces.ids", model).alias("decoded"))


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's documents through all steps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stored(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
