"""Exact duplicates by sorting whole texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesift.session import stored

# Leading characters by which texts are ranged; the splitters drawn from them stay small.
HEAD_CHARS = 32
# A run of white space that is not a single space already.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def even_space(text: Column | str) -> Column:
    """The text with every run of ASCII white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find documents whose texts are equal up to white space.

    Texts are range-partitioned by sampled splitters and sorted, by their first characters and a
    hash of the whole, which puts equals side by side, where the whole texts are compared. Texts
    with more copies than an average partition holds rows are split over several runs by id
    first; runs of one text are compared again by their first rows, so no task gets all copies.

    Returns the id, ``keep_id`` (smallest id of the equal texts), ``group_size``, ``kept`` (true
    for one row of each group, that with the smallest id) and ``text_sha256`` of the normalised
    text. NULL counts as empty. A row without an id is kept only if no equal text has one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), even_space(text_col).alias("body"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = stored(texts.groupBy(F.xxhash64("body").alias("body_hash")).agg(F.count("*").alias("copies")),
                    "text-counts")
    # At most one text per partition can have more copies than this, which bounds the broadcast.
    fair = max(1000, (counts.agg(F.sum("copies")).first()[0] or 0) // partitions)
    common = counts.where(F.col("copies") > fair)
    runs = (
        texts.withColumn("body_hash", F.xxhash64("body")).join(F.broadcast(common), "body_hash", "left")
        .withColumn("run", F.when(F.col("copies").isNull(), 0).otherwise(
            1 + F.pmod(F.xxhash64("id"), F.ceil(F.col("copies") / fair))))
        .select("id", "body", "run", "body_hash", F.substring("body", 1, HEAD_CHARS).alias("head"))
        .repartitionByRange("head", "body_hash", "run"))
    equal = Window.partitionBy("head", "body_hash", "run", "body")
    ordered = equal.orderBy(F.asc_nulls_last("id"))
    found = stored(runs.select(
        "id", F.sha2("body", 256).alias("text_sha256"), F.min("id").over(equal).alias("run_keep"),
        F.count("*").over(equal).alias("run_size"), (F.row_number().over(ordered) == 1).alias("first"),
        F.when((F.col("run") > 0) & (F.row_number().over(ordered) == 1), F.col("body")).alias("run_text"),
    ), "text-runs")
    split = found.where(F.col("run_text").isNotNull()).groupBy("run_text").agg(
        F.first("text_sha256").alias("text_sha256"), F.min("run_keep").alias("all_keep"),
        F.sum("run_size").alias("all_size"))
    joined = found.join(F.broadcast(split.drop("run_text")), "text_sha256", "left")
    keep = F.coalesce("all_keep", "run_keep")
    return joined.select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("all_size", "run_size").alias("group_size"),
        (F.col("first") & F.coalesce(F.col("run_keep") == keep, F.lit(True))).alias("kept"),
        "text_sha256")
