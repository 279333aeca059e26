"""Histories that grow by landing batches: from which batch until which a key's values held.

A history table is a folder of periods in buckets of keys. Beside them it keeps one version per key
and batch, the newest row landed there, so a late batch finds what the periods alone no longer tell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesift.operators.batches import BATCH_COLUMN

BUCKETS = 64
BUCKET = "_bucket"
VERSIONS_FOLDER = "_versions"


def _newest(rows: DataFrame, key: str) -> DataFrame:
    """One row per key and batch: the greatest ``version``. Any part of the rows can be reduced first."""
    return rows.groupBy(BUCKET, key, BATCH_COLUMN).agg(F.max("version").alias("version"))


def _periods(versions: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Successive versions with equal tracked values as one period."""
    in_order = Window.partitionBy(BUCKET, key).orderBy(BATCH_COLUMN)
    now = versions.select(BUCKET, key, BATCH_COLUMN, F.struct(*[f"version.{c}" for c in tracked]).alias("now"))
    before = F.lag("now").over(in_order)
    opened = now.withColumn("same", before.isNotNull() & before.eqNullSafe(F.col("now"))).where("not same")
    end = F.lead(BATCH_COLUMN).over(in_order)
    return opened.select(BUCKET, key, F.col(BATCH_COLUMN).alias("start_batch_id"), end.alias("end_batch_id"),
                         end.isNull().alias("current_indicator"), "now.*")


def extend_history(rows: DataFrame, table: str, key: str, tracked: Sequence[str],
                   recency: str = "record_created_timestamp") -> DataFrame:
    """Take landed rows of one or more batches into the history at ``table`` and return its periods.

    Only buckets that hold a key of ``rows`` are written again. Versions are only ever added and the
    greatest counts, so batches may come in any order, in parts or twice, and repeating a call that
    was cut short mends the table. One writer at a time.
    """
    spark, base = rows.sparkSession, table.rstrip("/")
    store = f"{base}/{VERSIONS_FOLDER}"
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    landed = _newest(rows.select(bucket.alias(BUCKET), key, BATCH_COLUMN, F.struct(recency, *tracked).alias("version")), key)
    # The rebalance hint gives each bucket few files, however many tasks there are.
    landed.hint("rebalance", BUCKET).write.mode("append").partitionBy(BUCKET).parquet(store)
    # At most BUCKETS numbers.
    touched = [r[0] for r in rows.select(bucket.alias(BUCKET)).distinct().collect()]
    versions = spark.read.schema(landed.schema).parquet(store).where(F.col(BUCKET).isin(touched))
    periods = _periods(_newest(versions, key), key, tracked)
    (periods.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(base))
    return spark.read.schema(periods.schema).parquet(base).drop(BUCKET)
