"""Tables that follow from everything a stream has delivered, kept up to date by each micro-batch.

Every micro-batch is written into partitions named after it, so a repeated one replaces itself.
Keys are spread over buckets; the buckets that a micro-batch touches are then derived anew from all
their rows. The result never depends on the order of arrival, and a stop at any point is mended
when the stream repeats its last micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakesift.operators.ordered import sessions

BUCKETS = 64
# Rows that take no part in the derived table are kept here.
ASIDE = -1
ARRIVALS = "_arrivals"


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The checkpoint's own id: a new checkpoint counts its micro-batches from zero again."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def start_stream(rows: DataFrame, take: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Hand each micro-batch to ``take``; with ``available_now``, stop after all rows that are there."""
    writer = rows.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_derived_table(rows: DataFrame, table: str, checkpoint: str, key: str, derive: Callable[[DataFrame], DataFrame],
                        complete: Column | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to ``derive`` applied to all rows of the stream.

    ``derive`` works on whole keys and keeps the column ``key``. Rows that are not ``complete`` are set
    aside and can be read with :func:`read_set_aside`.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    placed = bucket if complete is None else F.when(complete, bucket).otherwise(ASIDE)
    store = f"{table.rstrip('/')}/{ARRIVALS}"

    def write(df: DataFrame, path: str, *parts: str) -> None:
        df.write.partitionBy(*parts).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)

    def take(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        name = f"{stream_id(spark, checkpoint)}-{number}"
        write(batch.withColumns({"_arrival": F.lit(name), "_bucket": placed}), store, "_arrival", "_bucket")
        arrived = spark.read.option("mergeSchema", "true").parquet(store)
        # At most BUCKETS numbers.
        touched = [r[0] for r in arrived.where((F.col("_arrival") == name) & (F.col("_bucket") != ASIDE))
                   .select("_bucket").distinct().collect()]
        rows_of = arrived.where(F.col("_bucket").isin(touched)).drop("_arrival", "_bucket")
        write(derive(rows_of).withColumn("_bucket", bucket), table, "_bucket")

    return start_stream(rows, take, checkpoint, available_now)


def read_derived_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table kept by :func:`start_derived_table`."""
    return spark.read.option("mergeSchema", "true").parquet(table).drop("_bucket")


def read_set_aside(spark: SparkSession, table: str) -> DataFrame:
    """The rows that the stream delivered but the table left out as incomplete."""
    return spark.read.option("mergeSchema", "true").parquet(f"{table.rstrip('/')}/{ARRIVALS}").where(
        F.col("_bucket") == ASIDE).drop("_arrival", "_bucket")


def start_event_sessions(events: DataFrame, table: str, checkpoint: str, gap: str = "6 HOURS",
                         available_now: bool = True) -> StreamingQuery:
    """Keep a table of user sessions: events of one user, each at most ``gap`` after the one before.

    Events that are equal in all columns count once. A late event may extend a session, join two or
    open its own. Events without user or time are set aside.
    """
    measures = [F.count("*").alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases")]
    return start_derived_table(
        events, table, checkpoint, "user_id", lambda rows: sessions(rows.distinct(), "user_id", "ts", gap, measures),
        F.col("user_id").isNotNull() & F.col("ts").isNotNull(), available_now)
