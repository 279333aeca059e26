"""Current rows of a history, and exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesift.operators.batches import BATCH_COLUMN
from lakesift.session import stored

RECENCY = (BATCH_COLUMN, "record_created_timestamp")


def newest_rows(df: DataFrame, key: str, recency: Sequence[str] = RECENCY) -> DataFrame:
    """The newest row of every ``key``, columns as in ``df``.

    Rows are ranked by the ``recency`` columns and then by all others in the frame's order, NULL
    lowest, so the choice never depends on how rows are spread over files. It is a plain maximum:
    a key with very many rows shrinks to one row per task before the shuffle, and applying it to
    its own result together with more rows gives the newest of all.
    """
    order = [*recency, *[c for c in df.columns if c not in recency and c != key]]
    newest = df.groupBy(key).agg(F.max(F.struct(*[F.col(f"`{c}`") for c in order])).alias("newest"))
    return newest.select(*[F.col(f"`{key}`") if c == key else F.col(f"newest.`{c}`") for c in df.columns])


def exact_medians(df: DataFrame, groups: Sequence[str], value: str, out: str) -> DataFrame:
    """Exact median of ``value`` per group: the middle value or the mean of the two middle ones.

    NULL values do not count; a group without any other has no row. Equal values are counted
    first, then sorted over all tasks, so a group that holds most rows is never gathered in one
    place: each task numbers its own stretch of values, offset by the counts of those before.
    """
    keys = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(
        F.count("*").alias("copies"))
    stretches = stored(counts.repartitionByRange(*keys, "value").withColumn("stretch", F.spark_partition_id()),
                       "sorted-values")
    whole = Window.partitionBy(*keys)
    offsets = stretches.groupBy(*keys, "stretch").agg(F.sum("copies").alias("own")).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("stretch").alias("_stretch"),
        F.sum("own").over(whole).alias("total"),
        (F.sum("own").over(whole.orderBy("stretch")) - F.col("own")).alias("before"))
    same = F.col("stretch") == F.col("_stretch")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    last = F.col("before") + F.sum("copies").over(Window.partitionBy(*keys, "stretch").orderBy("value"))
    ranked = stretches.join(offsets, same).withColumn("last", last)
    holds = lambda rank: F.max(F.when((F.col("last") - F.col("copies") < rank) & (F.col("last") >= rank), F.col("value")))
    return ranked.groupBy(*keys).agg(
        ((holds(F.floor((F.col("total") + 1) / 2)) + holds(F.floor(F.col("total") / 2) + 1)) / 2).alias(out))
