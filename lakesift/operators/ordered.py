"""Looking back along ordered rows: values carried forward, as-of joins and sessions.

A window over a key gathers all rows of the key in one task. Here rows are sorted over range
partitions instead, so a key with very many rows lies in several neighbouring stretches. Each
stretch looks back on its own, and only the last value before it is handed over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesift.session import stored

STRETCH = "_stretch"


def in_stretches(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Sort rows by key and order over range partitions, numbered in the column ``_stretch``."""
    return stored(df.repartitionByRange(key, *order).withColumn(STRETCH, F.spark_partition_id()), "stretches")


def carry_forward(rows: DataFrame, key: str, order: Sequence[str], value: Column, out: str,
                  with_own: bool = True) -> DataFrame:
    """Add the last non-NULL ``value`` of the key's rows up to each row of :func:`in_stretches`.

    The row's own value counts only ``with_own``. NULL keys are one key. Only the first key of a
    stretch can have begun before it, so at most one value per stretch is broadcast.
    """
    rows = rows.withColumn("_value", value)
    within = Window.partitionBy(STRETCH, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
    known = F.col("_value").isNotNull()
    last = rows.groupBy(F.col(key).alias("_key"), F.col(STRETCH).alias("_at")).agg(
        F.max_by("_value", F.when(known, F.struct(*order))).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    handed = last.withColumn("_handed", F.last("_last", ignorenulls=True).over(earlier)).where(
        "_handed is not null").select("_key", "_at", "_handed")
    found = rows.withColumn("_found", F.last("_value", ignorenulls=True).over(within))
    same = (F.col(STRETCH) == F.col("_at")) & F.col(key).eqNullSafe(F.col("_key"))
    return found.join(F.broadcast(handed), same, "left").withColumn(out, F.coalesce("_found", "_handed")).drop(
        "_value", "_found", "_key", "_at", "_handed")


def as_of_join(asks: DataFrame, facts: DataFrame, key: str, time: str, values: Sequence[str], time_out: str) -> DataFrame:
    """Give each row of ``asks`` the key's newest fact that is not newer than the row.

    Among facts of one time the greatest ``values`` win, compared in order. Adds ``values`` and the
    fact's time as ``time_out``, NULL without a fact; rows without key or time have none. No row of
    ``asks`` is lost or repeated.
    """
    newest = facts.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(
        F.max(F.struct(*values)).alias("_fact"))
    none = F.lit(None).cast(newest.schema["_fact"].dataType)
    rows = asks.select(key, time, F.struct(*asks.columns).alias("_row"), none.alias("_fact"), F.lit(1).alias("_asks")).unionByName(
        newest.select(key, time, F.lit(None).cast(asks.select(F.struct(*asks.columns).alias("r")).schema["r"].dataType).alias("_row"),
                      "_fact", F.lit(0).alias("_asks")))
    order = [time, "_asks"]
    fact = F.when(F.col("_asks") == 0, F.struct("_fact", F.col(time).alias("_time")))
    found = carry_forward(in_stretches(rows, key, order), key, order, fact, "_known").where("_asks = 1")
    return found.select("_row.*", *[F.col(f"_known._fact.{v}").alias(v) for v in values], F.col("_known._time").alias(time_out))


def sessions(events: DataFrame, key: str, time: str, gap: str, measures: Sequence[Column]) -> DataFrame:
    """Longest runs of a key's events that follow each other within ``gap`` (an SQL interval).

    Returns the key, ``session_start``, ``session_end`` and the measures. Events without key or time
    belong to no session.
    """
    rows = in_stretches(events.where(F.col(key).isNotNull() & F.col(time).isNotNull()), key, [time])
    rows = carry_forward(rows, key, [time], F.col(time), "_before", with_own=False)
    opens = F.col("_before").isNull() | (F.col(time) > F.col("_before") + F.expr(f"INTERVAL {gap}"))
    rows = carry_forward(rows, key, [time], F.when(opens, F.col(time)), "session_start")
    return rows.groupBy(key, "session_start").agg(F.max(time).alias("session_end"), *measures)
