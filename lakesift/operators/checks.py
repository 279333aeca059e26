"""Built-in data-quality checks. Each returns one row (stats, status) with status 'Pass'/'Fail'."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesift.operators.batches import filter_latest_batch


def _verdict(stats: F.Column) -> F.Column:
    return F.when(stats == 0, F.lit("Pass")).otherwise(F.lit("Fail"))


def check_not_null(df: DataFrame, column: str, latest_only: bool = True) -> DataFrame:
    """Count NULLs of ``column`` (in the newest batch by default); pass at zero.

    An empty table passes with 0. '' is not NULL.
    """
    scope = filter_latest_batch(df) if latest_only else df
    counted = scope.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("stats"))
    return counted.select("stats", _verdict(F.col("stats")).alias("status"))


def check_single_mapping(df: DataFrame, id_column: str, key_column: str) -> DataFrame:
    """Count ids mapped to more than one distinct non-NULL key; pass at zero.

    This is a functional-dependency test: repeated identical pairs and NULL keys never fail, and
    NULL ids form one group. The distinct aggregation is planned as a partial aggregation on
    (id, key) first, so a hot id is reduced map-side before the shuffle.
    """
    per_id = df.groupBy(id_column).agg(F.count_distinct(key_column).alias("keys"))
    counted = per_id.agg(F.count_if(F.col("keys") > 1).cast("bigint").alias("stats"))
    return counted.select("stats", _verdict(F.col("stats")).alias("status"))


def check_freshness(df: DataFrame, as_of: dt.datetime, max_age_hours: float,
                    batch_column: str = "batch_id",
                    time_column: str = "record_created_timestamp") -> DataFrame:
    """One row: the newest batch id, its newest record time, that record's age in hours at
    ``as_of`` and 'Pass' when the age is at most ``max_age_hours``.

    One aggregation pass: the maximum of (batch id, record time) pairs is the newest batch with
    its newest record, so no second scan filters the newest batch. ``as_of`` must carry a time
    zone; it is turned into an instant, so the session time zone cannot shift it. A table with
    no batch, or a newest batch without record times, fails.
    """
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    micros = int((as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                 / dt.timedelta(microseconds=1))
    newest = df.where(F.col(batch_column).isNotNull()).agg(
        F.max(F.struct(F.col(batch_column).alias("b"), F.col(time_column).alias("t"))).alias("m"))
    age = (F.lit(micros) - F.unix_micros(F.col("m.t"))) / F.lit(3.6e9)
    return newest.select(
        F.col("m.b").alias(batch_column),
        F.col("m.t").alias("newest_record_timestamp"),
        age.alias("age_hours"),
        F.when(age.isNotNull() & (age <= F.lit(float(max_age_hours))), F.lit("Pass"))
        .otherwise(F.lit("Fail")).alias("status"),
    )
