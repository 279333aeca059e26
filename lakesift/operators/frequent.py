"""Frequent groups over any combination of attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesift.session import stored


def frequent_groups(df: DataFrame, attributes: Sequence[str], percent: int, out: str) -> DataFrame:
    """Groups that hold at least ``percent`` of all rows, over every choice of attributes.

    Returns ``attributes`` (the chosen names in the given order), ``group_values`` (their values as
    text, NULL being a value) and the number of rows as ``out``.

    Groups grow by one attribute at a time, and only frequent ones grow: what a rare group lacks, its
    parts lack too. Each choice of attributes has at most 100 / percent frequent groups, so a level's
    groups are few enough to broadcast however many rows there are.
    """
    values = F.array(*[F.col(f"`{a}`").cast("string") for a in attributes]).alias("_values")
    cells = stored(df.groupBy(values).agg(F.count("*").alias("_rows")), "cells")
    total = cells.agg(F.sum("_rows")).first()[0] or 0
    names, group = F.array(*map(F.lit, attributes)), ["attributes", "group_values"]
    empty = F.array().cast("array<string>")
    grown = cells.select("_values", "_rows", empty.alias("attributes"), empty.alias("group_values"), F.lit(-1).alias("_last"))
    found = None
    for _ in attributes:
        # Attributes are added in their order, so each choice is reached in one way only.
        grown = grown.where(F.col("_last") < len(attributes) - 1).withColumn(
            "_last", F.explode(F.sequence(F.col("_last") + 1, F.lit(len(attributes) - 1))))
        grown = grown.select(
            "_values", "_rows", F.array_append("attributes", F.get(names, F.col("_last"))).alias("attributes"),
            F.array_append("group_values", F.get("_values", F.col("_last"))).alias("group_values"), "_last")
        level = stored(grown.groupBy(*group).agg(F.sum("_rows").alias(out)).where(F.col(out) * 100 >= total * percent), "frequent")
        found = level if found is None else found.unionByName(level)
        grown = grown.join(F.broadcast(level.select(*group)), group)
    return found
