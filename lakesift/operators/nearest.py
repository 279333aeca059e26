"""Nearest neighbours by relative distance, searched in cells that widen where points are rare."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesift.session import stored

# Points that share a block, on average over all points, when the search begins, and the cells along its side (2^2).
BLOCK_POINTS = 256
BLOCK_LEVELS = 2
WIDEST_LEVEL, FINEST_LEVEL = -10, 40


def _first(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank: str) -> DataFrame:
    """The first ``n`` rows of each key. Tasks cut their own rows to ``n`` a key before the shuffle."""
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col(rank) <= n)


def _cells(df: DataFrame, level: int) -> DataFrame:
    """Number the cells of ``level``: squares of side 2^-level over the logarithms of both values."""
    cell = lambda c: F.floor(F.log(c) * F.lit(2.0 ** level))
    return df.withColumns({"_i": cell("_x"), "_j": cell("_y")})


def nearest(df: DataFrame, item: str, group: str, x: str, y: str, k: int) -> DataFrame:
    """The ``k`` nearest other items of the same group: ``item``, ``rank``, ``neighbour``, ``distance``.

    The distance from (x, y) to (q, b) is |x - q| / x + |y - b| / y; the smaller item comes first among
    equals. Items must be unique. Those without group, or without a positive finite x and y, take no
    part. A group of fewer items gives all the others.

    Items at one point are searched once: of each point only the first k + 1 items can be anyone's
    neighbours. Points are dealt out in blocks of cells, and each block also gets the points of the cells
    around it. So a point meets all that are less than a cell away in one task, and is done when they are
    enough. The others look again in cells twice as wide.
    """
    usable = F.col("_group").isNotNull()
    for c in ("_x", "_y"):
        usable &= (F.col(c) > 0) & (F.col(c) < float("inf"))
    items = stored(df.select(F.col(item).alias("_item"), F.col(group).alias("_group"), F.col(x).cast("double").alias("_x"),
                             F.col(y).cast("double").alias("_y")).where(usable), "items")
    point = ["_group", "_x", "_y"]
    points = stored(_first(items, point, ["_item"], k + 1, "_n").groupBy(*point).agg(
        F.array_sort(F.collect_list("_item")).alias("_items")).withColumn("_id", F.monotonically_increasing_id()), "points")
    ends = points.agg(*[f(F.log(c)) for c in ("_x", "_y") for f in (F.min, F.max)]).first()
    # In cells as wide as all points lie apart, the nine cells hold everything.
    span = 0.0 if ends[0] is None else max(ends[1] - ends[0], ends[3] - ends[2])
    last = WIDEST_LEVEL if span > 2.0 ** -WIDEST_LEVEL else -math.ceil(math.log2(max(span, 2.0 ** -FINEST_LEVEL)) + 1e-6)
    level = last
    while level < FINEST_LEVEL:
        shared = _cells(points, level).groupBy("_group", "_i", "_j").count().agg(
            F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0]
        if (shared or 0) <= BLOCK_POINTS:
            break
        level += max(1, int(math.log2(shared / BLOCK_POINTS) / 2))
    block_level = level
    if level > last:
        level += BLOCK_LEVELS
    away = lambda c: F.abs(F.col(c) - F.col(f"_other{c}")) / F.col(c)
    block, waiting, done = ["_group", "_bi", "_bj"], points.select("_id", *point), None
    while True:
        # Cells along a block's side: 2^wide.
        wide = max(0, level - block_level)
        asking = _cells(waiting, level).select("_id", *point, F.shiftright("_i", wide).alias("_bi"), F.shiftright("_j", wide).alias("_bj"))
        around = lambda c: F.explode(F.sequence(F.shiftright(F.col(c) - 1, wide), F.shiftright(F.col(c) + 1, wide)))
        others = _cells(points, level).withColumn("_bi", around("_i")).withColumn("_bj", around("_j")).select(
            *block, F.col("_x").alias("_other_x"), F.col("_y").alias("_other_y"), "_items")
        if done is not None:
            others = others.join(asking.select(*block).distinct(), block, "left_semi")
        # A value outside the cells around a point is at least a factor of e^side away.
        reach = (1 - math.exp(-(2.0 ** -level))) * (1 - 1e-9) if level > last else float("inf")
        # Merged, not broadcast: all pairs of a point then lie in one task, and are not shuffled.
        pairs = asking.join(others.hint("merge"), block).withColumn("distance", away("_x") + away("_y")).where(
            F.col("distance") < reach).select("_id", *block, "_x", "_y", "distance", F.explode("_items").alias("neighbour"))
        found = _first(pairs, [*block, "_id"], ["distance", "neighbour"], k + 1, "_n").groupBy(*block, "_id").agg(
            F.first("_x").alias("_x"), F.first("_y").alias("_y"),
            F.array_sort(F.collect_list(F.struct("distance", "neighbour"))).alias("_near"))
        sure = F.lit(True) if level <= last else F.size("_near") > k
        found = stored(found.select("_id", *point, "_near", sure.alias("_sure")), "neighbours")
        finished = found.where("_sure").select(*point, "_near")
        done = finished if done is None else done.unionByName(finished)
        waiting = found.where("not _sure").select("_id", *point)
        if level <= last or waiting.isEmpty():
            break
        level -= 1
    others = F.slice(F.filter("_near", lambda n: n.neighbour != F.col("_item")), 1, k)
    return items.join(done, point).select("_item", F.posexplode(others).alias("_at", "_one")).select(
        F.col("_item").alias(item), (F.col("_at") + 1).alias("rank"), "_one.neighbour", "_one.distance")
