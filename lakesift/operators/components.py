"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesift.session import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component) for every node that has a link to another one.

    ``component`` is the smallest node of the component. Links are rewritten in rounds until
    every node points straight at its component: first each node's larger neighbours are tied to
    its smallest neighbour, then its smaller ones. A round keeps at most one link for each link
    it reads, however many neighbours a node has, and the number of rounds grows with the
    logarithm of the graph's size. Each round is stored, so a lost executor repeats one round.
    """
    stars = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    mark = _mark(stars)
    while True:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            stars.select("low", "high"))
        centre = both.groupBy("node").agg(F.min("other").alias("least")).select(
            "node", F.least("node", "least").alias("centre"))
        large = (both.where("other > node").join(centre, "node")
                 .select(F.col("other").alias("high"), F.col("centre").alias("low")).distinct())
        large = stored(large, "links")
        nearest = large.groupBy("high").agg(F.min("low").alias("centre"))
        small = large.join(nearest, "high").where("low != centre").select(
            F.col("low").alias("high"), F.col("centre").alias("low"))
        stars = stored(small.union(nearest.select("high", "centre")).distinct(), "links")
        last, mark = mark, _mark(stars)
        if mark == last:
            break
    tied = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return tied.union(tied.select("component", "component").distinct())


def _mark(stars: DataFrame) -> tuple:
    """Number and checksum of the links; both stay the same once the rounds change nothing."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
