"""Nearest neighbours and frequent groups on rows made up for the tests, against plain versions."""

from __future__ import annotations

import importlib
import itertools
import random

from lakesift.operators.frequent import frequent_groups
from lakesift.operators.nearest import nearest


def _expected(rows, k):
    rows = [r for r in rows if r[1] is not None and all(v is not None and 0 < v < float("inf") for v in r[2:])]
    found = set()
    for item, group, x, y in rows:
        others = sorted((abs(x - q) / x + abs(y - b) / y, other) for other, g, q, b in rows if g == group and other != item)
        found |= {(item, i + 1, other, d) for i, (d, other) in enumerate(others[:k])}
    return found


def test_nearest_of_clusters_repeated_points_and_lone_items(spark):
    draw = random.Random(5)
    rows = [(f"u{i:03}", "spread", 10 ** draw.uniform(0, 6), 10 ** draw.uniform(-2, 3)) for i in range(150)]
    rows += [(f"c{i:03}", "spread", 500 + draw.random() / 1000, 20 + draw.random() / 1000) for i in range(150)]
    rows += [(f"s{i:03}", "spread", 700.0, 30.0) for i in range(60)]
    rows += [("alone", "one", 5.0, 5.0), ("p", "two", 1.0, 1.0), ("q", "two", 1e9, 1e-9), ("none", None, 1.0, 1.0)]
    rows += [("zero", "spread", 0.0, 1.0), ("null", "spread", None, 1.0), ("nan", "spread", float("nan"), 1.0),
             ("inf", "spread", 1.0, float("inf"))]
    df = spark.createDataFrame(rows, "id string, g string, x double, y double")
    found = nearest(df, "id", "g", "x", "y", 4)
    assert found.columns == ["id", "rank", "neighbour", "distance"]
    found = found.collect()
    assert {tuple(r) for r in found} == _expected(rows, 4) and len(found) == len({r[:2] for r in found})
    assert nearest(df.limit(0), "id", "g", "x", "y", 4).isEmpty()
    assert nearest(df.where("id like 's%'"), "id", "g", "x", "y", 4).count() == 240


def test_pairs_of_neighbours_are_not_shuffled(spark, monkeypatch):
    module, plans = importlib.import_module("lakesift.operators.nearest"), []
    stored = module.stored

    def watched(df, label):
        if label == "neighbours":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)

    monkeypatch.setattr(module, "stored", watched)
    draw = random.Random(7)
    rows = [(f"r{i:04}", "ab"[i % 2], 10 ** draw.uniform(0, 3), 10 ** draw.uniform(0, 3)) for i in range(900)]
    found = nearest(spark.createDataFrame(rows, "id string, g string, x double, y double"), "id", "g", "x", "y", 3)
    assert {tuple(r) for r in found.collect()} == _expected(rows, 3)
    assert len(plans) > 1 and all("Exchange" not in plan.split("SortMergeJoin")[0] for plan in plans)


def test_frequent_groups_count_nulls_and_the_exact_share(spark):
    draw = random.Random(6)
    rows = [(draw.choice(["a", "a", "b", None]), draw.choice([1, 1, 1, 2, None]), draw.choice("xxxxy")) for _ in range(190)]
    rows += [("rare", 7, "x")] * 10
    expected = {}
    for row in rows:
        for n in (1, 2, 3):
            for chosen in itertools.combinations(range(3), n):
                key = tuple("v w z".split()[i] for i in chosen), tuple(None if row[i] is None else str(row[i]) for i in chosen)
                expected[key] = expected.get(key, 0) + 1
    df = spark.createDataFrame(rows, "v string, w int, z string")
    found = {(tuple(r[0]), tuple(r[1])): r[2] for r in frequent_groups(df, ["v", "w", "z"], 5, "n").collect()}
    assert found == {k: n for k, n in expected.items() if 100 * n >= 5 * len(rows)}
    assert found[("v", "w", "z"), ("rare", "7", "x")] == 10
    assert frequent_groups(df.limit(0), ["v", "w", "z"], 5, "n").isEmpty()
