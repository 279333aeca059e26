"""Values carried over range partitions, as-of joins and sessions against plain loops. Rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import bag
from lakesift.operators.ordered import as_of_join, sessions

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def rows():
    """(key, time, value): one key holds most rows; some share a time, some lack key or time."""
    draw = random.Random(4)
    keys = ["hot"] * 12 + ["a", "b", None]
    return [(draw.choice(keys), draw.choice([None] + [START + dt.timedelta(minutes=draw.randrange(9000))] * 30), i % 50)
            for i in range(1500)]


def test_as_of_join_gives_the_newest_earlier_fact(spark, rows):
    facts, asks = rows[:500], rows[500:]
    frame = lambda r, v: spark.createDataFrame(r, f"k string, t timestamp, {v} int")
    found = as_of_join(frame(asks, "n"), frame(facts, "v"), "k", "t", ["v"], "fact_time")
    assert found.columns == ["k", "t", "n", "v", "fact_time"]
    expected = []
    for k, t, n in asks:
        known = [(ft, v) for fk, ft, v in facts if k and t and fk == k and ft and ft <= t]
        best = max(known, default=(None, None))
        expected.append((k, t, n, best[1], best[0]))
    assert bag(found.collect()) == bag(expected)
    assert as_of_join(frame(asks, "n"), frame(facts, "v").limit(0), "k", "t", ["v"], "u").where("v is null").count() == 1000


def test_sessions_equal_a_plain_loop(spark, rows):
    events = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    found = sessions(events, "k", "t", "20 MINUTES", [F.count("*").alias("events")])
    expected = []
    for key in ("hot", "a", "b"):
        for t in sorted(t for k, t, _ in rows if k == key and t):
            if expected and expected[-1][0] == key and t - expected[-1][2] <= dt.timedelta(minutes=20):
                expected[-1] = (key, expected[-1][1], t, expected[-1][3] + 1)
            else:
                expected.append((key, t, t, 1))
    assert bag(found.collect()) == bag(expected)
