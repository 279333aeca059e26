"""Market reports against their SQL; current rows and medians against plain versions."""

from __future__ import annotations

import statistics

import pytest

from helpers import bag, duckdb_over, sql_rows
from lakesift.operators.current import exact_medians, newest_rows
from lakesift.plans import market, market_sql


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", [
    "build_owner_portfolios", "report_listing_market", "price_listings_as_of", "find_overlapping_listings",
    "find_comparable_listings", "find_frequent_listing_groups"])
def test_report_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = getattr(market, name)(spark, root)
    columns, expected = sql_rows(duckdb_over(root), getattr(market_sql, f"{name.upper()}_SQL"))
    assert df.columns == columns
    assert bag(df.collect()) == expected


def test_newest_rows_break_ties_by_value_and_ignore_repeats(spark):
    rows = [("a", 1, 5, None), ("a", 2, 1, None), ("a", 2, 1, "x"), ("a", 2, 1, "x"), ("b", 1, None, "y"), (None, 1, 1, "z")]
    df = spark.createDataFrame(rows, "id string, batch_id int, time int, v string")
    newest = newest_rows(df, "id", ("batch_id", "time"))
    assert bag(newest.collect()) == bag([("a", 2, 1, "x"), ("b", 1, None, "y"), (None, 1, 1, "z")])
    assert newest_rows(df.limit(0), "id", ("batch_id", "time")).count() == 0


def test_medians_of_one_large_and_many_small_groups(spark):
    rows = [("hot", float(i * 7919 % 1000)) for i in range(5001)] + [("hot", 3.0)] * 1000
    rows += [(f"g{i}", float(j)) for i in range(20) for j in range(i)] + [(None, 2.0), (None, 5.0), ("none", None)]
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    found = exact_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "m")
    assert {r.g: r.m for r in found.collect()} == {g: statistics.median(v) for g, v in groups.items()}


def test_batch_ranges_stay_within_their_bounds(spark, small):
    found = market.summarize_batch_ranges(spark, small).collect()
    rows = duckdb_over(small).sql("SELECT batch_id, property_id, profile_id, property_pricing FROM listing_batches").fetchall()
    batches = sorted({r[0] for r in rows})
    assert len(found) == len(batches) * (len(batches) + 1) // 2
    for r in found:
        own = [x for x in rows if r.from_batch_id <= x[0] <= r.to_batch_id]
        assert r.row_count == len(own)
        for value, column in ((r.properties, 1), (r.owners, 2)):
            exact = len({x[column] for x in own})
            assert abs(value - exact) <= max(1, exact * 0.05)
        for value, share in ((r.median_price, 0.5), (r.p90_price, 0.9)):
            assert sum(x[3] <= value for x in own) >= (share - 0.02) * len(own)
            assert sum(x[3] < value for x in own) <= (share + 0.02) * len(own)
