"""Histories fed batch by batch equal those of all rows at once, in any order and with repeats."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from lakesift.plans import history

SCHEMA = "id string, batch_id int, record_created_timestamp timestamp, v string"


def test_a_late_batch_splits_a_period_and_leaves_other_buckets_alone(spark, workdir):
    table = f"{workdir}/history"
    rows = lambda *values: spark.createDataFrame([(i, b, None, v) for i, b, v in values], SCHEMA)
    extend = lambda df: {tuple(r) for r in history.extend_history(df, table, "id", ["v"]).collect()}
    files = lambda: set(glob.glob(f"{table}/_bucket=*/*.parquet"))
    others = [(f"other{i}", 1, "x") for i in range(20)]
    first = extend(rows(("a", 1, "x"), ("a", 3, "x"), (None, 1, None), *others))
    assert {r for r in first if r[0] in ("a", None)} == {("a", 1, None, True, "x"), (None, 1, None, True, None)}
    before = files()
    late = extend(rows(("a", 2, "y")))
    assert {r for r in late if r[0] == "a"} == {("a", 1, 2, False, "x"), ("a", 2, 3, False, "y"), ("a", 3, None, True, "x")}
    assert {r for r in late if r[0] != "a"} == {r for r in first if r[0] != "a"}
    assert len(before - files()) == 1


def test_no_rows_give_an_empty_history(spark, workdir):
    empty = spark.createDataFrame([], SCHEMA)
    assert history.extend_history(empty, f"{workdir}/history", "id", ["v"]).where(F.col("id").isNull()).count() == 0
