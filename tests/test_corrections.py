"""Signed-off rows applied to a landed table. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os

from helpers import bag
from lakesift.plans.corrections import apply_changes
from lakesift.sources.tables import read_table, replace_batches

SCHEMA = "property_id string, price double, status string, batch_id int, _rescued_data string, record_created_filename string, record_created_timestamp timestamp_ntz"
SIGNED = "property_id string, price int, status string, batch_id int"


def _row(item, price, status, batch, file="f", rescued=None, hour=1):
    return item, price, status, batch, rescued, file, dt.datetime(2025, 1, 1, hour)


def _files(table, batch):
    return {(p, os.stat(p).st_mtime_ns) for p in glob.glob(f"{table}/batch_id={batch}/*.parquet")}


def test_changes_reach_only_their_batches_and_apply_once(spark, workdir):
    old = [_row("a", 1.0, "x", 1), _row("a", 1.0, "x", 1)]
    same = [_row("a", 1.0, None, 2), _row("split", 5.0, "", 2), _row("split", 5.0, "", 2)]
    third = [_row("keep", 1.0, None, 3), _row("null", 1.0, None, 3), _row("gone", 1.0, "x", 3), _row(None, 9.0, "x", 3),
             _row("twice", 2.0, "x", 3, "f1", "{}", 5), _row("twice", 2.0, "x", 3, "f2", None, 5), _row("twice", 3.0, "x", 3, "f9", "{}", 4)]
    table = f"{workdir}/listings"
    replace_batches(spark.createDataFrame(old + same + third, SCHEMA), table)
    signed = spark.createDataFrame([
        ("b", 1, "ignored", 1), ("a", 1, None, 2), ("a", 1, None, 2), ("split", 6, "", 2), ("split", 6, None, 2),
        ("keep", 1, None, 3), ("null", 1, "", 3), ("twice", 2, "x", 3), ("new", 7, None, 3), ("clash", 1, "x", 3), ("clash", 2, "x", 3)], SIGNED)
    before = {b: _files(table, b) for b in (1, 2, 3)}
    report = apply_changes(spark, table, signed, 2)
    assert bag(report.collect()) == bag([
        ("split", 2, "conflict"), ("clash", 3, "conflict"), ("null", 3, "update"), ("gone", 3, "delete"),
        ("twice", 3, "update"), ("new", 3, "insert")])
    corrected = [_row("keep", 1.0, None, 3), _row("null", 1.0, "", 3), _row(None, 9.0, "x", 3), _row("twice", 2.0, "x", 3, "f2", None, 5),
                 ("new", 7.0, None, 3, None, None, None)]
    assert bag(read_table(spark, table).collect()) == bag(old + same + corrected)
    assert all(_files(table, b) == before[b] for b in (1, 2)) and _files(table, 3) != before[3]
    assert {r.action for r in apply_changes(spark, table, signed, 2).collect()} == {"conflict"}
    assert bag(read_table(spark, table).collect()) == bag(old + same + corrected)


def test_nothing_signed_off_empties_the_batches(spark, workdir):
    table = f"{workdir}/listings"
    replace_batches(spark.createDataFrame([_row("a", 1.0, "x", 1), _row("b", 1.0, "x", 2)], SCHEMA), table)
    apply_changes(spark, table, spark.createDataFrame([], SIGNED), 2)
    assert [r.property_id for r in read_table(spark, table).collect()] == ["a"]
