"""Zone runs: checks see the batch, the gate stops after reporting, backfills can stop anywhere."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import bag
from lakesift.operators.report import Run
from lakesift.plans import jobs, smoke, zones
from lakesift.sources import files, landing, tables

RUN = Run("20260102000000", dt.datetime(2026, 1, 2), "run")


def _land(spark, small, root, batches=2):
    rows = jobs.load(spark, small, "listing_batches").drop("batch_id").limit(40)
    return [landing.write_batch(rows, root) for _ in range(batches)]


def test_checks_of_a_batch_run_see_its_rows_and_stop_it(spark, small, workdir):
    _land(spark, small, f"{workdir}/landing")
    config = spark.createDataFrame(
        [("d", "s", "re", "raw", "rep", "smoke", "data_quality", "hard_stop", 1)],
        "environment string, space string, object_type string, zone string, job_type string, test_type string, "
        "check_type string, assert_type string, rank int")
    sql = "SELECT COUNT(*), IF(COUNT(*) = 0, 'Pass', 'Fail') FROM ${catalog}.${space}.listings"
    checks = spark.createDataFrame([("none", "re", "raw", "data_quality", 1, sql)],
                                   "check_name string, object_type string, zone string, check_type string, "
                                   "rank int, query string")
    own = zones.ZoneTables.under(f"{workdir}/zones", "listing")
    scope = {"environment": "d", "space": "s", "object_type": "re", "zone": "raw"}
    with pytest.raises(smoke.QualityGateError):
        zones.run_batch(spark, "listing", f"{workdir}/landing", own, config, checks, scope, RUN,
                        f"{workdir}/report", {"listings": own.raw}, space="gate_space")
    assert [r["failure_count"] for r in spark.read.parquet(f"{workdir}/report").collect()] == [40]


def test_backfill_redoes_a_batch_that_was_not_finished(spark, small, workdir):
    ids = _land(spark, small, f"{workdir}/landing")
    own = zones.ZoneTables.under(f"{workdir}/zones", "listing")
    # What a run leaves that is stopped while it writes.
    tables.start_batches(spark, own.silver, ids[:1])
    spark.range(0).selectExpr("cast(id as string) profile_id").write.parquet(f"{own.silver}/batch_id={ids[0]}")
    once = bag(zones.backfill(spark, "listing", f"{workdir}/landing", own).collect())
    assert {r.batch_id for r in tables.read_table(spark, own.silver).select("batch_id").distinct().collect()} == set(ids)
    assert bag(zones.backfill(spark, "listing", f"{workdir}/landing", own).collect()) == once


def test_folders_of_one_batch_id_are_read_together(spark, workdir):
    root = f"{workdir}/landing"
    spark.createDataFrame([("a",)], "v string").write.parquet(f"{root}/020250101")
    spark.createDataFrame([("b", 1)], "v string, w int").write.parquet(f"{root}/20250101")
    expected = [("a", None, 20250101), ("b", 1, 20250101)]
    for rows in (landing.read_latest_batch(spark, root)[0], landing.read_batches(spark, root, [20250101])):
        assert sorted(map(tuple, rows.select("v", "w", "batch_id").collect())) == expected


def test_batches_that_lose_all_rows_are_emptied(spark, workdir):
    rows = spark.createDataFrame([(1, 1), (2, 2)], "v int, batch_id int")
    tables.replace_batches(rows, f"{workdir}/t")
    tables.replace_batches(rows.where("v = 2"), f"{workdir}/t", [1, 2])
    assert [tuple(r) for r in tables.read_table(spark, f"{workdir}/t").collect()] == [(2, 2)]


def test_malformed_lines_are_kept(spark, workdir):
    spark.createDataFrame([("1|a",), ("2|b|c|d",), ("x|e",)], "v string").coalesce(1).write.text(f"{workdir}/in")
    rows, bad = files.split_malformed(files.read_delimited(spark, f"{workdir}/in", "id int, name string"))
    assert rows.count() == 3 and bad.count() == 2
    assert sorted(r[0] for r in bad.collect()) == ["2|b|c|d", "x|e"]


def test_config_records_round_trip_as_json_and_other_formats_fail(spark, workdir):
    config = spark.createDataFrame([("a ", None, 1), ("", "b", None)], "x string, y string, rank int")
    config.write.option("ignoreNullFields", "false").json(f"{workdir}/json")
    assert bag(files.read_records(spark, f"{workdir}/json", "json", config.schema).collect()) == bag(config.collect())
    with pytest.raises(ValueError):
        files.read_records(spark, f"{workdir}/json", "yaml", config.schema)


def test_type_conflicts_leave_the_table_unchanged(spark, workdir):
    tables.append_evolving(spark.createDataFrame([(1, 1)], "v int, batch_id int"), f"{workdir}/t")
    with pytest.raises(tables.SchemaConflictError):
        tables.append_evolving(spark.createDataFrame([("a", 1)], "v string, batch_id int"), f"{workdir}/t")
    assert tables.read_table(spark, f"{workdir}/t").count() == 1
