"""Report rows, failed comparisons and count summaries against rows taken from the log."""

from __future__ import annotations

import pytest

from helpers import bag, duckdb_over
from lakesift.operators.report import REPORT_SCHEMA, count_summary
from lakesift.plans import jobs

FOLDERS = pytest.mark.parametrize("folder", ["small", "odd"])
RUN = jobs.STANDARD_RUN


@FOLDERS
def test_report_rows_copy_known_fields_and_leave_the_others_null(spark, request, folder):
    root = request.getfixturevalue(folder)
    given = ("batch_id", "pipeline_type", "object_type", "validation_type", "zone", "success_count", "failure_count",
             "validation_status")
    log = duckdb_over(root).sql(f"SELECT {', '.join(given)} FROM validation_log "
                                "WHERE batch_id = (SELECT max(batch_id) FROM validation_log)").fetchall()
    expected = [{**dict(zip(given, r)), "record_created_timestamp": RUN.time, "record_job_log_key": RUN.log_key} for r in log]
    found = jobs.report_rows(spark, root)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in REPORT_SCHEMA]
    assert bag(found.collect()) == bag([tuple(r.get(c) for c in found.columns) for r in expected])


def test_a_comparison_without_target_is_reported_as_failed(spark, small):
    config = duckdb_over(small).sql(
        "SELECT job_type, object_type, zone, source_tablename, target_tablename, key_column FROM regression_config "
        "WHERE environment = 'qa' AND space = 'release' AND object_type = 'ci'").fetchall()[0]
    expected = dict(zip(("pipeline_type", "object_type", "zone", "source_tablename", "target_tablename", "target_column"), config))
    expected |= {"batch_id": RUN.id, "record_created_timestamp": RUN.time, "record_job_log_key": RUN.log_key,
                 "test_type": "regression", "validation_status": "Failed: analysis"}
    expected |= dict.fromkeys(("source_row_count", "target_row_count", "success_count", "failure_count"), 0)
    (row,) = jobs.report_error(spark, small).collect()
    assert row.asDict() == {c: expected.get(c) for c in REPORT_SCHEMA.fieldNames()}


def test_count_summary_shortens_names_and_sorts(spark):
    rows = [("2", "row_count", "db.space.people", "ci", "b vs c", "PASS"), ("1", "row_count", None, None, "a vs b", "FAIL"),
            ("1", "row_count", "", "re", "d", "PASS"), ("1", "row_count", "plain", "re", "c", "PASS")]
    columns = ["batch_id", "result_type", "object_type", "data_group", "scenario", "result"]
    found = count_summary(spark.createDataFrame(rows, columns))
    assert found.columns == columns
    assert [tuple(r) for r in found.collect()] == [
        ("1", "row_count", "null", "", "a vs b", "FAIL"), ("2", "row_count", "people", "ci", "b vs c", "PASS"),
        ("1", "row_count", "plain", "re", "c", "PASS"), ("1", "row_count", "null", "re", "d", "PASS")]
