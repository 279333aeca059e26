"""Checks called from SQL. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from helpers import bag
from lakesift.functions.table_checks import register_table_checks

ROWS = [(1, "AB", 2.5, dt.date(2025, 1, 1), ["x"]), (2, None, None, None, None), (3, "  ", 11.0, dt.date(2024, 1, 1), []),
        (3, "ABC", -1.0, dt.date(2026, 1, 1), ["y", None]), (3, "ABC", -1.0, dt.date(2026, 1, 1), ["y", None]), (4, "AB\n", 0.0, None, None)]


@pytest.fixture
def made_up(spark):
    df = spark.createDataFrame(ROWS, "id int, `state code` string, rooms double, day date, tags array<string>")
    df.createOrReplaceTempView("made_up_rows")
    register_table_checks(spark)
    return df


@pytest.mark.parametrize("call, failing", [
    ("rows_missing(TABLE(made_up_rows), 'state code')", [1, 2]), ("rows_missing(TABLE(made_up_rows), 'tags')", [1, 5]),
    ("rows_not_matching(TABLE(made_up_rows), 'state code', '[A-Z]{2}')", [2, 3, 4, 5]),
    ("rows_outside(TABLE(made_up_rows), 'rooms', 0D, 10D)", [2, 3, 4]),
    ("rows_outside(TABLE(made_up_rows), 'day', DATE'2024-06-01', NULL)", [2]),
    ("rows_missing(TABLE(SELECT * FROM made_up_rows WHERE id > 9), 'rooms')", [])])
def test_failing_rows_keep_their_table_columns(spark, made_up, call, failing):
    found = spark.sql(f"SELECT * FROM {call}")
    assert found.dtypes == made_up.dtypes
    assert bag(found.collect()) == bag([ROWS[i] for i in failing])


def test_calls_that_fit_no_column_are_rejected(spark, made_up):
    for call in ("rows_missing(TABLE(made_up_rows), 'nothing')", "rows_not_matching(TABLE(made_up_rows), 'rooms', 'x')"):
        with pytest.raises(AnalysisException):
            spark.sql(f"SELECT * FROM {call}").collect()
