"""The freshness check on made-up batches: newest batch, age, NULL times and empty tables."""

from __future__ import annotations

import datetime as dt

import pytest

from lakesift.operators import checks

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 1, 3, tzinfo=UTC)
SCHEMA = "batch_id int, record_created_timestamp timestamp"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_newest_batch_and_its_newest_record(spark):
    df = _rows(spark, [
        (1, dt.datetime(2025, 1, 2, 23, 0, tzinfo=UTC)), (2, dt.datetime(2025, 1, 2, 0, 0, tzinfo=UTC)),
        (2, dt.datetime(2025, 1, 2, 12, 0, tzinfo=UTC)), (None, dt.datetime(2025, 1, 3, 0, 0, tzinfo=UTC)),
    ])
    row = checks.check_freshness(df, AS_OF, 24).collect()[0]
    assert row["batch_id"] == 2
    assert row["age_hours"] == pytest.approx(12.0)
    assert row["status"] == "Pass"
    assert checks.check_freshness(df, AS_OF, 11.5).collect()[0]["status"] == "Fail"


def test_newest_batch_without_times_fails(spark):
    df = _rows(spark, [(1, dt.datetime(2025, 1, 2, 23, 0, tzinfo=UTC)), (2, None)])
    row = checks.check_freshness(df, AS_OF, 1000).collect()[0]
    assert row["batch_id"] == 2 and row["age_hours"] is None and row["status"] == "Fail"


def test_empty_table_fails(spark):
    row = checks.check_freshness(_rows(spark, []), AS_OF, 1000).collect()[0]
    assert row["batch_id"] is None and row["status"] == "Fail"


def test_as_of_needs_a_time_zone(spark):
    with pytest.raises(ValueError):
        checks.check_freshness(_rows(spark, []), dt.datetime(2025, 1, 3), 1)
