"""Checks to call inside SQL on any table: each returns the rows that fail, with the table's columns.

After :func:`register_table_checks`::

    SELECT * FROM rows_missing(TABLE(contacts), 'email')
    SELECT * FROM rows_not_matching(TABLE(listings), 'property_state', '[A-Z]{2}')
    SELECT agency_name, count(*) FROM rows_outside(TABLE(listings), 'bedrooms', 0, 10) GROUP BY ALL

``TABLE(...)`` also takes a query. Rows are judged one by one where they lie, so nothing is shuffled
but the rows that a caller groups or joins afterwards. Narrow a wide table first: every row passes
through Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.types import StringType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult


def _same_columns(rows: AnalyzeArgument, column: AnalyzeArgument, text_only: bool = False) -> AnalyzeResult:
    """The table's own schema. A query that names no column of it is rejected before it runs."""
    if not rows.isTable:
        raise ValueError("the first argument must be a table: TABLE(name)")
    if column.value not in rows.dataType.fieldNames():
        raise ValueError(f"the table has no column {column.value!r}")
    if text_only and not isinstance(rows.dataType[column.value].dataType, StringType):
        raise ValueError(f"column {column.value!r} holds no text")
    return AnalyzeResult(schema=rows.dataType)


class RowsMissing:
    """Rows whose value is NULL, or text of nothing but spaces."""

    @staticmethod
    def analyze(rows: AnalyzeArgument, column: AnalyzeArgument) -> AnalyzeResult:
        return _same_columns(rows, column)

    def eval(self, row: Row, column: str) -> Iterator[tuple]:
        value = row[column]
        if value is None or isinstance(value, str) and not value.strip(" "):
            yield tuple(row)


class RowsNotMatching:
    """Rows whose text does not match a regular expression in full. NULL passes."""

    @staticmethod
    def analyze(rows: AnalyzeArgument, column: AnalyzeArgument, pattern: AnalyzeArgument) -> AnalyzeResult:
        re.compile(pattern.value)
        return _same_columns(rows, column, text_only=True)

    def eval(self, row: Row, column: str, pattern: str) -> Iterator[tuple]:
        if row[column] is not None and not re.fullmatch(pattern, row[column]):
            yield tuple(row)


class RowsOutside:
    """Rows whose value lies below ``low`` or above ``high``; a NULL bound is none. NULL values pass."""

    @staticmethod
    def analyze(rows: AnalyzeArgument, column: AnalyzeArgument, low: AnalyzeArgument, high: AnalyzeArgument) -> AnalyzeResult:
        return _same_columns(rows, column)

    def eval(self, row: Row, column: str, low, high) -> Iterator[tuple]:
        value = row[column]
        if value is not None and (low is not None and value < low or high is not None and value > high):
            yield tuple(row)


def register_table_checks(spark: SparkSession) -> None:
    """Make the checks callable in the session's SQL."""
    for name, check in (("rows_missing", RowsMissing), ("rows_not_matching", RowsNotMatching), ("rows_outside", RowsOutside)):
        spark.udtf.register(name, udtf(check))
