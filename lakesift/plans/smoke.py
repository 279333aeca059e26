"""Configured smoke checks: selection, SQL rendering, scoring, the suite and the quality gate.

A check is user SQL returning one row ``(count, 'Pass' | 'Fail')``. The suite runs the checks of
one scope (software checks first, then data-quality checks, each by rank), turns each result into
one report row and returns all rows as one DataFrame so they are appended in a single write.
Only the one-row check results reach the driver; the checks themselves run on the cluster.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakesift.functions.status import is_passing
from lakesift.operators.batches import BATCH_COLUMN
from lakesift.operators.report import REPORT_SCHEMA, Run, error_class, failed_status
from lakesift.sources.files import CONTACT_EXTRACT_SCHEMA, read_delimited
from lakesift.sources.tables import stored_schema

SCOPE_FIELDS = ("environment", "space", "object_type", "zone")
CHECK_TYPE_ORDER = ("software", "data_quality")
CHECK_KEY = ("object_type", "zone", "check_type", "rank")
_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class ScopeError(ValueError):
    """A scope selects no check, or two checks share a check type and rank."""


class QualityGateError(RuntimeError):
    """A hard-stop check failed; raised only after the run's report is complete."""


def _check_type_rank() -> F.Column:
    order = F.lit(len(CHECK_TYPE_ORDER))
    for i, name in reversed(list(enumerate(CHECK_TYPE_ORDER))):
        order = F.when(F.col("check_type") == F.lit(name), F.lit(i)).otherwise(order)
    return order


def select_checks(config: DataFrame, strict: bool = True, **scope: str) -> DataFrame:
    """Config rows equal, exactly, to every scope value, ordered by check type then rank.

    With ``strict``, an empty scope or a repeated (check_type, rank) raises :class:`ScopeError`.
    """
    rows = config
    for name, value in scope.items():
        rows = rows.where(F.col(name) == F.lit(value))
    ordered = rows.orderBy(_check_type_rank(), F.col("check_type"), F.col("rank"))
    if strict:
        stats = rows.groupBy("check_type", "rank").count().agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n"),
            F.count_if(F.col("count") > 1).alias("dups"),
        ).first()
        if not stats["n"]:
            raise ScopeError(f"no check configured for scope {scope}")
        if stats["dups"]:
            raise ScopeError(f"repeated check_type and rank in scope {scope}")
    return ordered


def quote_identifier(name: str) -> str:
    """Back-quoted identifier; anything but a plain SQL name is rejected."""
    if not isinstance(name, str) or not _IDENTIFIER.match(name):
        raise ValueError(f"not a valid identifier: {name!r}")
    return f"`{name}`"


def render_check_sql(sql: str, catalog: str, space: str) -> str:
    """Fill ``${catalog}`` and ``${space}`` with validated, quoted identifiers."""
    return sql.replace("${catalog}", quote_identifier(catalog)).replace(
        "${space}", quote_identifier(space))


def register_tables(spark: SparkSession, locations: Mapping[str, str], space: str,
                    catalog: str = "spark_catalog") -> None:
    """Expose Parquet locations as external tables ``catalog.space.<name>`` (metadata only).

    A zone table is declared with its recorded columns and its batch partitions, so checks see
    every batch and every column.
    """
    db = f"{quote_identifier(catalog)}.{quote_identifier(space)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for name, location in locations.items():
        full = f"{db}.{quote_identifier(name)}"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        escaped = location.replace("\\", "\\\\").replace("'", "\\'")
        schema = stored_schema(spark, location)
        if schema is None:
            spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{escaped}'")
            continue
        fields = [f for f in schema.fields if f.name != BATCH_COLUMN]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        spark.sql(f"CREATE TABLE {full} ({columns}, {BATCH_COLUMN} INT) USING parquet "
                  f"PARTITIONED BY ({BATCH_COLUMN}) LOCATION '{escaped}'")
        spark.sql(f"MSCK REPAIR TABLE {full}")


def find_check_sql(checks: DataFrame, object_type: str, zone: str, check_type: str,
                   rank: int) -> tuple[str | None, str | None]:
    """(check_name, query) of one configured check, or (None, None) when none exists."""
    row = checks.where(
        (F.col("object_type") == object_type) & (F.col("zone") == zone)
        & (F.col("check_type") == check_type) & (F.col("rank") == int(rank))
    ).select("check_name", "query").first()
    return (None, None) if row is None else (row["check_name"], row["query"])


def run_sql_check(spark: SparkSession, sql: str, catalog: str, space: str) -> DataFrame:
    """The rows a check's SQL returns, placeholders filled in."""
    if sql is None or not str(sql).strip():
        raise ValueError("check has no SQL")
    return spark.sql(render_check_sql(str(sql), catalog, space))


@dataclass(frozen=True)
class Score:
    success_count: int
    failure_count: int
    validation_status: str


def score_result(result: DataFrame) -> Score:
    """Counts and status from a check result, read by position.

    Exactly one row of at least two columns whose second value is 'Pass' or 'Fail' books the
    first value as successes (Pass) or failures (Fail). Anything else scores 0, 0 and a
    'Failed: ' status naming the problem.
    """
    if len(result.columns) < 2:
        return Score(0, 0, "Failed: value (result has fewer than two columns)")
    rows = result.limit(2).collect()
    if len(rows) != 1:
        return Score(0, 0, f"Failed: value (result has {'no' if not rows else 'several'} rows)")
    count, status = rows[0][0], rows[0][1]
    if status not in ("Pass", "Fail"):
        return Score(0, 0, f"Failed: value (unknown status {status!r})")
    try:
        n = int(count)
    except (TypeError, ValueError):
        return Score(0, 0, "Failed: value (count is not an integer)")
    return Score(n, 0, "Pass") if status == "Pass" else Score(0, n, "Fail")


def score_check(spark: SparkSession, sql: str | None, catalog: str, space: str) -> Score:
    """Run and score one check; an empty SQL or any error gives a 'Failed: <class>' score."""
    try:
        return score_result(run_sql_check(spark, sql, catalog, space))
    except Exception as error:  # every failure becomes a report row, never a crash
        return Score(0, 0, failed_status(error_class(error)))


def score_all_checks(spark: SparkSession, checks: DataFrame, catalog: str, space: str
                     ) -> DataFrame:
    """One row per configured check: its key, name, counts and status."""
    out = []
    for row in checks.orderBy(*CHECK_KEY).toLocalIterator():
        s = score_check(spark, row["query"], catalog, space)
        out.append(Row(row["object_type"], row["zone"], row["check_type"], row["rank"],
                       row["check_name"], s.success_count, s.failure_count, s.validation_status))
    return spark.createDataFrame(out, (
        "object_type string, zone string, check_type string, rank int, check_name string, "
        "success_count bigint, failure_count bigint, validation_status string"))


def run_smoke_suite(spark: SparkSession, config: DataFrame, checks: DataFrame,
                    scope: Mapping[str, str], run: Run, catalog: str, space: str) -> DataFrame:
    """One report row per selected config row, software checks before data-quality checks.

    Each row's check SQL is the check with the same object type, zone, check type and rank; a
    missing or empty SQL, an error, a result that is not one row or an unknown status is
    reported as a 'Failed: ' row with zero counts. Repeated ranks each get their row.
    """
    selected = select_checks(config, strict=False, **dict(scope)).alias("c")
    named = checks.select(*CHECK_KEY, "check_name", "query").dropDuplicates(list(CHECK_KEY))
    plan = selected.join(named.alias("q"), list(CHECK_KEY), "left").orderBy(
        _check_type_rank(), F.col("check_type"), F.col("rank"))
    rows = []
    for c in plan.toLocalIterator():
        score = score_check(spark, c["query"], catalog, space)
        rows.append({
            "batch_id": run.id, "pipeline_type": c["job_type"], "object_type": c["object_type"],
            "validation_type": c["check_name"], "zone": c["zone"], "test_type": c["test_type"],
            "check_type": c["check_type"], "assert_type": c["assert_type"],
            "success_count": score.success_count, "failure_count": score.failure_count,
            "validation_status": score.validation_status,
            "record_created_timestamp": run.time, "record_job_log_key": run.log_key,
        })
    return spark.createDataFrame(
        [tuple(r.get(n) for n in REPORT_SCHEMA.fieldNames()) for r in rows], REPORT_SCHEMA)


def quality_gate(report: DataFrame) -> DataFrame:
    """Per run id: checks, hard_failures, soft_failures and blocked (hard failures > 0).

    A row fails unless its status, trimmed, starts with S or P in either case. Only rows with
    assert_type exactly 'hard_stop' block; soft failures never do.
    """
    failed = ~is_passing("validation_status", trim=True)
    hard = F.col("assert_type") == F.lit("hard_stop")
    return report.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("checks"),
        F.count_if(failed & hard.eqNullSafe(F.lit(True))).cast("bigint").alias("hard_failures"),
        F.count_if(failed & ~hard.eqNullSafe(F.lit(True))).cast("bigint").alias("soft_failures"),
    ).withColumn("blocked", F.col("hard_failures") > 0)


def enforce_gate(gate: DataFrame) -> None:
    """Raise :class:`QualityGateError` when any run of ``gate`` is blocked."""
    blocked = gate.where("blocked").select("batch_id", "hard_failures").orderBy("batch_id").collect()
    if blocked:
        detail = ", ".join(f"{r['batch_id']}: {r['hard_failures']} hard failure(s)" for r in blocked)
        raise QualityGateError(f"quality gate blocked the job ({detail})")


def check_landed_file(spark: SparkSession, sql: str, path: str,
                      schema=CONTACT_EXTRACT_SCHEMA, sep: str = "|") -> DataFrame:
    """Run a check against a landed delimited file exposed as the view ``source_dataframe``."""
    read_delimited(spark, path, schema, sep=sep, keep_malformed=False).createOrReplaceTempView(
        "source_dataframe")
    return spark.sql(sql)
