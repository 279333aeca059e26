"""The validation report: its fixed schema, row shaping, error rows and summaries.

The report is append-only, one row per check result. Rows are shaped here as plain projections
(typed literals for run-level values), so a whole suite's rows are one DataFrame appended in one
write.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lakesift.functions.status import normalized_status

_STRING_FIELDS_1 = (
    "batch_id", "pipeline_type", "object_type", "validation_type", "zone", "test_type",
    "check_type", "assert_type", "source_location", "source_database", "source_tablename",
    "target_database", "target_tablename", "target_column",
)
_COUNT_FIELDS = ("source_row_count", "target_row_count", "success_count", "failure_count")

REPORT_SCHEMA = StructType(
    [StructField(n, StringType(), True) for n in _STRING_FIELDS_1]
    + [StructField(n, LongType(), True) for n in _COUNT_FIELDS]
    + [
        StructField("validation_status", StringType(), True),
        StructField("record_created_timestamp", TimestampType(), True),
        StructField("record_job_log_key", StringType(), True),
    ]
)
REPORT_COLUMNS = tuple(REPORT_SCHEMA.fieldNames())


@dataclass(frozen=True)
class Run:
    """Identity of one validation run: run id (UTC yyyyMMddHHmmss), run time and log key."""

    id: str
    time: dt.datetime
    log_key: str = field(default_factory=lambda: str(uuid.uuid4()))

    @staticmethod
    def now() -> "Run":
        t = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        return Run(t.strftime("%Y%m%d%H%M%S"), t)


def _typed(value, data_type):
    return F.lit(value).cast(data_type)


def report_rows(results: DataFrame, run: Run | None = None, **fields) -> DataFrame:
    """Shape ``results`` to the 21 report columns.

    Columns of ``results`` named like report fields are copied (cast to the report type); keyword
    ``fields`` set constants (a Column or a plain value) and win over columns; unknown columns
    are ignored and every other field is NULL. With ``run``, the creation time and log key come
    from it (and ``batch_id`` too, unless given).
    """
    constants = dict(fields)
    if run is not None:
        constants.setdefault("record_created_timestamp", run.time)
        constants.setdefault("record_job_log_key", run.log_key)
        if "batch_id" not in results.columns:
            constants.setdefault("batch_id", run.id)
    present = set(results.columns)
    cols = []
    for f in REPORT_SCHEMA.fields:
        if f.name in constants:
            value = constants[f.name]
            c = value if isinstance(value, F.Column) else _typed(value, f.dataType)
            cols.append(c.cast(f.dataType).alias(f.name))
        elif f.name in present:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return results.select(*cols)


# Error classes of comparisons that could not run.
ERROR_CLASSES = ("attribute", "value", "analysis", "generic")


def error_class(error: BaseException) -> str:
    """attribute, value, analysis (an unresolvable table, column or SQL) or generic."""
    name = type(error).__name__
    if isinstance(error, AttributeError):
        return "attribute"
    if isinstance(error, (ValueError, KeyError, TypeError)) and "Analysis" not in name:
        return "value"
    if "Analysis" in name or "ParseException" in name or "TableOrView" in name:
        return "analysis"
    return "generic"


def failed_status(error: BaseException | str) -> str:
    kind = error if isinstance(error, str) else error_class(error)
    return f"Failed: {kind}"


def report_error(spark: SparkSession, run: Run, error: BaseException | str, **fields) -> DataFrame:
    """One failed report row with zero counts for a comparison or check that could not run."""
    values = {"source_row_count": 0, "target_row_count": 0, "success_count": 0,
              "failure_count": 0, "validation_status": failed_status(error)}
    values.update(fields)
    return report_rows(spark.range(1).select(), run, **values)


def run_summary(report: DataFrame, pipeline: str, run_id: str | None = None) -> DataFrame:
    """Eleven columns of one job type's run, status normalized to PASS/FAIL, by target table.

    Without ``run_id`` the run is the largest run id of that job type (a scalar subquery).
    """
    rows = report.where(F.col("pipeline_type") == F.lit(pipeline))
    if run_id is None:
        run_id_col = rows.select(F.max("batch_id")).scalar()
    else:
        run_id_col = F.lit(run_id)
    rows = rows.where(F.col("batch_id") == run_id_col)
    return rows.select(
        "batch_id", "pipeline_type", "object_type", "validation_type", "zone", "test_type",
        "check_type", "target_tablename", "success_count", "failure_count",
        normalized_status("validation_status").alias("validation_status"),
    ).orderBy(F.coalesce(F.col("target_tablename"), F.lit("")))


def count_results(report: DataFrame) -> DataFrame:
    """Row-count results of the regression rows of a report, one per report row.

    batch_id, result_type 'row_count', object_type = the qualified target table, data_group =
    the target database, scenario = '<source table> vs <target table>' and result PASS when the
    two row counts are equal (FAIL otherwise, unknown counts included).
    """
    rows = report.where(F.col("validation_type") == F.lit("regression"))
    equal = F.col("source_row_count").eqNullSafe(F.col("target_row_count")) & F.col(
        "source_row_count").isNotNull()
    return rows.select(
        "batch_id",
        F.lit("row_count").alias("result_type"),
        F.when(F.col("target_tablename").isNotNull(), F.concat_ws(".", "target_database", "target_tablename"))
        .alias("object_type"),
        F.col("target_database").alias("data_group"),
        F.concat_ws(" vs ", F.coalesce("source_tablename", F.lit("")),
                    F.coalesce("target_tablename", F.lit(""))).alias("scenario"),
        F.when(equal, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("result"),
    )


def count_summary(results: DataFrame) -> DataFrame:
    """batch_id, result_type, object_type (last dotted part, 'null' when NULL or ''), data_group
    (NULL as ''), scenario, result; sorted by scenario."""
    short = F.substring_index(F.col("object_type"), ".", -1)
    return results.select(
        F.col("batch_id").cast("string").alias("batch_id"),
        F.col("result_type").cast("string").alias("result_type"),
        F.when(F.col("object_type").isNull() | (F.col("object_type") == ""), F.lit("null"))
        .otherwise(short).alias("object_type"),
        F.coalesce(F.col("data_group").cast("string"), F.lit("")).alias("data_group"),
        F.col("scenario").cast("string").alias("scenario"),
        F.col("result").cast("string").alias("result"),
    ).orderBy("scenario")


def append_report(report: DataFrame, location: str) -> None:
    """Append report rows to the report table in one write."""
    report.select(*REPORT_COLUMNS).write.mode("append").parquet(location)
