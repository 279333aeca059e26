"""Zone tables (raw, bronze, silver) as path-addressed Parquet tables partitioned by batch id.

Layout of a table folder::

    <table>/batch_id=<id>/part-*.parquet   data, one folder per batch
    <table>/_columns/<n>/                  empty Parquet datasets holding the table schema; the
                                           newest complete one counts
    <table>/_journal/<id>.<n>.{started,done}  attempts at writing a batch
    <table>/_streamed/batch_id=<id>/_arrival=<name>/  rows appended once under a name

``_columns`` records the table's columns in first-seen order. Readers scan the data under that
schema, so a column added by a later batch reads NULL in older batches without a footer-merging
scan, and the column order does not depend on which file was listed first. Names starting with
'_' are invisible to Spark's partition discovery, so the schema folder never shows up as data.

Plain Parquet has no transactions: one writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakesift.operators.batches import BATCH_COLUMN
from lakesift.sources import fs

SCHEMA_FOLDER = "_columns"
JOURNAL_FOLDER = "_journal"
STREAMED_FOLDER, ARRIVAL_COLUMN = "_streamed", "_arrival"


class SchemaConflictError(ValueError):
    """A batch carries a column whose type differs from the table's."""


def _is_path(table: str) -> bool:
    return "/" in table or ":" in table


def stored_schema(spark: SparkSession, table: str) -> StructType | None:
    """The recorded table schema, or None when the table does not exist yet."""
    version = newest_complete(spark, f"{table.rstrip('/')}/{SCHEMA_FOLDER}")
    return spark.read.parquet(f"{table.rstrip('/')}/{SCHEMA_FOLDER}/{version}").schema if version else None


def newest_complete(spark: SparkSession, base: str) -> int:
    """Number of the newest dataset ``<base>/<n>`` that was written to its end; 0 without any."""
    versions = sorted((int(n) for n in fs.list_dirs(spark, base) if n.isdigit()), reverse=True)
    return next((v for v in versions if fs.exists(spark, f"{base}/{v}/_SUCCESS")), 0)


def _save_schema(spark: SparkSession, table: str, schema: StructType,
                 current: StructType | None) -> None:
    """Record ``schema`` unless it is already the recorded one."""
    if current is not None and [(f.name, f.dataType) for f in current.fields] == [
            (f.name, f.dataType) for f in schema.fields]:
        return
    base = f"{table.rstrip('/')}/{SCHEMA_FOLDER}"
    version = max((int(n) for n in fs.list_dirs(spark, base) if n.isdigit()), default=0) + 1
    spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{base}/{version}")


def evolve_schema(current: StructType | None, incoming: StructType) -> StructType:
    """Union of columns in first-seen order; raises on a type conflict (nullability ignored)."""
    if current is None:
        return StructType([StructField(f.name, f.dataType, True) for f in incoming.fields])
    known = {f.name: f.dataType for f in current.fields}
    for f in incoming.fields:
        if f.name in known and known[f.name] != f.dataType:
            raise SchemaConflictError(
                f"column {f.name!r} is {f.dataType.simpleString()} in the batch but "
                f"{known[f.name].simpleString()} in the table"
            )
    added = [StructField(f.name, f.dataType, True) for f in incoming.fields if f.name not in known]
    return StructType(list(current.fields) + added)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Scan a zone table as one table: all batches, columns in first-seen order.

    ``table`` is a folder path or a catalog name. For a folder with a recorded schema, batches
    written before a column existed read NULL there; filters on ``batch_id`` prune partitions.
    A folder without one (written by another tool) is read with Parquet schema merging.
    """
    if not _is_path(table):
        return spark.table(table)
    schema = stored_schema(spark, table)
    if schema is None:
        return spark.read.option("mergeSchema", "true").parquet(table)
    parts = [p for p in (table, f"{table.rstrip('/')}/{STREAMED_FOLDER}")
             if any(n.startswith(f"{BATCH_COLUMN}=") for n in fs.list_dirs(spark, p))] or [table]
    rows = [spark.read.schema(schema).parquet(p).select(*[F.col(f"`{f.name}`") for f in schema.fields]) for p in parts]
    return rows[0] if len(rows) == 1 else rows[0].unionAll(rows[1])


def _aligned(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with the data columns of ``schema`` in order, missing ones as typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        F.col(f"`{f.name}`") if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def append_evolving(df: DataFrame, table: str, partition_by: Sequence[str] = (BATCH_COLUMN,)
                    ) -> None:
    """Append ``df``; create the table when missing and add columns first seen in ``df``.

    Type conflicts are rejected before anything is written, leaving the table unchanged.
    """
    spark = df.sparkSession
    current = stored_schema(spark, table)
    schema = evolve_schema(current, df.schema)
    parts = [p for p in partition_by if p in df.columns]
    _aligned(df, schema).write.mode("append").partitionBy(*parts).parquet(table)
    _save_schema(spark, table, schema, current)


def append_once(df: DataFrame, table: str, name: str) -> None:
    """Append ``df``, which holds a batch id, under a name; repeating it replaces what it wrote before."""
    spark = df.sparkSession
    current = stored_schema(spark, table)
    schema = evolve_schema(current, df.schema)
    (_aligned(df, schema).withColumn(ARRIVAL_COLUMN, F.lit(name)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN, ARRIVAL_COLUMN)
     .parquet(f"{table.rstrip('/')}/{STREAMED_FOLDER}"))
    _save_schema(spark, table, schema, current)


def _drop_streamed(rows: DataFrame, table: str, batch_ids: Iterable[int]) -> None:
    """Empty what was appended under names to these batches, whose whole content is being replaced."""
    streamed = f"{table.rstrip('/')}/{STREAMED_FOLDER}"
    folders = set(fs.list_dirs(rows.sparkSession, streamed))
    for folder in sorted({f"{BATCH_COLUMN}={int(b)}" for b in batch_ids} & folders):
        rows.limit(0).withColumn(ARRIVAL_COLUMN, F.lit("")).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy(ARRIVAL_COLUMN).parquet(f"{streamed}/{folder}")


def replace_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as the whole content of one batch partition, replacing it on a rerun.

    The write goes straight to ``<table>/batch_id=<id>`` with overwrite semantics, so a rerun or
    a restart after a failed attempt leaves exactly one copy of the batch, an empty batch
    included, and no other partition is touched.
    """
    spark = df.sparkSession
    current = stored_schema(spark, table)
    schema = evolve_schema(current, df.schema)
    data_schema = StructType([f for f in schema.fields if f.name != BATCH_COLUMN])
    rows = _aligned(df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df, data_schema)
    rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")
    _drop_streamed(rows, table, [batch_id])
    _save_schema(spark, table, schema, current)


def start_batches(spark: SparkSession, table: str, batch_ids: Iterable[int]) -> None:
    """Note in the table's journal that these batches are about to be written."""
    attempts = _attempts(spark, table)
    for batch in batch_ids:
        attempt = attempts.get(batch, (0, 0))[0] + 1
        fs.create_file(spark, f"{table.rstrip('/')}/{JOURNAL_FOLDER}/{batch}.{attempt}.started")


def finish_batches(spark: SparkSession, table: str, batch_ids: Iterable[int]) -> None:
    """Note that the latest attempt at these batches was written to its end."""
    attempts = _attempts(spark, table)
    for batch in batch_ids:
        fs.create_file(spark, f"{table.rstrip('/')}/{JOURNAL_FOLDER}/{batch}.{attempts[batch][0]}.done")


def _attempts(spark: SparkSession, table: str) -> dict[int, tuple[int, int]]:
    """Per batch the number of the latest attempt that was started, and that was done."""
    found: dict[int, tuple[int, int]] = {}
    for name in fs.list_entries(spark, f"{table.rstrip('/')}/{JOURNAL_FOLDER}"):
        batch, attempt, state = name.split(".")
        started, done = found.get(int(batch), (0, 0))
        found[int(batch)] = ((max(started, int(attempt)), done) if state == "started"
                             else (started, max(done, int(attempt))))
    return found


def completed_batches(spark: SparkSession, table: str) -> set[int]:
    """Batches whose latest attempt was written to its end, with or without rows."""
    return {batch for batch, (started, done) in _attempts(spark, table).items() if done == started}


def replace_batches(df: DataFrame, table: str, batch_ids: Iterable[int] = ()) -> None:
    """Write ``df`` (any number of batches) replacing exactly the batch partitions it holds.

    Dynamic partition overwrite: one distributed write, partitions not present in ``df`` stay,
    except that those of ``batch_ids`` without a row any more are emptied.
    """
    spark = df.sparkSession
    current = stored_schema(spark, table)
    schema = evolve_schema(current, df.schema)
    (_aligned(df, schema).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(table))
    _save_schema(spark, table, schema, current)
    if fs.exists(spark, f"{table.rstrip('/')}/{STREAMED_FOLDER}"):
        _drop_streamed(df.drop(BATCH_COLUMN), table, [*batch_ids, *(r[0] for r in df.select(BATCH_COLUMN).distinct().collect())])
    wanted = {int(b) for b in batch_ids} & {
        int(n.split("=", 1)[1]) for n in fs.list_dirs(spark, table) if n.startswith(f"{BATCH_COLUMN}=")}
    if wanted:
        filled = {r[0] for r in df.where(F.col(BATCH_COLUMN).isin(sorted(wanted))).select(BATCH_COLUMN)
                  .distinct().collect()}
        for batch in sorted(wanted - filled):
            replace_batch(df.limit(0), table, batch)
