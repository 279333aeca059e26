"""Raw -> bronze -> silver runs of one landing batch, and backfills of many.

Every zone table is partitioned by ``batch_id`` and every step *replaces* its batch partition,
so a rerun, or a restart after a stop at any point, leaves each zone holding the batch exactly
once. Each step reads its input back from the table the previous step wrote, which also cuts the
lineage between steps. Both datasets run through the same code with their own cleansing step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.operators import cleanse
from lakesift.operators.batches import BATCH_COLUMN, filter_batch
from lakesift.operators.report import Run, append_report
from lakesift.plans import smoke
from lakesift.sources import landing
from lakesift.sources.tables import (
    completed_batches, finish_batches, read_table, replace_batch, replace_batches, start_batches,
)

CLEANSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "listing": cleanse.clean_listings,
    "contact": cleanse.clean_contacts,
}


@dataclass(frozen=True)
class ZoneTables:
    """Locations of one dataset's zone tables."""

    raw: str
    bronze: str
    silver: str

    @staticmethod
    def under(warehouse: str, dataset: str) -> "ZoneTables":
        base = warehouse.rstrip("/")
        return ZoneTables(f"{base}/{dataset}_raw", f"{base}/{dataset}_bronze",
                          f"{base}/{dataset}_silver")


def batch_of(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    return filter_batch(read_table(spark, table), batch_id)


def ingest_raw(spark: SparkSession, landing_root: str, raw_table: str,
               batch_id: int | None = None) -> tuple[DataFrame, int]:
    """Land the newest (or the given) landing batch into raw, replacing that batch on rerun."""
    rows, chosen = landing.read_batch(spark, landing_root, batch_id)
    replace_batch(rows, raw_table, chosen)
    return batch_of(spark, raw_table, chosen), chosen


def clean_bronze(spark: SparkSession, raw_table: str, bronze_table: str, dataset: str,
                 batch_id: int) -> DataFrame:
    """Cleanse one raw batch into bronze (narrow projections only, no shuffle)."""
    cleaned = CLEANSERS[dataset](batch_of(spark, raw_table, batch_id))
    replace_batch(cleaned, bronze_table, batch_id)
    return batch_of(spark, bronze_table, batch_id)


def promote_silver(spark: SparkSession, bronze_table: str, silver_table: str,
                   batch_id: int) -> DataFrame:
    """Copy one bronze batch unchanged into silver; other silver batches are untouched."""
    start_batches(spark, silver_table, [batch_id])
    replace_batch(batch_of(spark, bronze_table, batch_id), silver_table, batch_id)
    finish_batches(spark, silver_table, [batch_id])
    return batch_of(spark, silver_table, batch_id)


def process_batch(spark: SparkSession, dataset: str, landing_root: str, tables: ZoneTables,
                  batch_id: int | None = None) -> tuple[DataFrame, int]:
    """Raw, bronze and silver for one batch; returns the silver rows and the batch id."""
    _, chosen = ingest_raw(spark, landing_root, tables.raw, batch_id)
    clean_bronze(spark, tables.raw, tables.bronze, dataset, chosen)
    return promote_silver(spark, tables.bronze, tables.silver, chosen), chosen


@dataclass
class BatchRun:
    silver: DataFrame
    batch_id: int
    report: DataFrame
    gate: DataFrame


def run_batch(spark: SparkSession, dataset: str, landing_root: str, tables: ZoneTables,
              config: DataFrame, checks: DataFrame, scope: Mapping[str, str], run: Run,
              report_table: str, check_tables: Mapping[str, str], space: str,
              catalog: str = "spark_catalog", batch_id: int | None = None,
              raise_on_block: bool = True) -> BatchRun:
    """Take a batch through the zones, run the smoke suite and apply the quality gate.

    ``check_tables`` maps the table names the check SQL uses to zone table locations; they are
    registered as ``catalog.space.<name>``. The report rows are appended in one write *before*
    the gate is evaluated, so a blocked job always leaves its full report behind.
    """
    silver, chosen = process_batch(spark, dataset, landing_root, tables, batch_id)
    smoke.register_tables(spark, check_tables, space, catalog)
    report = smoke.run_smoke_suite(spark, config, checks, scope, run, catalog, space)
    append_report(report, report_table)
    written = spark.read.parquet(report_table).where(f"batch_id = '{run.id}'")
    gate = smoke.quality_gate(written)
    if raise_on_block:
        smoke.enforce_gate(gate)
    return BatchRun(silver, chosen, written, gate)


def process_batches(spark: SparkSession, dataset: str, landing_root: str, tables: ZoneTables,
                    batch_ids) -> None:
    """Raw, bronze and silver for several batches: one write per zone, each replacing exactly
    the partitions of those batches."""
    ids = sorted(batch_ids)
    start_batches(spark, tables.silver, ids)
    replace_batches(landing.read_batches(spark, landing_root, ids), tables.raw, ids)
    raw = read_table(spark, tables.raw).where(F.col(BATCH_COLUMN).isin(ids))
    replace_batches(CLEANSERS[dataset](raw), tables.bronze, ids)
    bronze = read_table(spark, tables.bronze).where(F.col(BATCH_COLUMN).isin(ids))
    replace_batches(bronze, tables.silver, ids)
    finish_batches(spark, tables.silver, ids)


def backfill(spark: SparkSession, dataset: str, landing_root: str, tables: ZoneTables,
             stop_after: int | None = None, chunk: int | None = None) -> DataFrame:
    """Process every landing batch not yet in silver, in ascending batch id.

    Batches go through the zones ``chunk`` at a time (all at once by default), one distributed
    write per zone and chunk. Resumable: a batch counts as done only once its silver rows are
    written to their end, and redoing a half-finished batch replaces its partitions, so stopping
    anywhere and starting again gives the same tables. ``stop_after`` processes at most that
    many batches. Returns the whole silver table.
    """
    pending = sorted(set(landing.batch_folders(spark, landing_root))
                     - completed_batches(spark, tables.silver))
    if stop_after is not None:
        pending = pending[:stop_after]
    step = chunk or max(len(pending), 1)
    for start in range(0, len(pending), step):
        process_batches(spark, dataset, landing_root, tables, pending[start:start + step])
    return read_table(spark, tables.silver)
