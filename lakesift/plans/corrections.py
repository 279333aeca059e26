"""Corrections of landed tables: rows that were signed off replace those that were landed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.operators.batches import BATCH_COLUMN
from lakesift.session import stored
from lakesift.sources.tables import read_table, replace_batches

LISTING_KEY = ("property_id", BATCH_COLUMN)
# What only landed rows know, in the order that decides which of several rows is asked.
LANDED_FIELDS = ("record_created_timestamp", "record_created_filename", "_rescued_data")


def apply_changes(spark: SparkSession, table: str, signed_off: DataFrame, since: int, key: Sequence[str] = LISTING_KEY,
                  landed_fields: Sequence[str] = LANDED_FIELDS) -> DataFrame:
    """Make the batches from ``since`` on of a zone table say what ``signed_off`` says.

    Rows belong together by ``key``. A key with one distinct signed-off row gets that row once, with
    the ``landed_fields`` of its newest landed row; a landed key without any is deleted. A key with
    several different signed-off rows is in conflict and keeps its landed rows, as do rows that lack
    part of the key.

    Returns the keys with what was done: ``insert``, ``update``, ``delete`` or ``conflict``. Only
    batches that change are written again, and applying the same rows twice changes nothing more.
    """
    landed = read_table(spark, table)
    schema, own = landed.schema, [c for c in landed.columns if c not in landed_fields]
    recent = F.col(BATCH_COLUMN) >= since
    values = F.struct(*[F.col(f"`{c}`").cast(schema[c].dataType).alias(c) for c in own])
    keyed = lambda df: df.where(recent).dropna(subset=list(key)).groupBy(*key)
    # Equal extremes mean one distinct row, however often it is repeated.
    asked = keyed(signed_off).agg(F.min(values).alias("new"), F.max(values).alias("new_last"))
    present = keyed(landed).agg(F.count("*").alias("copies"), F.min(values).alias("old"), F.max(F.struct(*landed_fields)).alias("from"))
    action = (F.when(F.col("new").isNull(), "delete").when(F.col("new") != F.col("new_last"), "conflict")
              .when(F.col("old").isNull(), "insert").when((F.col("copies") > 1) | (F.col("new") != F.col("old")), "update"))
    plan = stored(asked.join(present, list(key), "full").select(*key, action.alias("action"), "new", "from").where(
        "action is not null"), "corrections")
    changes = plan.where("action <> 'conflict'")
    batches = sorted(r[0] for r in changes.select(BATCH_COLUMN).distinct().collect())
    if batches:
        columns = [F.col(f"from.`{c}`") if c in landed_fields else F.col(f"new.`{c}`") for c in landed.columns]
        kept = landed.where(F.col(BATCH_COLUMN).isin(batches)).join(changes, list(key), "left_anti").select(*landed.columns)
        corrected = kept.unionByName(changes.where("action <> 'delete'").select(*columns))
        # Stored first: the write replaces files that the rows are read from.
        replace_batches(stored(corrected, "corrected"), table, batches)
    return plan.select(*key, "action")
