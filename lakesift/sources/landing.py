"""Landing folders: one Parquet folder per batch, named by its integer batch id.

Batch ids are integers, not dates: the first is 20250101 and each new batch takes the largest
existing id plus 100 (20251201 is followed by 20251301). Entries whose names are not integers are
ignored. Folder names with leading zeros compare by integer value, and folders of the same value
are one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.operators.batches import BATCH_COLUMN, stamp_batch
from lakesift.sources import fs

FIRST_BATCH_ID = 20250101
BATCH_STEP = 100


def batch_folders(spark: SparkSession, root: str) -> dict[int, list[str]]:
    """Integer batch id -> its folder names, for every integer-named folder under ``root``."""
    found: dict[int, list[str]] = {}
    for name in fs.list_dirs(spark, root):
        if name.isdigit():
            found.setdefault(int(name), []).append(name)
    return found


def latest_batch_id(spark: SparkSession, root: str) -> int:
    """The numerically largest batch folder; an empty root is an error."""
    folders = batch_folders(spark, root)
    if not folders:
        raise FileNotFoundError(f"no integer-named batch folder under {root}")
    return max(folders)


def read_batch(spark: SparkSession, root: str, batch_id: int | None = None
               ) -> tuple[DataFrame, int]:
    """Rows of one landing batch (the newest by default) stamped with its int ``batch_id``."""
    folders = batch_folders(spark, root)
    if not folders:
        raise FileNotFoundError(f"no integer-named batch folder under {root}")
    chosen = max(folders) if batch_id is None else int(batch_id)
    if chosen not in folders:
        raise FileNotFoundError(f"batch {chosen} not found under {root}")
    names = folders[chosen]
    df = spark.read.option("mergeSchema", len(names) > 1).parquet(*[f"{root.rstrip('/')}/{n}" for n in names])
    if BATCH_COLUMN in df.columns:
        df = df.drop(BATCH_COLUMN)
    return stamp_batch(df, chosen), chosen


def read_latest_batch(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The newest landing batch and its id."""
    return read_batch(spark, root)


def next_batch_id(spark: SparkSession, root: str) -> int:
    """20250101 for a root with no batch folder, else the largest id plus 100."""
    folders = batch_folders(spark, root)
    return FIRST_BATCH_ID if not folders else max(folders) + BATCH_STEP


def write_batch(df: DataFrame, root: str, batch_id: int | None = None) -> int:
    """Land ``df`` as a new batch folder and return its id; an existing batch is never replaced."""
    spark = df.sparkSession
    new_id = next_batch_id(spark, root) if batch_id is None else int(batch_id)
    target = f"{root.rstrip('/')}/{new_id}"
    if new_id in batch_folders(spark, root) or fs.exists(spark, target):
        raise FileExistsError(f"batch {new_id} already exists under {root}")
    rows = df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df
    rows.write.mode("errorifexists").parquet(target)
    return new_id


def read_batches(spark: SparkSession, root: str, batch_ids) -> DataFrame:
    """Several landing batches as one scan, each row stamped with its folder's batch id.

    One relation over all the folders (footers merged once), so a column that only newer
    batches carry reads NULL in older ones; the id comes from each file's folder name.
    """
    folders = batch_folders(spark, root)
    ids = sorted(int(b) for b in batch_ids)
    missing = [b for b in ids if b not in folders]
    if missing:
        raise FileNotFoundError(f"batches {missing} not found under {root}")
    base = root.rstrip("/")
    df = spark.read.option("mergeSchema", "true").parquet(*[f"{base}/{n}" for b in ids for n in folders[b]])
    if BATCH_COLUMN in df.columns:
        df = df.drop(BATCH_COLUMN)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)/[^/]*$", 1)
    return df.withColumn(BATCH_COLUMN, folder.cast("int"))
