"""Landing files as a stream: into the raw table, and into a table of current rows.

The file source lists ``<landing root>/<batch id>/`` each trigger and records every file it has
handed out in the checkpoint, so a restarted query never reads a file twice and picks up files
that arrive late in an old batch folder. The batch id comes from the folder name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakesift.operators.batches import BATCH_COLUMN
from lakesift.operators.current import newest_rows
from lakesift.sources.tables import append_once
from lakesift.streaming.derived import read_derived_table, start_derived_table, start_stream, stream_id

# Longer than any file has existed, so that none is skipped for being older than the newest one.
MAX_FILE_AGE = "100000d"


def landing_stream(spark: SparkSession, landing_root: str, schema: StructType | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows of every Parquet file under ``<root>/<batch id>/``, with ``batch_id``.

    Without a ``schema`` the stream reads all columns that any file has when it starts, so a
    column that appears later is taken up by the next start; older files read NULL there.
    """
    files = f"{landing_root.rstrip('/')}/[0-9]*/"
    schema = schema or spark.read.option("mergeSchema", "true").parquet(files).schema
    data_schema = StructType([f for f in schema.fields if f.name != BATCH_COLUMN])
    reader = spark.readStream.schema(data_schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)/[^/]*$", 1)
    return reader.parquet(files).withColumn(BATCH_COLUMN, folder.cast("int")).where(F.col(BATCH_COLUMN).isNotNull())


def start_raw_ingest(spark: SparkSession, landing_root: str, raw_table: str, checkpoint: str,
                     schema: StructType | None = None, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream into ``raw_table``, a zone table that batch loads may write as well.

    With ``available_now`` it stops after every file that has not been ingested yet. Each
    micro-batch is appended exactly once, also when it is repeated after a failure.
    """
    def take(rows: DataFrame, number: int) -> None:
        append_once(rows, raw_table, f"{stream_id(spark, checkpoint)}-{number}")

    return start_stream(landing_stream(spark, landing_root, schema, max_files_per_trigger), take, checkpoint, available_now)


def start_current_rows(spark: SparkSession, landing_root: str, table: str, checkpoint: str, key: str,
                       columns: Sequence[str] = (), available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the newest row of every ``key`` in ``table``, whatever order files arrive in.

    Rows of one batch and landing time are ranked by their values, ``columns`` first.
    """
    def newest(rows: DataFrame) -> DataFrame:
        order = [c for c in columns if c in rows.columns]
        return newest_rows(rows.select(*order, *sorted(set(rows.columns) - set(order))), key)

    return start_derived_table(landing_stream(spark, landing_root, None, max_files_per_trigger), table, checkpoint, key, newest,
                               available_now=available_now)


def read_current_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table kept by :func:`start_current_rows`."""
    return read_derived_table(spark, table)
