"""Session helpers: shared scratch locations and a default session builder."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Largest method, in bytes of bytecode, that HotSpot compiles by default (DontCompileHugeMethods).
JIT_METHOD_LIMIT = 8000
# Tells the scratch folders of this process apart from those of any other.
_PROCESS = uuid.uuid4().hex[:8]


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and lineage cuts go there so that every executor can reach them and a
    lost executor does not lose them. A local session that names none gets a folder under its SQL
    warehouse, recorded so that every later job uses the same place; on a cluster that folder may
    be one machine's disk, so the setting is required there.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_DIR_KEY, None
    )
    if not value:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError(f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        value = f"{warehouse}/_lakesift_scratch"
        spark.conf.set(CHECKPOINT_DIR_KEY, value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder (not created yet).

    Whatever is written there is removed when the session's JVM ends.
    """
    own = f"{shared_dir(spark)}/lakesift-{spark.sparkContext.applicationId}-{_PROCESS}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(own)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    # Only a folder that exists can be marked for removal.
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return f"{own}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    The stored copy is computed once however often it is used, and a lost executor costs only
    the tasks that it was running.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_session(app_name: str = "lakesift", master: str | None = None,
                  checkpoint_dir: str | None = None,
                  conf: Mapping[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs rely on.

    UTC session time keeps run timestamps and string casts of timestamps stable; adaptive
    execution re-plans shuffles and splits skewed join partitions at run time.

    Wide projections (the 29-field profile generator, cleansing over many columns) fuse into
    one generated method. The JVM does not JIT-compile methods over 8,000 bytes of bytecode, so
    such a stage would run interpreted, several times slower. A huge-method limit of 8,000 makes
    Spark run an oversized stage with per-operator generated code, which is compiled.

    ``conf`` adds or overrides settings (shuffle partitions, warehouse folder, ...).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.codegen.hugeMethodLimit", str(JIT_METHOD_LIMIT))
        .config("spark.ui.enabled", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_DIR_KEY, None):
        spark.conf.set(CHECKPOINT_DIR_KEY, checkpoint_dir)
    return spark
