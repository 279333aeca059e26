"""Thin helpers over the Hadoop FileSystem of the session (works for local, HDFS and object stores).

Only folder listings and existence checks go through the driver; data never does.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _path(spark, location)
    return bool(fs.exists(path))


def list_dirs(spark: SparkSession, location: str) -> list[str]:
    """Names of the sub-folders of ``location``; an absent location has none."""
    fs, path = _path(spark, location)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]


def list_entries(spark: SparkSession, location: str) -> list[str]:
    """Names of every entry (files and folders) directly under ``location``."""
    fs, path = _path(spark, location)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path)]


def make_dirs(spark: SparkSession, location: str) -> None:
    fs, path = _path(spark, location)
    fs.mkdirs(path)


def create_file(spark: SparkSession, location: str) -> None:
    """Create an empty file, with its folders; an existing one is an error."""
    fs, path = _path(spark, location)
    fs.create(path, False).close()


def move_file(spark: SparkSession, location: str, folder: str) -> None:
    """Move a file into ``folder``, which is created if needed, under its own name."""
    fs, path = _path(spark, location)
    _, target = _path(spark, folder)
    fs.mkdirs(target)
    if not fs.rename(path, target):
        raise OSError(f"cannot move {location} into {folder}")


def remove_dir(spark: SparkSession, location: str) -> None:
    """Remove a folder that the caller made itself."""
    fs, path = _path(spark, location)
    fs.delete(path, True)
