"""All-or-nothing table versions on a Hadoop-compatible file system.

A version is written to a hidden staging folder next to the target and renamed
into place once Spark's commit has finished, so readers never see a partial
version. An existing target is refused and left untouched; a failed write
removes only the staging folder this call created.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _fs_and_path(spark, location)
    return bool(fs.exists(path))


def publish_dir(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a finished staging folder to ``target``; refuse an existing target."""
    fs, src = _fs_and_path(spark, staged)
    _, dst = _fs_and_path(spark, target)
    if fs.exists(dst):
        raise FileExistsError(f"target already exists: {target}")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staged} as {target}")


def remove_own_dir(spark: SparkSession, location: str) -> None:
    """Delete a folder this process created (staging or scratch)."""
    fs, path = _fs_and_path(spark, location)
    if fs.exists(path):
        fs.delete(path, True)


def staging_path(target: str) -> str:
    parent, _, leaf = target.rstrip("/").rpartition("/")
    return f"{parent}/_staging-{leaf}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Store ``df`` as Parquet at ``target`` in one all-or-nothing step."""
    spark = df.sparkSession
    if path_exists(spark, target):
        raise FileExistsError(f"target already exists: {target}")
    staged = staging_path(target)
    try:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staged)
        publish_dir(spark, staged, target)
    except BaseException:
        remove_own_dir(spark, staged)
        raise
    return target


def write_table_version(df: DataFrame, target: str) -> DataFrame:
    """Store a new table version at ``target`` and return it as read back."""
    write_version(df, target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
