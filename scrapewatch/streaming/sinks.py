"""Exactly-once sinks for micro-batches on plain Parquet storage.

Each micro-batch (epoch) is written to its own folder ``<root>/epoch=<n>``
through a staging folder and a rename, and skipped when that folder already
exists. A batch replayed after a failure therefore never lands twice, and a
half-written batch is never visible.

``KeyedChanges`` stores the rows an update-mode aggregation emits; the current
table is the latest row per key across epochs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrapewatch.sources.versions import path_exists, write_version


def epoch_dir(root: str, epoch_id: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch_id:012d}"


def write_epoch_once(df: DataFrame, root: str, epoch_id: int, partition_by: list[str] | None = None) -> bool:
    """Write one micro-batch to its epoch folder unless a previous attempt already did."""
    target = epoch_dir(root, epoch_id)
    if path_exists(df.sparkSession, target):
        return False
    if partition_by:
        # Few files per partition value; adaptive execution still splits a hot value.
        df = df.hint("rebalance", *partition_by)
    write_version(df, target, partition_by)
    return True


def read_epochs(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All epoch folders of ``root`` as one table with an ``epoch`` column."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def latest_epoch_dir(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The folder of the last micro-batch written under ``root``, or of the last one earlier than ``before``."""
    if not path_exists(spark, root):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("epoch="))
    if before is not None:
        names = [n for n in names if int(n.removeprefix("epoch=")) < before]
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


class KeyedChanges:
    """Sink for update-mode aggregations: changed rows per epoch, latest per key on read.

    With ``publish``, each batch also writes the whole current table, so that other
    readers find it ready; this suits tables of few keys.
    """

    def __init__(self, root: str, keys: Sequence[str], publish: bool = False):
        self.root = root
        self.keys = list(keys)
        self.current = f"{root.rstrip('/')}-current" if publish else None

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        write_epoch_once(batch, self.root, epoch_id)
        if self.current:
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema.fields)
            write_epoch_once(self._latest(batch.sparkSession, schema), self.current, epoch_id)

    def _latest(self, spark: SparkSession, schema: str) -> DataFrame:
        changes = read_epochs(spark, self.root, f"{schema}, epoch long")
        values = [c for c in changes.columns if c not in self.keys and c != "epoch"]
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The current table; empty before the first batch."""
        if not path_exists(spark, self.root):
            return spark.createDataFrame([], schema)
        if self.current and (published := latest_epoch_dir(spark, self.current)):
            return spark.read.schema(schema).parquet(published)
        return self._latest(spark, schema)


def run_available(query_builder: Callable[[], StreamingQuery]) -> None:
    """Start a query that processes everything available, then wait for it."""
    query = query_builder()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
