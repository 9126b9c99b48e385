"""Incremental ingestion of scrape-counter files.

Counter files land in a folder over time. A Structured Streaming file source
with ``trigger(availableNow=True)`` remembers in its checkpoint which files it
has processed, so each run reads only new files and a stopped run resumes
where it left off. Every micro-batch is written once per epoch through a
staging folder (see ``streaming.sinks``), so a replayed batch cannot double
rows. All files that are new form one micro-batch: each batch reads the stored
days that it touches, and many small ones would read the same days again and again.

``ingest_social_counters`` writes the clean counter table partitioned by
``mention_date`` plus a quarantine of unusable rows. A row already stored is
found by its id in only the stored partitions of the days the batch touches, so
deduplication cost follows the batch, not the table.

``incremental_social_rollup`` keeps the hourly rollup: each batch's new
distinct rows are aggregated and merged with the stored groups of the same days
(sums and counts add up, latest times take the maximum). Only these days are
written anew; the others stay as the last batch that touched them left them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapewatch.schemas import SOCIAL_MONITORING, SUCCESS
from scrapewatch.session import new_run_dir
from scrapewatch.sources.versions import path_exists
from scrapewatch.streaming.jobs import file_stream
from scrapewatch.streaming.sinks import epoch_dir, read_epochs, run_available, write_epoch_once

COLUMNS = [f.name for f in SOCIAL_MONITORING.fields]
ROLLUP_KEYS = ["platform", "mention_date", "mention_datetime", "keywords", "filter_criteria"]
_ROW_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SOCIAL_MONITORING.fields)
_ROLLUP_SCHEMA = (
    "platform string, mention_date date, mention_datetime timestamp_ntz, keywords string, filter_criteria string, "
    "total_scraped bigint, total_filtered bigint, last_updated timestamp_ntz, success_count bigint, row_count bigint"
)


def is_bad_counter() -> Column:
    """Unusable counter rows: no event time, or a negative count."""
    return (
        F.col("mention_datetime").isNull()
        | F.coalesce(F.col("scraped_count") < 0, F.lit(False))
        | F.coalesce(F.col("filtered_count") < 0, F.lit(False))
    )


def _stored(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    return read_epochs(spark, root, f"{schema}, epoch long") if path_exists(spark, root) else None


def _touched_dates(rows: DataFrame) -> Column:
    """Condition that a stored row belongs to a day that ``rows`` has, as literals that prune partitions."""
    days = [r[0] for r in rows.select("mention_date").distinct().collect()]
    return F.col("mention_date").isin([d for d in days if d is not None]) | (F.lit(None in days) & F.col("mention_date").isNull())


def new_distinct_rows(batch: DataFrame, stored: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` once each, without those already stored, dealt to tasks by ``keys``.

    Rows with one id are copies, so ids decide what is stored. Only the days that the batch
    carries are read from the stored side.
    """
    fresh = batch.select(*COLUMNS).repartition(*keys).distinct()
    return fresh if stored is None else fresh.join(stored.where(_touched_dates(batch)).select("id"), "id", "left_anti")


def ingest_social_counters(spark: SparkSession, source_dir: str, out_dir: str, glob: str = "*.parquet") -> DataFrame:
    """Load new counter files into ``<out_dir>/clean`` and ``<out_dir>/quarantine``; return the clean table."""
    clean_root, quarantine_root = f"{out_dir}/clean", f"{out_dir}/quarantine"

    def load(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*COLUMNS)
        write_epoch_once(rows.where(is_bad_counter()).dropDuplicates(), quarantine_root, epoch_id)
        if path_exists(spark, epoch_dir(clean_root, epoch_id)):
            return
        good = new_distinct_rows(rows.where(~is_bad_counter()), _stored(spark, clean_root, _ROW_SCHEMA), ["id"])
        write_epoch_once(good, clean_root, epoch_id, partition_by=["mention_date"])

    stream = file_stream(spark, source_dir, glob, SOCIAL_MONITORING, files=None)
    run_available(
        lambda: stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    stored = _stored(spark, clean_root, _ROW_SCHEMA)
    return stored.select(*COLUMNS) if stored is not None else spark.createDataFrame([], SOCIAL_MONITORING)


def rollup_rows(rows: DataFrame) -> DataFrame:
    """The hourly rollup of a set of counter rows."""
    return rows.groupBy(*ROLLUP_KEYS).agg(
        F.sum("scraped_count").cast("bigint").alias("total_scraped"),
        F.sum("filtered_count").cast("bigint").alias("total_filtered"),
        F.max("last_updated").alias("last_updated"),
        F.count_if(F.col("scraping_status") == SUCCESS).alias("success_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def merge_rollups(old: DataFrame, delta: DataFrame) -> DataFrame:
    """Combine two rollups of disjoint row sets; NULL keys group together."""
    return old.unionByName(delta).groupBy(*ROLLUP_KEYS).agg(
        F.sum("total_scraped").cast("bigint").alias("total_scraped"),
        F.sum("total_filtered").cast("bigint").alias("total_filtered"),
        F.max("last_updated").alias("last_updated"),
        F.sum("success_count").cast("bigint").alias("success_count"),
        F.sum("row_count").cast("bigint").alias("row_count"),
    )


def _current_rollup(stored: DataFrame) -> DataFrame:
    """The rollup of each day as its last micro-batch left it."""
    newest = stored.groupBy("mention_date").agg(F.max("epoch").alias("newest")).withColumnRenamed("mention_date", "day")
    current = stored.join(F.broadcast(newest), F.col("mention_date").eqNullSafe(F.col("day")) & (F.col("epoch") == F.col("newest")), "left_semi")
    return current.select(*[c.split()[0] for c in _ROLLUP_SCHEMA.split(", ")])


def incremental_social_rollup(spark: SparkSession, source_dir: str, out_dir: str, glob: str = "*.parquet") -> DataFrame:
    """Keep ``<out_dir>/rollup`` current with new counter files; return the current rollup."""
    seen_root, rollup_root = f"{out_dir}/seen", f"{out_dir}/rollup"

    def merge(batch: DataFrame, epoch_id: int) -> None:
        if path_exists(spark, epoch_dir(rollup_root, epoch_id)):
            return
        seen, rollup = _stored(spark, seen_root, "id long, mention_date date"), _stored(spark, rollup_root, _ROLLUP_SCHEMA)
        # A batch that stopped halfway may have noted its own ids already.
        seen = None if seen is None else seen.where(F.col("epoch") != epoch_id)
        write_epoch_once(batch.select("id", "mention_date"), seen_root, epoch_id, partition_by=["mention_date"])
        merged = rollup_rows(new_distinct_rows(batch, seen, ROLLUP_KEYS))
        if rollup is not None:
            merged = merge_rollups(_current_rollup(rollup.where(_touched_dates(batch))), merged)
        write_epoch_once(merged, rollup_root, epoch_id, partition_by=["mention_date"])

    stream = file_stream(spark, source_dir, glob, SOCIAL_MONITORING, files=None)
    run_available(
        lambda: stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    stored = _stored(spark, rollup_root, _ROLLUP_SCHEMA)
    return _current_rollup(stored) if stored is not None else spark.createDataFrame([], _ROLLUP_SCHEMA)


def ingest_social_counters_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the counter files stored under ``tables_dir`` into a fresh clean table."""
    return ingest_social_counters(
        spark, tables_dir, out_dir or new_run_dir(spark, "ingest"), glob="social_monitoring*.parquet"
    )


def incremental_social_rollup_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the hourly rollup from the counter files stored under ``tables_dir``."""
    return incremental_social_rollup(
        spark, tables_dir, out_dir or new_run_dir(spark, "rollup"), glob="social_monitoring*.parquet"
    )


# The clean table and the rollup after all files are processed, as batch SQL.
CLEAN_COUNTERS_SQL = """
SELECT DISTINCT * FROM social_monitoring
WHERE mention_datetime IS NOT NULL AND NOT COALESCE(scraped_count < 0, false)
  AND NOT COALESCE(filtered_count < 0, false)
"""

HOURLY_ROLLUP_SQL = """
SELECT platform, mention_date, mention_datetime, keywords, filter_criteria,
       CAST(SUM(scraped_count) AS BIGINT) AS total_scraped, CAST(SUM(filtered_count) AS BIGINT) AS total_filtered,
       MAX(last_updated) AS last_updated,
       CAST(COUNT(*) FILTER (WHERE scraping_status = 'SUCCESS') AS BIGINT) AS success_count,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT * FROM social_monitoring) GROUP BY ALL
"""
