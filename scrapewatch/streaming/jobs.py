"""Live views kept by Structured Streaming over newly landed files.

Sources are folders where new Parquet files land; a glob picks the table's
files. Each job runs with ``trigger(availableNow=True)``: it processes what
has landed and stops, and the checkpoint under ``state_dir`` makes the next run
resume after the last processed file. Aggregations run in update mode and
write only changed rows through an exactly-once sink (``KeyedChanges``).

No watermark is set: late rows, even days late, must still count. State is
bounded by the number of groups (platforms, hours, failure codes), which
grows slowly, except for call-id deduplication, whose state holds every id
seen; on a cluster that state belongs in the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from scrapewatch.operators import silences
from scrapewatch.operators.mutate import distinct_edits, inserted_rows, split_edits, with_outcomes
from scrapewatch.schemas import API_CALLS, DEFAULT_FAILURE_CODES, NEWS_STATUS, SOCIAL_MONITORING, TARGET_EDITS
from scrapewatch.session import new_run_dir
from scrapewatch.sources.tables import read_table
from scrapewatch.sources.versions import path_exists
from scrapewatch.streaming.sinks import KeyedChanges, epoch_dir, latest_epoch_dir, read_epochs, run_available, write_epoch_once

FILES_PER_TRIGGER = 16


def file_stream(spark: SparkSession, source_dir: str, glob: str, schema, files: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """New Parquet files of the tables in ``source_dir`` that match ``glob``, read with the declared schema.

    A table is a file or a folder of part files; the glob picks tables, not part files. A
    micro-batch has at most so many ``files``, or all new ones.
    """
    reader = spark.readStream.schema(schema)
    if files is not None:
        reader = reader.option("maxFilesPerTrigger", files)
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob}")


def _state(spark: SparkSession, state_dir: str | None, label: str) -> str:
    return state_dir if state_dir is not None else new_run_dir(spark, label)


def _run_keyed(agg: DataFrame, state: str, keys: Sequence[str], publish: bool = False) -> KeyedChanges:
    sink = KeyedChanges(f"{state}/changes", keys, publish)
    run_available(
        lambda: agg.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return sink


def hour_start(column: str) -> Column:
    """The full hour of a zone-free time, whatever the session's time zone."""
    return F.expr(f"CAST(CAST({column} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({column}))")


def _counter_stream(spark, source_dir, glob):
    return file_stream(spark, source_dir, glob, SOCIAL_MONITORING)


def stream_platform_totals(spark, source_dir, glob="social_monitoring*.parquet", state_dir=None):
    """Scraped and kept totals, rows and latest write per exact non-NULL platform value."""
    state = _state(spark, state_dir, "stream-platform-totals")
    agg = (
        _counter_stream(spark, source_dir, glob)
        .where(F.col("platform").isNotNull())
        .groupBy("platform")
        .agg(
            F.sum("scraped_count").alias("total_scraped"),
            F.sum("filtered_count").alias("total_filtered"),
            F.count(F.lit(1)).alias("rows"),
            F.max("last_updated").alias("last_updated"),
        )
    )
    sink = _run_keyed(agg, state, ["platform"], publish=True)
    table = sink.read(spark, "platform string, total_scraped bigint, total_filtered bigint, rows bigint, last_updated timestamp_ntz")
    return table.select(
        "platform",
        F.coalesce("total_scraped", F.lit(0)).cast("bigint").alias("total_scraped"),
        F.coalesce("total_filtered", F.lit(0)).cast("bigint").alias("total_filtered"),
        "rows",
        "last_updated",
    )


def stream_hourly_mentions(spark, source_dir, glob="social_monitoring*.parquet", state_dir=None):
    """Event-time hourly sums per exact platform value (NULL included); late rows always count."""
    state = _state(spark, state_dir, "stream-hourly-mentions")
    agg = (
        _counter_stream(spark, source_dir, glob)
        .where(F.col("mention_datetime").isNotNull())
        .groupBy("platform", hour_start("mention_datetime").alias("window_start"))
        .agg(
            F.sum("scraped_count").alias("scraped"),
            F.sum("filtered_count").alias("kept"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    sink = _run_keyed(agg, state, ["platform", "window_start"])
    return sink.read(spark, "platform string, window_start timestamp_ntz, scraped bigint, kept bigint, rows bigint")


def stream_platform_status(spark, source_dir, glob="social_monitoring*.parquet", state_dir=None):
    """Status of the most recently written row per exact platform value, independent of arrival order."""
    state = _state(spark, state_dir, "stream-platform-status")
    agg = (
        _counter_stream(spark, source_dir, glob)
        .where(F.col("last_updated").isNotNull())
        .groupBy("platform")
        .agg(F.max(F.struct("last_updated", "mention_datetime", "id", "scraping_status")).alias("m"))
        .select("platform", F.col("m.last_updated").alias("last_updated"), F.col("m.scraping_status").alias("status"))
    )
    sink = _run_keyed(agg, state, ["platform"])
    return sink.read(spark, "platform string, last_updated timestamp_ntz, status string")


def stream_daily_credits(spark, source_dir, glob="api_calls*.parquet", state_dir=None):
    """Distinct calls and credits per (call day, exact platform value); a retried call counts once."""
    state = _state(spark, state_dir, "stream-daily-credits")
    agg = (
        file_stream(spark, source_dir, glob, API_CALLS)
        .where(F.col("called_at").isNotNull())
        .dropDuplicates(["call_id"])
        .groupBy(F.to_date("called_at").alias("day"), "platform")
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("credits").alias("used"))
    )
    sink = _run_keyed(agg, state, ["day", "platform"])
    table = sink.read(spark, "day date, platform string, calls bigint, used bigint")
    return table.select("day", "platform", "calls", F.coalesce("used", F.lit(0)).cast("bigint").alias("used"))


def stream_news_failures(spark, source_dir, glob="news_status{,_[0-9]*}.parquet", state_dir=None, codes=DEFAULT_FAILURE_CODES):
    """Rows per listed failure code from the scraper status stream."""
    state = _state(spark, state_dir, "stream-news-failures")
    agg = (
        file_stream(spark, source_dir, glob, NEWS_STATUS)
        .where(F.col("failure_code").isin(*codes))
        .groupBy("failure_code")
        .agg(F.count(F.lit(1)).alias("total_failures"))
    )
    sink = _run_keyed(agg, state, ["failure_code"])
    return sink.read(spark, "failure_code string, total_failures bigint")


def stream_dedup_counters(spark, source_dir, glob="social_monitoring*.parquet", state_dir=None):
    """Forward each counter row once per id to a clean Parquet table (file sink, exactly once)."""
    state = _state(spark, state_dir, "stream-dedup-counters")
    out = f"{state}/clean"
    deduped = _counter_stream(spark, source_dir, glob).dropDuplicates(["id"])
    run_available(
        lambda: deduped.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    if not path_exists(spark, out):
        return spark.createDataFrame([], SOCIAL_MONITORING)
    return spark.read.schema(SOCIAL_MONITORING).parquet(out)


def stream_silent_platforms(spark, source_dir, glob="social_monitoring*.parquet", state_dir=None, gap=silences.DELIVERY_GAP):
    """Platforms that stopped delivering, reported while the stream goes on.

    Each batch merges its deliveries into the stored runs, a few rows per platform, and moves
    the clock, the latest delivery of any platform. Silences that show then are added to
    ``<state_dir>/reports``, each once, also after a restart or a repeated batch. A late row can
    fill or shorten a silence; the returned table has what holds now. ``gap`` must stay the same
    for one ``state_dir``.
    """
    state = _state(spark, state_dir, "stream-silent-platforms")
    runs_root, reports_root = f"{state}/runs", f"{state}/reports"
    report_schema = "platform string, silent_from timestamp_ntz, resumed_at timestamp_ntz"

    def keep_runs(batch: DataFrame, epoch_id: int) -> None:
        runs = silences.delivery_runs(batch, gap)
        if earlier := latest_epoch_dir(spark, runs_root, before=epoch_id):
            runs = silences.merge_runs(runs.union(spark.read.schema(silences.RUN_SCHEMA).parquet(earlier)), gap)
        write_epoch_once(runs.coalesce(1), runs_root, epoch_id)
        found = silences.silences(spark.read.schema(silences.RUN_SCHEMA).parquet(epoch_dir(runs_root, epoch_id)), gap)
        if path_exists(spark, reports_root):
            reported = read_epochs(spark, reports_root, f"{report_schema}, epoch long").where(F.col("epoch") < epoch_id)
            found = found.join(reported, ["platform", "silent_from"], "left_anti")
        write_epoch_once(found.coalesce(1), reports_root, epoch_id)

    counters = _counter_stream(spark, source_dir, glob).select("platform", "last_updated")
    run_available(
        lambda: counters.writeStream.foreachBatch(keep_runs)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    latest = latest_epoch_dir(spark, runs_root)
    if latest is None:
        return spark.createDataFrame([], report_schema)
    return silences.silences(spark.read.schema(silences.RUN_SCHEMA).parquet(latest), gap)


#: Ids of the target table that share a bucket.
BUCKET_IDS = 100_000


def stream_apply_target_edits(
    spark, tables_dir, source_dir=None, glob="target_edits*.parquet", state_dir=None, bucket_ids=BUCKET_IDS
):
    """Apply the edit log to the scrape target table as edits land.

    The table is kept in buckets of neighbouring ids. A micro-batch adds its unseen edits to
    the stored log, then writes only the buckets that they touch anew, each from its original
    rows and all its edits in (edited_at, edit_id) order; so edits may arrive in any order. An
    insert that arrives late moves the ids of later ones, which touches their buckets too.
    Every step writes to its epoch's folder once, so a repeated batch changes nothing. Invalid
    edits go to the quarantine folder of their epoch.
    """
    state = _state(spark, state_dir, "stream-target-edits")
    base = read_table(spark, tables_dir, "scrape_targets")
    log_root, table_root, touched_root = f"{state}/edit_log", f"{state}/table", f"{state}/touched"
    log_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TARGET_EDITS.fields)
    table_schema = StructType([*base.schema.fields, StructField("id_bucket", LongType()), StructField("epoch", LongType())])

    def bucket(column: str) -> Column:
        return F.floor(F.col(column) / bucket_ids).cast("long").alias("id_bucket")

    def log() -> DataFrame:
        return read_epochs(spark, log_root, f"{log_schema}, epoch long")

    def stored_table() -> DataFrame:
        return spark.read.option("basePath", table_root).schema(table_schema).parquet(table_root)

    # Epoch 0 of the table has the original rows; those of the stream follow from 1 on.
    write_epoch_once(base.withColumn("id_bucket", bucket("id")), table_root, 0, ["id_bucket"])
    write_epoch_once(base.select(bucket("id")).distinct(), touched_root, 0)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        fresh = distinct_edits(batch)
        if path_exists(spark, log_root):
            fresh = fresh.join(log().where(F.col("epoch") < epoch_id).select("edit_id"), "edit_id", "left_anti")
        write_epoch_once(fresh.select(*TARGET_EDITS.fieldNames()), log_root, epoch_id)
        added, quarantined = split_edits(log().where(F.col("epoch") == epoch_id).drop("epoch"))
        write_epoch_once(quarantined, f"{state}/quarantine", epoch_id)

        original = stored_table().where(F.col("epoch") == 0)
        valid, _ = split_edits(log().where(F.col("epoch") <= epoch_id).drop("epoch"))
        place = F.struct("edited_at", "edit_id")
        inserts = valid.where(F.col("op") == "insert").select(place.alias("place"))
        first = added.where(F.col("op") == "insert").agg(F.min(place)).scalar()
        counts = inserts.agg(F.count("*").alias("all"), F.count_if(F.col("place") >= first).alias("moved")).first()
        last_id = (original.agg(F.max("id")).first()[0] or 0) + counts["all"]
        edited = added.where((F.col("op") != "insert") & (F.col("target_id") <= last_id)).select(bucket("target_id"))
        moved = spark.range(last_id - counts["moved"] + 1, last_id + 1).select(bucket("id"))
        write_epoch_once(edited.union(moved).distinct(), touched_root, epoch_id + 1)

        touched = F.broadcast(spark.read.schema("id_bucket long").parquet(epoch_dir(touched_root, epoch_id + 1)))
        rows = original.join(touched, "id_bucket", "left_semi").select(*base.columns)
        edits = valid.withColumn("id_bucket", bucket("target_id")).join(touched, "id_bucket", "left_semi").drop("id_bucket")
        new_rows = inserted_rows(original.select(*base.columns), valid).withColumn("id_bucket", bucket("id")).join(touched, "id_bucket", "left_semi").drop("id_bucket")
        merged = with_outcomes(rows, new_rows, edits)
        write_epoch_once(merged.withColumn("id_bucket", bucket("id")), table_root, epoch_id + 1, ["id_bucket"])

    edits = file_stream(spark, source_dir or tables_dir, glob, TARGET_EDITS)
    run_available(
        lambda: edits.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    # A bucket's rows are those of the last epoch that touched it, which may have left none.
    current = read_epochs(spark, touched_root, "id_bucket long, epoch long").groupBy("id_bucket").agg(F.max("epoch").alias("epoch"))
    return stored_table().join(F.broadcast(current), ["id_bucket", "epoch"], "left_semi").select(*base.columns)


# Final results of the streams stated as batch SQL over the whole tables.
STREAM_PLATFORM_TOTALS_SQL = """
SELECT platform, CAST(COALESCE(SUM(scraped_count), 0) AS BIGINT) AS total_scraped,
       CAST(COALESCE(SUM(filtered_count), 0) AS BIGINT) AS total_filtered,
       CAST(COUNT(*) AS BIGINT) AS rows, MAX(last_updated) AS last_updated
FROM social_monitoring WHERE platform IS NOT NULL GROUP BY platform
"""

STREAM_HOURLY_MENTIONS_SQL = """
SELECT platform, date_trunc('hour', mention_datetime) AS window_start,
       CAST(SUM(scraped_count) AS BIGINT) AS scraped, CAST(SUM(filtered_count) AS BIGINT) AS kept,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM social_monitoring WHERE mention_datetime IS NOT NULL GROUP BY ALL
"""

STREAM_PLATFORM_STATUS_SQL = """
SELECT platform, MAX(last_updated) AS last_updated,
       arg_max(scraping_status, (last_updated, COALESCE(mention_datetime, TIMESTAMP '0001-01-01 00:00:00'), id)) AS status
FROM social_monitoring WHERE last_updated IS NOT NULL GROUP BY platform
"""

STREAM_DAILY_CREDITS_SQL = """
WITH c AS (SELECT DISTINCT call_id, CAST(called_at AS DATE) AS day, platform, credits
           FROM api_calls WHERE called_at IS NOT NULL)
SELECT day, platform, CAST(COUNT(*) AS BIGINT) AS calls, CAST(COALESCE(SUM(credits), 0) AS BIGINT) AS used
FROM c GROUP BY ALL
"""

STREAM_DEDUP_COUNTERS_SQL = "SELECT DISTINCT * FROM social_monitoring"
