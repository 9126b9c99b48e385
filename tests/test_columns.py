"""Columns that no schema declares stay in every managed table that a job returns or writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scrapewatch.plans import jobs
from scrapewatch.sources.tables import read_table

JOBS = [
    jobs.scan_registry_table, jobs.apply_target_edits, jobs.apply_partial_edits, jobs.insert_target_records, jobs.update_target_records,
    jobs.delete_target_records, jobs.write_table_version, jobs.normalize_blanks, jobs.search_records_report, jobs.find_records,
    jobs.merge_table_changes, jobs.select_categorical, jobs.edit_form_values,
]


@pytest.fixture(scope="module")
def wider(spark, sf0001, tmp_path_factory):
    """The smallest tables, with a column more in both managed ones."""
    folder = str(tmp_path_factory.mktemp("wider"))
    for name in ("news_status", "scrape_targets", "target_edits", "target_patches", "news_status_history"):
        table = read_table(spark, sf0001, name)
        if name in ("news_status", "scrape_targets"):
            table = table.withColumn("region", F.concat(F.lit("r"), F.col("id") % 7))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_undeclared_column_is_kept(spark, wider, job):
    rows = job(spark, wider).select("region").collect()
    assert any(r.region for r in rows)


def test_types_are_checked_and_missing_columns_are_null(spark, tmp_path):
    spark.range(3).select("id", F.lit("x").alias("priority"), F.lit(1).alias("more")).write.parquet(str(tmp_path / "scrape_targets.parquet"))
    table = read_table(spark, str(tmp_path), "scrape_targets")
    assert table.select("id", "more", "name").where("name is null").count() == 3
    with pytest.raises(Exception, match="priority"):
        table.select("priority").collect()
