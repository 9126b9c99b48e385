"""Caller-written SQL with named parameters.

Parameters are bound by Spark (``:name`` markers, ``IDENTIFIER(:t)`` for table
names), never spliced into the text, so values cannot change the statement.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, sql: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``sql`` with named parameters; errors raise instead of returning an empty frame."""
    if params:
        return spark.sql(sql, args=dict(params))
    return spark.sql(sql)


# Thirty-day scraped content per exact platform value, with the window bounds
# bound as parameters.
SCRAPED_SINCE_SQL = """
SELECT platform, CAST(SUM(scraped_count) AS BIGINT) AS total_scraped, COUNT(*) AS rows
FROM social_monitoring
WHERE mention_datetime BETWEEN :since AND :until AND platform IS NOT NULL
GROUP BY platform
"""
