"""Declared schemas of the scraping tables and the conventions around them."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOCIAL_MONITORING = _schema(
    ("id", LongType()),
    ("platform", StringType()),
    ("mention_date", DateType()),
    ("mention_datetime", TimestampNTZType()),
    ("scraped_count", LongType()),
    ("filtered_count", LongType()),
    ("keywords", StringType()),
    ("filter_criteria", StringType()),
    ("last_updated", TimestampNTZType()),
    ("scraping_status", StringType()),
)

NEWS_STATUS = _schema(
    ("id", LongType()),
    ("portal_url", StringType()),
    ("status", StringType()),
    ("failure_code", StringType()),
    ("article_errors", StringType()),
    ("updated_at", TimestampNTZType()),
)

PLATFORMS = _schema(
    ("platform", StringType()),
    ("api", StringType()),
    ("daily_limit", LongType()),
    ("ord", IntegerType()),
)

API_CALLS = _schema(
    ("call_id", LongType()),
    ("platform", StringType()),
    ("called_at", TimestampNTZType()),
    ("credits", LongType()),
    ("endpoint", StringType()),
)

# The editable columns of the scrape target table, in table order.
TARGET_EDITABLE = _schema(
    ("name", StringType()),
    ("platform", StringType()),
    ("target_url", StringType()),
    ("owner_id", LongType()),
    ("priority", IntegerType()),
    ("daily_quota", DecimalType(12, 2)),
    ("weight", DoubleType()),
    ("is_active", BooleanType()),
    ("start_date", DateType()),
    ("notes", StringType()),
    ("checked_at", TimestampNTZType()),
)

SCRAPE_TARGETS = StructType(
    [StructField("id", LongType(), True)]
    + list(TARGET_EDITABLE.fields)
    + [
        StructField("created_at", TimestampNTZType(), True),
        StructField("last_updated_at", TimestampNTZType(), True),
    ]
)

TARGET_EDITS = StructType(
    [
        StructField("edit_id", LongType(), True),
        StructField("op", StringType(), True),
        StructField("target_id", LongType(), True),
        StructField("edited_at", TimestampNTZType(), True),
    ]
    + list(TARGET_EDITABLE.fields)
)

NEWS_STATUS_HISTORY = StructType(
    [
        StructField("snapshot_id", LongType(), True),
        StructField("scraper_id", LongType(), True),
        StructField("status", StringType(), True),
        StructField("failure_code", StringType(), True),
        StructField("observed_at", TimestampNTZType(), True),
    ]
)

# Edits that carry only the columns named in ``fields``.
TARGET_PATCHES = StructType(
    [
        StructField("patch_id", LongType(), True),
        StructField("target_id", LongType(), True),
        StructField("patched_at", TimestampNTZType(), True),
        StructField("fields", ArrayType(StringType()), True),
    ]
    + list(TARGET_EDITABLE.fields)
)

NEWS_ERROR_LOG = _schema(
    ("log_id", LongType()),
    ("scraper_id", LongType()),
    ("logged_at", TimestampNTZType()),
    ("message", StringType()),
)

SEARCH_LOG = _schema(
    ("search_id", LongType()),
    ("searched_at", TimestampNTZType()),
    ("box", StringType()),
    ("term", StringType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "social_monitoring": SOCIAL_MONITORING,
    "news_status": NEWS_STATUS,
    "news_status_history": NEWS_STATUS_HISTORY,
    "platforms": PLATFORMS,
    "api_calls": API_CALLS,
    "scrape_targets": SCRAPE_TARGETS,
    "target_edits": TARGET_EDITS,
    "target_patches": TARGET_PATCHES,
    "news_error_log": NEWS_ERROR_LOG,
    "search_log": SEARCH_LOG,
}

# Managed tables carry these system columns; forms never edit them.
SYSTEM_COLUMNS = ("id", "created_at", "last_updated_at")

EDITABLE_COLUMNS = tuple(f.name for f in TARGET_EDITABLE.fields)

# Platforms of the trend report, in display order.
KNOWN_PLATFORMS = ("Facebook", "Twitter", "Instagram", "TikTok", "YouTube")

# News failure codes shown on the health page.
DEFAULT_FAILURE_CODES = ("NO_PORTAL", "NO_ARTICLE", "BAD_SEL")

# The only scrape status the reports treat as a success.
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Valid operations in the target edit log.
EDIT_OPS = ("insert", "update", "delete")
