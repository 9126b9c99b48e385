"""Timestamped CSV exports of managed tables.

The file follows the spreadsheet conventions users download: UTF-8, a header,
comma separators, double quotes only around fields holding a comma, quote or
line break (inner quotes doubled), NULL and '' both as an empty field, padding
and non-ASCII kept. Booleans are written True/False, decimals keep their scale
and a timestamp column carries six fraction digits only when one of its values
has microseconds. Spark writes the logical file as a folder of part files,
each with the header, so the export runs in parallel at any size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, TimestampNTZType, TimestampType

from scrapewatch.functions.timeutil import as_datetime
from scrapewatch.sources.versions import publish_dir, remove_own_dir, staging_path

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def export_file_name(table_name: str, as_of: str | datetime) -> str:
    """``<table>_YYYYmmdd_HHMMSS.csv`` from the export time."""
    return f"{table_name}_{as_datetime(as_of).strftime('%Y%m%d_%H%M%S')}.csv"


def _timestamp_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (TimestampType, TimestampNTZType))]


def columns_with_micros(df: DataFrame) -> set[str]:
    """Timestamp columns holding at least one value with a fraction of a second."""
    names = _timestamp_columns(df)
    if not names:
        return set()
    flags = df.agg(
        *[
            F.max(F.coalesce(F.date_format(F.col(n), "SSSSSS") != "000000", F.lit(False))).alias(n)
            for n in names
        ]
    ).first()
    return {n for n in names if flags is not None and flags[n]}


def csv_text_columns(df: DataFrame, with_micros: set[str]) -> list[Column]:
    """Every column as the text the CSV file holds."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, BooleanType):
            text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            text = F.date_format(c, MICROS_FORMAT if f.name in with_micros else SECONDS_FORMAT)
        else:
            text = c.cast("string")
        out.append(text.alias(f.name))
    return out


def write_csv(df: DataFrame, location: str) -> None:
    """Write ``df`` as the CSV folder ``location``, all or nothing."""
    spark = df.sparkSession
    text = df.select(*csv_text_columns(df, columns_with_micros(df)))
    staged = staging_path(location)
    try:
        text.write.options(**CSV_OPTIONS).mode("errorifexists").csv(staged)
        publish_dir(spark, staged, location)
    except BaseException:
        remove_own_dir(spark, staged)
        raise


def export_csv(df: DataFrame, out_dir: str, table_name: str, as_of: str | datetime) -> DataFrame:
    """Export ``df`` as ``<out_dir>/<table>_YYYYmmdd_HHMMSS.csv``.

    Returns one row: ``file_name`` and ``rows``, the number of data rows written.
    """
    name = export_file_name(table_name, as_of)
    write_csv(df, f"{out_dir.rstrip('/')}/{name}")
    rows = df.count()
    return df.sparkSession.createDataFrame([(name, rows)], "file_name string, rows bigint")
