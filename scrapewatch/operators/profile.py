"""Schema-driven views of any table: column selection, profiles and form descriptions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapewatch.functions.timeutil import ts_lit
from scrapewatch.functions.types import input_class, is_categorical, is_numeric
from scrapewatch.schemas import SYSTEM_COLUMNS


def _quoted(name: str):
    return F.col(f"`{name}`")


def select_numeric(df: DataFrame) -> DataFrame:
    """Only the integer, decimal, float and double columns, in table order."""
    return df.select(*[_quoted(f.name) for f in df.schema.fields if is_numeric(f.dataType)])


def select_categorical(df: DataFrame) -> DataFrame:
    """Only text, date, timestamp, binary and nested columns, in table order."""
    return df.select(*[_quoted(f.name) for f in df.schema.fields if is_categorical(f.dataType)])


def editable_fields(df: DataFrame):
    """Columns other than the system columns (compared ignoring case)."""
    system = {c.lower() for c in SYSTEM_COLUMNS}
    return [f for f in df.schema.fields if f.name.lower() not in system]


def table_profile(df: DataFrame, as_of: str | datetime) -> DataFrame:
    """One row: records, top-level columns, numeric columns and the profiling time."""
    numeric = sum(1 for f in df.schema.fields if is_numeric(f.dataType))
    return df.agg(F.count(F.lit(1)).alias("total_records")).select(
        "total_records",
        F.lit(len(df.columns)).cast("int").alias("total_columns"),
        F.lit(numeric).cast("int").alias("numeric_columns"),
        ts_lit(as_of).alias("profiled_at"),
    )


def add_form_columns(df: DataFrame, id_column: str = "id") -> DataFrame:
    """One row per editable column: position, name, SQL type, input class and an example.

    The example comes from the row with the smallest id, found by one
    ``min_by`` aggregate instead of a sort; all examples are NULL for an
    empty table.
    """
    fields = editable_fields(df)
    first = df.agg(
        F.min_by(F.struct(*[_quoted(f.name).cast("string").alias(f"c{i}") for i, f in enumerate(fields)]), F.col(id_column)).alias("r")
    )
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(input_class(f.dataType)).alias("input_class"),
            F.col(f"r.c{i}").alias("example"),
        )
        for i, f in enumerate(fields)
    ]
    return first.select(F.inline(F.array(*rows)))


#: What the edit form shows for NULL, by input class; dates stay empty.
NULL_SHOWN = {"integer": "0", "float": "0.0", "boolean": "false", "text": ""}


def managed_table_forms(tables: dict[str, DataFrame]) -> DataFrame:
    """The form columns of each named table, with the value shown for NULL and whether records can be edited."""
    forms = None
    for name, df in tables.items():
        shown = F.lit(None).cast("string")
        for kind, text in NULL_SHOWN.items():
            shown = F.when(F.col("input_class") == kind, text).otherwise(shown)
        can_edit = df.select(df.columns[0]).limit(1).agg(F.count("*") > 0).scalar() if "id" in df.columns else F.lit(False)
        form = add_form_columns(df, df.columns[0]).select(
            F.lit(name).alias("table_name"), "column_name", "position", "data_type", "input_class", "example", shown.alias("null_shown"), can_edit.alias("can_edit")
        )
        forms = form if forms is None else forms.union(form)
    return forms


SELECT_NUMERIC_TARGETS_SQL = "SELECT id, owner_id, priority, daily_quota, weight FROM scrape_targets"

SELECT_CATEGORICAL_NEWS_SQL = "SELECT portal_url, status, failure_code, article_errors, updated_at FROM news_status"
