"""The JSON error log that news scrapers keep in ``article_errors``.

The log is a JSON array of ``{article_url, http_status, error, at}`` objects.
It can be '[]', truncated, not an array or NULL. Parsing goes through Spark's
variant type so each field is taken only when it has the expected JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def error_count(log: Column) -> Column:
    """Top-level elements of a JSON array; NULL for NULL, invalid or non-array text.

    The parser stops after the first complete value, so the text is tried inside an
    object and inside an array: whatever trails it breaks at least one of them. Objects
    that repeat a field name count as invalid.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), log, F.lit("}")))
    in_array = F.try_parse_json(F.concat(F.lit("["), log, F.lit("]")))
    return F.when(in_object.isNotNull() & in_array.isNotNull(), F.json_array_length(log))


def _field_type(element: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(element, f"$.{field}", "variant"))


def _text_field(element: Column, field: str) -> Column:
    return F.when(
        _field_type(element, field) == "STRING", F.try_variant_get(element, f"$.{field}", "string")
    )


def _int_field(element: Column, field: str) -> Column:
    return F.when(
        _field_type(element, field).isin(*_INTEGER_VARIANTS),
        F.try_variant_get(element, f"$.{field}", "int"),
    )


def explode_error_log(df: DataFrame, log_column: str, keep: list[str]) -> DataFrame:
    """One row per element of each row's JSON error log.

    Rows whose log is NULL, '[]', invalid JSON or not an array give no rows.
    Output: ``keep`` columns, ``entry_index`` (0-based), ``article_url``,
    ``http_status``, ``error`` and ``at`` (ISO text as wall-clock time; an offset in
    it is ignored), each NULL when absent or of another JSON type.
    """
    log = F.col(log_column)
    elements = df.where(error_count(log).isNotNull()).select(
        *keep, F.posexplode(F.from_json(log, "array<variant>")).alias("entry_index", "el")
    )
    el = F.col("el")
    return elements.select(
        *keep,
        F.col("entry_index").cast("int").alias("entry_index"),
        _text_field(el, "article_url").alias("article_url"),
        _int_field(el, "http_status").alias("http_status"),
        _text_field(el, "error").alias("error"),
        _text_field(el, "at").try_cast("timestamp_ntz").alias("at"),
    )
