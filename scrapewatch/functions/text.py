"""Text predicates used by search and by URL grouping."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java regex flags: case-insensitive with Unicode case folding and Unicode
# character classes, so 'école' finds 'ÉCOLE'.
UNICODE_IGNORE_CASE = "(?iU)"

INT64_MAX = 2**63 - 1


def cell_text(c: Column) -> Column:
    """A cell as searchable text: Spark's standard cast to string."""
    return c.cast("string")


def regex_matches(c: Column, term: str) -> Column:
    """The cell's text contains a case-insensitive match of ``term``; NULL never matches."""
    return cell_text(c).rlike(UNICODE_IGNORE_CASE + term)


def any_cell_matches(df: DataFrame, term: str, columns: Iterable[str] | None = None) -> Column:
    """True when any one cell matches; a match never spans two cells."""
    names = list(columns) if columns is not None else df.columns
    preds = [F.coalesce(regex_matches(F.col(name), term), F.lit(False)) for name in names]
    if not preds:
        return F.lit(False)
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def is_ascii_digits(term: str) -> bool:
    return term != "" and all("0" <= ch <= "9" for ch in term)


def id_or_text_predicate(df: DataFrame, term: str, id_column: str = "id") -> Column:
    """The record selection of the edit and delete forms.

    Empty term: nothing. All ASCII digits: ``id`` equals its value (nothing when
    beyond 64-bit range), with no fallback to text. Otherwise a regex search over
    every cell.
    """
    if term == "":
        return F.lit(False)
    if is_ascii_digits(term):
        value = int(term)
        if value > INT64_MAX:
            return F.lit(False)
        return F.coalesce(F.col(id_column) == F.lit(value), F.lit(False))
    return any_cell_matches(df, term)


def url_host(url: Column) -> Column:
    """Lower-cased text between '://' and the next '/' (or the end).

    NULL when the URL is NULL, '' or has no '://'.
    """
    has_scheme = F.instr(url, "://") > 0
    host = F.regexp_extract(url, r"://([^/]*)", 1)
    return F.when(has_scheme, F.lower(host))


def source_key(url: Column) -> Column:
    """URL with scheme and host lower-cased and one trailing '/' removed.

    The path keeps its case and spaces. A URL without '://' keeps its text.
    """
    head = F.regexp_extract(url, r"(?s)^(.*?://[^/]*)", 1)
    rest = F.substring(url, F.length(head) + 1, F.lit(2**31 - 1))
    return _drop_one_trailing_slash(F.concat(F.lower(head), rest))


def _drop_one_trailing_slash(c: Column) -> Column:
    return F.when(F.endswith(c, F.lit("/")), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
