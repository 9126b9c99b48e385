"""Display strings and alert bands shown next to the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Usage-percent thresholds of the credit alert bands: above 75 is critical,
# above 50 is a warning, otherwise ok.
CRITICAL_ABOVE = 75
WARNING_ABOVE = 50


def format_updated(ts: Column) -> Column:
    """A timestamp as 'dd/MM/yy HH:mm', or 'N/A' when NULL."""
    return F.coalesce(F.date_format(ts, "dd/MM/yy HH:mm"), F.lit("N/A"))


def format_count(c: Column) -> Column:
    """An integer with ',' between groups of three digits, e.g. '45,200'."""
    return F.format_number(c, 0)


def format_percent(c: Column) -> Column:
    """One decimal and '%', rounding the exact binary value half to even ('6.25' -> '6.2%')."""
    return F.concat(F.format_number(c.cast("double"), 1), F.lit("%"))


def usage_band(pct: Column) -> Column:
    """'critical' above 75, 'warning' above 50, else 'ok'; NULL for a NULL percent."""
    return (
        F.when(pct.isNull(), F.lit(None).cast("string"))
        .when(pct > CRITICAL_ABOVE, F.lit("critical"))
        .when(pct > WARNING_ABOVE, F.lit("warning"))
        .otherwise(F.lit("ok"))
    )


def rate_pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a ratio of sums, 0.0 unless ``whole > 0``."""
    return F.when(whole > 0, part.cast("double") / whole.cast("double") * 100.0).otherwise(
        F.lit(0.0)
    )


def share_pct(part: Column, whole: Column) -> Column:
    """``part * 100 / whole``; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double") * 100.0, F.nullif(whole, F.lit(0)).cast("double"))


def change_pct(now: Column, before: Column) -> Column:
    """``(now - before) * 100 / before``; NULL when ``before`` is 0."""
    return F.try_divide(
        (now - before).cast("double") * 100.0, F.nullif(before, F.lit(0)).cast("double")
    )
