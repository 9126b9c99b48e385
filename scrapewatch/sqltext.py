"""Filling parameters into the reference SQL kept beside each job.

The SQL constants are plain SQL over views named like the tables; their
parameters are written ``{as_of}``, ``{days}`` and so on. ``render`` turns
Python values into SQL literals.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import Any


class Raw(str):
    """SQL text passed through unchanged, such as a scalar subquery."""


def sql_literal(value: Any) -> str:
    if isinstance(value, Raw):
        return str(value)
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ', timespec='microseconds')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, timedelta):
        return f"INTERVAL '{int(value.total_seconds() * 1_000_000)} microseconds'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, (list, tuple)):
        return ", ".join(sql_literal(v) for v in value)
    return str(value)


def render(sql: str, **params: Any) -> str:
    return sql.format(**{k: sql_literal(v) for k, v in params.items()})


# Defaults the jobs use when no time is given: the end of the stored data.
DATA_END = Raw("(SELECT MAX(mention_datetime) FROM social_monitoring)")
LAST_CALL_DAY = Raw("(SELECT MAX(CAST(called_at AS DATE)) FROM api_calls)")
LAST_NEWS_UPDATE = Raw("(SELECT MAX(updated_at) FROM news_status)")
