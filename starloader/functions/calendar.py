"""Calendar expressions: integer date keys and date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: str | Column) -> Column:
    """Integer ``yyyyMMdd`` key of a DATE (``year*10000 + month*100 + day``)."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d: str | Column) -> dict[str, Column]:
    """Calendar parts of a DATE.

    ``week`` is the ISO-8601 week number kept beside the calendar year, so
    2024-12-30 is year 2024, week 1. ``day_of_week`` counts Sunday as 1.
    """
    d = F.col(d) if isinstance(d, str) else d
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "week": F.weekofyear(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "day_of_week": F.dayofweek(d).cast("int"),
    }


def week_start(d: str | Column) -> Column:
    """The Monday that starts the week of a DATE."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_trunc("week", d).cast("date")
