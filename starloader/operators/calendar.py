"""Gapless calendar dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.functions.calendar import date_key, date_parts

DIM_DATE_COLUMNS = ["full_date", "date_sk", "year", "month", "day", "week", "quarter",
                    "day_of_week"]


def date_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row: least and greatest non-NULL date (NULLs if there are none)."""
    return df.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"))


def date_spine(bounds: DataFrame, lo: str = "min_date", hi: str = "max_date") -> DataFrame:
    """One row per day from ``lo`` to ``hi`` of each bounds row, both included.

    Rows with NULL bounds produce nothing, so an empty input gives an empty
    calendar instead of an error.
    """
    return (bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull())
            .select(F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("interval 1 day")))
                    .alias("full_date")))


def with_date_parts(days: DataFrame, column: str = "full_date") -> DataFrame:
    parts = date_parts(column)
    return days.select(F.col(column).alias("full_date"), date_key(column).alias("date_sk"),
                       *[v.alias(k) for k, v in parts.items()])


def date_dimension(dates: DataFrame, column: str,
                   extra_keys: DataFrame | None = None) -> DataFrame:
    """Calendar spanning every date in ``dates[column]``.

    ``extra_keys`` may hold integer ``date_sk`` values (for example of facts
    already stored) that the calendar must also span. The bounds are one
    global aggregate (partial per task), so no date list reaches the driver.
    """
    d = dates.select(F.col(column).alias("d"))
    if extra_keys is not None:
        d = d.unionByName(extra_keys.select(_from_key(F.col("date_sk")).alias("d")))
    return with_date_parts(date_spine(date_bounds(d, "d")))


def _from_key(k: Column) -> Column:
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"),
                       (k % 100).cast("int"))


def empty_dim_date(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "full_date date, date_sk int, year int, month int, "
                                     "day int, week int, quarter int, day_of_week int")
