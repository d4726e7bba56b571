"""Exact global ranks without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. For
tables that grow with the data, ``global_row_number`` range-partitions the
rows, numbers each range locally, and adds per-range offsets computed from
one count per range (a table bounded by the partition count, not the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloader.session import materialize

_PID = "__pid"
_LOCAL = "__local"


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number in ``order`` (which must be a total order).

    Rows are range-partitioned on ``order`` (balanced by sampling), numbered
    within their range by a window partitioned on the range id, and shifted
    by the row count of all earlier ranges.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn(_PID, F.spark_partition_id())
    # Sampled range bounds can differ when the plan runs twice, so both the rows
    # and the range sizes come from one written result.
    local = materialize(ranged.withColumn(_LOCAL, F.row_number().over(
        Window.partitionBy(_PID).orderBy(*order))))
    sizes = local.groupBy(_PID).agg(F.max(_LOCAL).alias("__n"))
    # One row per range: a table bounded by the partition count.
    offsets = sizes.select(_PID, (F.sum("__n").over(Window.orderBy(_PID)) - F.col("__n"))
                           .alias("__offset"))
    return (local.join(F.broadcast(offsets), _PID)
            .withColumn(name, F.col(_LOCAL) + F.col("__offset"))
            .drop(_PID, _LOCAL, "__offset"))


def ntile_from_rank(rank: Column, total: Column, n: int) -> Column:
    """``ntile(n)`` from a 1-based rank and the row count: consecutive buckets
    whose sizes differ by at most one, larger buckets first."""
    q = F.floor(total / n)
    rem = total - q * n
    big = rem * (q + 1)
    return F.when(rank <= big, F.ceil(rank / (q + 1))) \
        .otherwise(rem + F.ceil((rank - big) / q)).cast("int")
