"""Joins on time: the newest row up to a moment, and periods that overlap.

Both cut time into slices and work per key and slice, so that a key holding a
large part of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloader.functions.parsing import ntz

_EPOCH = "1970-01-01"


def _slice(time: Column | str, days: int) -> Column:
    day = F.datediff(F.col(time) if isinstance(time, str) else time, F.lit(_EPOCH).cast("date"))
    return F.floor(day / days)


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              columns: Sequence[str], slice_days: int = 30) -> DataFrame:
    """Add ``columns`` of the newest right row of the same key, not later than the left row.

    Rows of both sides are sorted together by time, and the last right row is
    carried forward; no left row meets all right rows of its key. Each slice of
    time starts with what was last known before it. Of right rows with equal
    times, the one with the greatest ``columns`` counts. Left rows without a
    match, key or time get NULLs. Both sides are read twice.
    """
    value = F.struct(*columns)
    known = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("k"), _slice(right_time, slice_days).alias("s"),
        F.col(right_time).alias("t"), value.alias("v"))
    rows = left.select(F.col(key).alias("k"), _slice(left_time, slice_days).alias("s"),
                       F.col(left_time).alias("t"), F.struct(*left.columns).alias("row"))

    # The last value of every slice, carried over to the slices that left rows ask for.
    newest = F.max(F.struct("t", "v"))
    per_slice = (known.select("k", "s", "t", "v", F.lit(False).alias("asked"))
                 .unionByName(rows.select("k", "s", F.lit(True).alias("asked")).distinct(),
                              allowMissingColumns=True)
                 .groupBy("k", "s").agg(F.max("asked").alias("asked"),
                                        newest.alias("last")))
    before = Window.partitionBy("k").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.col("last.t").isNotNull(), F.col("last.v"))
    carried = (per_slice.withColumn("v", F.last(last, ignorenulls=True).over(before))
               .where("asked and v is not null").select("k", "s", "v"))

    both = (known.unionByName(carried, allowMissingColumns=True)
            .unionByName(rows, allowMissingColumns=True))
    order = Window.partitionBy("k", "s").orderBy(
        F.col("t").asc_nulls_first(), F.col("row").isNotNull(), "v") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("found", F.last("v", ignorenulls=True).over(order))
            .where(F.col("row").isNotNull())
            .select("row.*", *[F.col(f"found.{c}").alias(c) for c in columns]))


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str], start: str, end: str,
                 slice_seconds: int = 3600) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose periods share more than an instant.

    Periods run from ``start`` to ``end``, which both sides have; one without
    both, or that does not end after it starts, overlaps nothing. Returns ``keys``,
    the structs ``left`` and ``right``, and the shared ``overlap_start`` and
    ``overlap_end``. Each period enters every slice of time it touches, and a pair
    counts in the first slice that both touch. Slices should be about as long as
    a usual period.
    """

    def sliced(side: DataFrame, name: str) -> DataFrame:
        first, last = (F.floor(F.timestamp_diff("SECOND", ntz(_EPOCH), F.col(c)) / slice_seconds)
                       for c in (start, end))
        return (side.where(F.col(start) < F.col(end))
                .select(*keys, F.struct(*side.columns).alias(name), first.alias(f"{name}_first"),
                        F.explode(F.sequence(first, last)).alias("slice")))

    shared_start = F.greatest(F.col(f"left.{start}"), F.col(f"right.{start}"))
    shared_end = F.least(F.col(f"left.{end}"), F.col(f"right.{end}"))
    return (sliced(left, "left").join(sliced(right, "right"), [*keys, "slice"])
            .where((F.col("slice") == F.greatest("left_first", "right_first"))
                   & (shared_start < shared_end))
            .select(*keys, "left", "right", shared_start.alias("overlap_start"),
                    shared_end.alias("overlap_end")))
