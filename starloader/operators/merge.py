"""Upserts and slowly changing dimensions as pure DataFrame functions.

Parquet has no in-place MERGE, so every mutation here is a function
``(current, incoming) -> next`` that the caller writes as a new snapshot.
Each incremental function is one join; the replay functions rebuild a whole
history in one partitioned window pass instead of looping over loads.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloader.functions.parsing import ntz

_PRESENT = "__src_present"


class DuplicateKeyError(ValueError):
    pass


class AsOfError(ValueError):
    pass


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Raise when any key occurs twice. One partial aggregate, one row back."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what} has duplicate keys, e.g. {dup[0].asDict()}")


def changed(left: str, right: str, columns: Sequence[str]) -> Column:
    """TRUE when any column differs between two aliases, NULL-safely."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


# ---------------------------------------------------------------- type 1, facts

def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           columns: Sequence[str] | None = None) -> DataFrame:
    """Type-1 merge: overwrite ``columns`` of matched keys with source values,
    NULLs included; insert new keys; keep target keys absent from the source.

    ``columns`` defaults to every non-key target column. One full outer join.
    """
    keys = list(keys)
    cols = [c for c in target.columns if c not in keys] if columns is None else list(columns)
    s = source.select(*keys, *cols).withColumn(_PRESENT, F.lit(True)).alias("s")
    t = target.alias("t")
    j = t.join(s, on=keys, how="full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in cols:
            out.append(F.when(F.col(f"s.{_PRESENT}"), F.col(f"s.{c}"))
                       .otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out)


def fact_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole rows by key and insert new ones; never delete."""
    kept = target.join(source.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def changed_rows(source: DataFrame, target: DataFrame, keys: Sequence[str],
                 compared: Sequence[str]) -> DataFrame:
    """Source rows that are new to the target or differ from it in ``compared``, NULL-safely."""
    stored = target.select(*keys, *compared).withColumn(_PRESENT, F.lit(True)).alias("t")
    s = source.alias("s")
    return (s.join(stored, on=list(keys), how="left")
            .where(F.col(f"t.{_PRESENT}").isNull() | changed("s", "t", compared))
            .select(*[c if c in keys else f"s.{c}" for c in source.columns]))


# ---------------------------------------------------------------- type 2

SCD2_VALIDITY = ["effective_from", "effective_to", "is_current"]


def scd2_initial(source: DataFrame, columns: Sequence[str], as_of) -> DataFrame:
    """First version of every source row, open from ``as_of``."""
    return source.select(*columns,
                         ntz(as_of).alias("effective_from"),
                         F.lit(None).cast("timestamp_ntz").alias("effective_to"),
                         F.lit(True).alias("is_current"))


def check_as_of(target: DataFrame, as_of) -> None:
    """Reject an ``as_of`` earlier than the newest current version."""
    latest = target.where("is_current").agg(F.max("effective_from")).collect()[0][0]
    when = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))
    if latest is not None and when < latest:
        raise AsOfError(f"as_of {when} is earlier than a current version ({latest})")


def scd2_apply(target: DataFrame, source: DataFrame, keys: Sequence[str],
               tracked: Sequence[str], carried: Sequence[str], as_of) -> DataFrame:
    """One type-2 load.

    Keys new to the dimension open a version; keys whose tracked columns differ
    NULL-safely from their current version close it at ``as_of`` and open a
    new one; unchanged keys, keys changed only in ``carried`` columns and keys
    absent from the source keep their rows. One full outer join of current
    rows with the source, then ``inline`` emits one or two rows per key; closed
    history passes through untouched. All versions written by one call share
    one ``as_of``, so intervals are contiguous and half-open.
    """
    keys, tracked, carried = list(keys), list(tracked), list(carried)
    cols = keys + tracked + carried
    at = ntz(as_of)
    history = target.where(~F.col("is_current"))
    current = target.where(F.col("is_current")).alias("t")
    s = source.select(*cols).withColumn(_PRESENT, F.lit(True)).alias("s")
    j = current.join(s, on=keys, how="full_outer")
    is_new = F.col("t.is_current").isNull()
    in_src = F.col(f"s.{_PRESENT}").isNotNull()
    diff = in_src & ~is_new & changed("t", "s", tracked)

    def version(side: str, frm: Column, to: Column, cur: Column) -> Column:
        return F.struct(*[F.col(k) for k in keys],
                        *[F.col(f"{side}.{c}").alias(c) for c in tracked + carried],
                        frm.alias("effective_from"), to.cast("timestamp_ntz").alias("effective_to"),
                        cur.alias("is_current"))

    keep = version("t", F.col("t.effective_from"), F.col("t.effective_to"), F.lit(True))
    closed = version("t", F.col("t.effective_from"), at, F.lit(False))
    opened = version("s", at, F.lit(None), F.lit(True))
    rows = (F.when(is_new, F.array(opened))
            .when(diff, F.array(closed, opened))
            .otherwise(F.array(keep)))
    updated = j.select(F.inline(rows))
    return history.select(*updated.columns).unionByName(updated)


def scd2_replay(states: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                carried: Sequence[str], load_time: str) -> DataFrame:
    """The type-2 history that successive ``scd2_apply`` loads would leave.

    ``states`` holds, per key and load time, the source row the key had at that
    load, for loads where the key was present (valid). Because a load changes
    a key only when its tracked values differ from the previous present state,
    the whole history is one window pass partitioned by key: a version starts
    at every state whose tracked values differ from the state before it, and
    ends where the next version starts.
    """
    keys, tracked, carried = list(keys), list(tracked), list(carried)
    w = Window.partitionBy(*keys).orderBy(F.col(load_time))
    sig = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(sig).over(w)
    first = F.row_number().over(w) == 1
    starts = (states
              .withColumn("__first", first)
              .withColumn("__prev", prev)
              .where(F.col("__first") | ~F.col("__prev").eqNullSafe(sig))
              .select(*keys, *tracked, *carried, F.col(load_time).cast("timestamp_ntz")
                      .alias("effective_from")))
    w2 = Window.partitionBy(*keys).orderBy("effective_from")
    nxt = F.lead("effective_from").over(w2)
    return (starts.withColumn("effective_to", nxt)
            .withColumn("is_current", F.col("effective_to").isNull()))


def scd1_replay(states: DataFrame, keys: Sequence[str], load_time: str) -> DataFrame:
    """The type-1 dimension that successive ``upsert`` loads would leave.

    With no recency check, each key ends with the values of the last load in
    which it was present, so the replay is a latest-per-key over ``states``.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(load_time).desc())
    return (states.withColumn("__rn", F.row_number().over(w))
            .where("__rn = 1").drop("__rn"))


# ---------------------------------------------------------------- key sets

def new_keys(source: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key has no current dimension row."""
    return source.join(current.select(*keys), on=list(keys), how="left_anti")


def changed_keys(source: DataFrame, current: DataFrame, keys: Sequence[str],
                 tracked: Sequence[str]) -> DataFrame:
    """Keys present on both sides whose tracked columns differ, NULL-safely."""
    s, c = source.alias("s"), current.alias("c")
    return s.join(c, on=list(keys)).where(changed("s", "c", tracked)).select(*keys).distinct()


def rows_for_keys(source: DataFrame, key_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is among ``key_rows`` (a semi join)."""
    return source.join(key_rows.select(*keys), on=list(keys), how="left_semi")
