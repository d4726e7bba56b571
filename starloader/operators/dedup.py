"""Latest-record deduplication.

One window, partitioned by the business key and ordered by recency. Catalyst
plans ``row_number() == 1`` as a partial ``WindowGroupLimit`` before the
shuffle, so each map task ships at most one candidate row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _order(cols: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).desc_nulls_last() if isinstance(c, str) else c)
    return out


def latest_by(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    null_key_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the most recent row per ``key``.

    ``order_by`` names the recency columns, greatest first (string names sort
    descending, NULLs last; pass Columns for other orders). Ties left after
    ``order_by`` are broken on the remaining columns so the result never
    depends on input order. Rows whose key is NULL are not collapsed into one:
    with ``null_key_columns`` they are deduplicated per distinct combination of
    those columns (NULLs equal), otherwise they are kept as they are.
    """
    ordered = _order(order_by)
    named = {c for c in order_by if isinstance(c, str)} | {key}
    tiebreak = [F.col(c).desc_nulls_last() for c in df.columns if c not in named
                and _orderable(df, c)]
    if null_key_columns is None:
        partition = [F.col(key)]
        # NULL-key rows each get their own partition value so none is dropped.
        partition.append(F.when(F.col(key).isNull(), F.monotonically_increasing_id()))
    else:
        partition = [F.col(key), F.when(F.col(key).isNull(),
                                        F.struct(*[F.col(c) for c in null_key_columns]))]
    w = Window.partitionBy(*partition).orderBy(*ordered, *tiebreak)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def _orderable(df: DataFrame, c: str) -> bool:
    t = df.schema[c].dataType.typeName()
    return t not in ("map", "binary", "variant")


def first_per_time(df: DataFrame, key: str, time: str,
                   order_by: Sequence[str | Column]) -> DataFrame:
    """Best row per ``(key, time)`` by ``order_by``; NULL keys are dropped.

    ``row_number() == 1`` lets Catalyst keep only each task's best row per
    ``(key, time)`` before the shuffle, so a key with very many rows at one
    time does not land whole in one task. A following per-key window then
    sees at most one row per key and load.
    """
    ordered = _order(order_by)
    named = {c for c in order_by if isinstance(c, str)} | {key, time}
    tiebreak = [F.col(c).desc_nulls_last() for c in df.columns if c not in named
                and _orderable(df, c)]
    w = Window.partitionBy(key, time).orderBy(*ordered, *tiebreak)
    return (df.where(F.col(key).isNotNull())
            .withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN))
