"""Tagging, quarantine splits and referential-integrity checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloader.functions.rules import Rule, reasons

REASON = "quarantine_reason"


def tag(df: DataFrame, rules: Sequence[Rule], column: str = REASON) -> DataFrame:
    """Add the ``'; '``-joined reasons of every failed rule; ``''`` is valid."""
    return df.withColumn(column, reasons(rules))


def valid_rows(tagged: DataFrame, column: str = REASON) -> DataFrame:
    """Rows with an empty reason, reason column dropped."""
    return tagged.where(F.col(column) == "").drop(column)


def quarantined_rows(tagged: DataFrame, column: str = REASON) -> DataFrame:
    """Rows with at least one reason, reason column kept."""
    return tagged.where(F.col(column) != "")


def split(tagged: DataFrame, column: str = REASON) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: two complementary filters over one plan.

    Callers that write both sides should persist or checkpoint ``tagged`` first
    so the upstream deduplication runs once.
    """
    return valid_rows(tagged, column), quarantined_rows(tagged, column)


def orphans(df: DataFrame, reference: DataFrame, key: str, reason: str,
            column: str = "reason") -> DataFrame:
    """Rows of ``df`` whose ``key`` is absent from ``reference``, tagged.

    A left anti join keeps ``df``'s column order. ``reference`` is reduced to
    its distinct keys first; Spark broadcasts it when its measured size is
    small and otherwise shuffles both sides, splitting skewed keys adaptively.
    """
    keys = reference.select(key).distinct()
    return df.join(keys, on=key, how="left_anti").withColumn(column, F.lit(reason)) \
        .select(*df.columns, column)


def orphans_all(df: DataFrame, checks: Sequence[tuple[DataFrame, str, str]],
                column: str = "reason") -> DataFrame:
    """One row per row and failed reference check, unioned by name."""
    parts = [orphans(df, ref, key, reason, column) for ref, key, reason in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def known_only(df: DataFrame, checks: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Rows of ``df`` whose keys are all present in their references."""
    out = df
    for ref, key in checks:
        out = out.join(ref.select(key).distinct(), on=key, how="left_semi")
    return out.select(*df.columns)


def flatten(df: DataFrame, paths: Sequence[str], keep: Sequence[str] | None = None
            ) -> DataFrame:
    """Lift nested fields (dotted paths) to top-level columns named by their last part.

    ``keep`` lists other columns to carry; by default all top-level columns
    except the structs the paths come from.
    """
    parents = {p.split(".")[0] for p in paths}
    carried = list(keep) if keep is not None else [c for c in df.columns if c not in parents]
    return df.select(*carried, *[F.col(p).alias(p.split(".")[-1]) for p in paths])
