"""Row-level data-quality rules as Column predicates.

A rule is a reason string plus a Column that is TRUE when the row violates
it. A rule fires only when its predicate is TRUE: a NULL predicate (for
example a value rule over a NULL value) passes, as a SQL CHECK would.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    reason: str
    violated: Column


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null(column: str | Column, reason: str) -> Rule:
    """Flags NULL; an empty string passes."""
    return Rule(reason, _col(column).isNull())


def at_least(column: str | Column, bound, reason: str, inclusive: bool = True) -> Rule:
    """Flags values below ``bound`` (or at it when ``inclusive`` is False)."""
    c = _col(column)
    return Rule(reason, c < F.lit(bound) if inclusive else c <= F.lit(bound))


def allowed_values(column: str | Column, values: Iterable[str], reason: str) -> Rule:
    """Flags non-NULL values outside a case-sensitive set."""
    return Rule(reason, ~_col(column).isin(list(values)))


def matches(column: str | Column, regex: str, reason: str) -> Rule:
    """Flags non-NULL strings that do not match ``regex`` (Java syntax)."""
    return Rule(reason, ~_col(column).rlike(regex))


def not_after(column: str | Column, limit: Column, reason: str) -> Rule:
    """Flags a date or timestamp later than ``limit``."""
    return Rule(reason, _col(column) > limit)


def when_true(predicate: Column, reason: str) -> Rule:
    return Rule(reason, predicate)


def reasons(rules: Sequence[Rule]) -> Column:
    """Failed reasons joined by ``'; '`` in rule order; ``''`` when all pass."""
    return F.concat_ws("; ", *[F.when(r.violated, F.lit(r.reason)) for r in rules])


def reason_array(rules: Sequence[Rule]) -> Column:
    """Failed reasons as an array in rule order."""
    return F.filter(
        F.array(*[F.when(r.violated, F.lit(r.reason)) for r in rules]),
        lambda x: x.isNotNull(),
    )
