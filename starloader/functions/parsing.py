"""Strict text-to-type parsing as Column expressions.

Feed values arrive as text. Every parser here trims its input and returns NULL
for text that is not a valid value of the target type, so one malformed value
never fails a whole job (ANSI casts would). All parsers stay JVM-side and
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional fraction. No exponent,
# no thousands separator, no currency sign.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Integer text: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# yyyy-MM-dd
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# yyyy-MM-ddTHH:mm:ss, captured by part
ISO_DATETIME_T = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
# yyyy-MM-dd HH:mm:ss or with T in place of the space, captured by part
ISO_DATETIME_SPACE_OR_T = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Trimmed ``yyyy-MM-dd`` text to a DATE; NULL unless it names a real day."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_int(c: str | Column) -> Column:
    """Trimmed integer text to INT; NULL for fractions, words or overflow."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("int"))


def parse_decimal(c: str | Column, precision: int = 18, scale: int = 4) -> Column:
    """Trimmed plain decimal text to DECIMAL(precision, scale); NULL otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def _timestamp_from_parts(t: Column, pattern: str) -> Column:
    parts = [F.regexp_extract(t, pattern, i).cast("int") for i in range(1, 7)]
    return F.when(t.rlike(pattern), F.try_make_timestamp_ntz(*parts))


def parse_timestamp_t(c: str | Column) -> Column:
    """Trimmed ``yyyy-MM-ddTHH:mm:ss`` text to TIMESTAMP_NTZ; NULL unless real."""
    return _timestamp_from_parts(F.trim(_col(c)), ISO_DATETIME_T)


def parse_mark(c: str | Column) -> Column:
    """A high-water mark: ``yyyy-MM-dd HH:mm:ss`` or with ``T``, to TIMESTAMP_NTZ."""
    return _timestamp_from_parts(F.trim(_col(c)), ISO_DATETIME_SPACE_OR_T)


def malformed(raw: str | Column, parsed: Column) -> Column:
    """TRUE when a non-NULL raw value failed to parse."""
    return _col(raw).isNotNull() & parsed.isNull()


def money(amount: Column) -> Column:
    """Round half up to cents as DECIMAL(18,2); NULL if it does not fit."""
    return F.round(amount, 2).try_cast("decimal(18,2)")


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or ISO text."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")
