"""Typed readings of the text columns of the lake."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_DATE = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
# A plain decimal number: optional sign, digits, optional point and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def is_decimal_text(text: Column) -> Column:
    """True when ``text``, with surrounding spaces removed, is a plain decimal."""
    return F.trim(text).rlike(DECIMAL_TEXT)


def parse_amount(text: Column, type_: str = "decimal(38,2)") -> Column:
    """The amount as an exact decimal rounded half up to cents, or NULL.

    Text that is not a plain decimal number (``abc``, empty, ``1 200.00``)
    gives NULL, as does a number too large for ``type_``.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast(type_))


def parse_instant(text: Column) -> Column:
    """ISO-8601 text as a UTC instant; an offset is honoured, none means UTC.

    Text without a full date gives NULL: a bare clock time would read as today's.
    """
    return F.when(text.rlike(FULL_DATE), text.try_cast("timestamp"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC (the session time zone is UTC)."""
    return F.to_date(ts)


def month_key(day: Column) -> Column:
    """``YYYYMM`` as an integer."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def day_literal(day) -> Column:
    """A date literal from ``datetime.date`` or ``YYYY-MM-DD`` text, or a Column."""
    if isinstance(day, Column):
        return day.cast("date")
    return F.lit(str(day)).cast("date")
