"""Strict coercions applied to request values before constraints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four year digits, two month digits and two day digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal number written without exponent or spaces.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A whole number written as text.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """Parse strict ``YYYY-MM-DD`` calendar dates with a year of at least 1.

    ``try_to_date`` alone accepts year 0000, and a plain cast also accepts
    forms such as ``2020`` or ``2020-1-5``; the pattern rules those out.
    """
    t = _col(text)
    parsed = F.try_to_date(t, "yyyy-MM-dd")
    ok = t.rlike(ISO_DATE_PATTERN) & parsed.isNotNull() & (F.year(parsed) >= 1)
    return F.when(ok, parsed)


def is_plain_decimal_text(text: Column | str) -> Column:
    return _col(text).rlike(PLAIN_DECIMAL_PATTERN)


def coerce_decimal(number_text: Column | str, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` and return NULL on overflow.

    Spark's string-to-decimal cast rounds HALF_UP (away from zero), the same
    rule as assigning to a DECIMAL column, so 999.995 overflows decimal(5,2)
    and -1.005 becomes -1.01.
    """
    return _col(number_text).try_cast(f"decimal({precision},{scale})")


def varchar_overflow(text: Column | str, limit: int) -> Column:
    """True when the text exceeds ``limit`` characters once trailing spaces
    are ignored; such a value cannot be stored in VARCHAR(limit)."""
    return F.char_length(F.rtrim(_col(text))) > F.lit(limit)


def fit_varchar(text: Column | str, limit: int) -> Column:
    """Cut an excess made only of trailing spaces; NULL for values that do not fit."""
    t = _col(text)
    return F.when(~varchar_overflow(t, limit), F.substring(t, 1, limit))


def strip_white_space(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, line
    breaks and Unicode spaces as well as blanks); ``trim`` removes only
    blanks."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")
