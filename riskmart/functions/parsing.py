"""Tolerant, exact readers for values that land as text.

Every reader is a regex guard followed by a ``try_cast``: the guard states exactly which
shapes are readable (Spark's own casts also accept padded text, exponents and other shapes
the landing formats never mean), and ``try_cast`` returns NULL for impossible calendar days
or overflow.  All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation and are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS', optional fraction, 'T' allowed as separator, optional trailing zone
# offset ('Z', '+01:00', '+0100', '+01') that is dropped rather than applied.  No calendar has a year 0000.
_TS = r"^(?!0000)(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,%s})?)(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"
_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
# A plain decimal number: optional sign, digits with an optional point (at least one digit).
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
_INTEGER = r"^-?\d+\z"
# Wide enough for account numbers and money, exact for up to 10 decimals.
EXACT = "decimal(38,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_timestamp(c, max_fraction_digits: int | None = None) -> Column:
    """Local date-time from landing text; an offset suffix is ignored, anything else is NULL."""
    c = _col(c)
    pattern = _TS % (max_fraction_digits if max_fraction_digits else "")
    pattern = pattern.replace("{1,}", "+")
    return F.when(c.rlike(pattern), F.regexp_replace(c, pattern, "$1 $2")).try_cast("timestamp_ntz")


def read_date(c) -> Column:
    """A 'YYYY-MM-DD' text naming a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DATE), c).try_cast("date")


def read_number(c, dtype: str = EXACT) -> Column:
    """A plain '.'-decimal number as an exact decimal (rounded half away from zero to the
    type's scale), else NULL."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER), c).try_cast(dtype)


def read_money(c) -> Column:
    """Optional sign, digits, optional '.' and at most two decimals, as decimal(18,2)."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?\d+(\.\d{0,2})?\z"), c).try_cast("decimal(18,2)")


def comma_decimal_text(c) -> Column:
    """Every ',' turned into '.', the way the card extracts write decimals."""
    return F.translate(_col(c), ",", ".")


def read_comma_number(c, dtype: str = EXACT) -> Column:
    """A number written with a decimal comma (or point), as an exact decimal, else NULL."""
    return read_number(comma_decimal_text(c), dtype)


def read_integer(c) -> Column:
    """Digits with an optional leading '-', as bigint, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c).try_cast("bigint")


def truncate(c) -> Column:
    """Decimal truncated toward zero, kept exact (decimal with scale 0)."""
    c = _col(c)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))


def truncate_to_long(c) -> Column:
    return truncate(c).try_cast("bigint")


def integer_text(c) -> Column:
    """A numeric id as text: integer part, no leading zeros, no fraction ('0012.0' -> '12')."""
    return truncate(read_number(c)).cast("string")


def order_number(c) -> Column:
    """An order reference kept as text: trimmed, read as a decimal number and rounded half
    away from zero to a whole number; NULL when it is no number."""
    return read_number(F.trim(_col(c)), "decimal(38,0)").try_cast("bigint")
