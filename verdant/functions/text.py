"""Text cleaning and strict parsing of text cells, all as Column expressions.

Cells arrive as text from CSV-like sources. Parsing is strict and never
raises: text that does not have the expected form becomes null, so ANSI
mode cannot fail a job on a single bad cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() treats as white space: ASCII
# controls tab..carriage return, the four information separators, next
# line, no-break space and the Unicode space separators.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)

_EDGE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# A plain decimal number: optional sign, digits with an optional point, or
# a leading point, and an optional exponent. No thousands separators, no
# NaN or infinity, no type suffix.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer written with digits only, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# An ISO calendar date, exactly YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number (null for null)."""
    return strip_text(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else null."""
    t = strip_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_truncated_int(c: Column | str) -> Column:
    """Decimal text truncated toward zero to an int; null when it does not parse."""
    return parse_decimal(c).try_cast("int")


def parse_integer(c: Column | str) -> Column:
    """Trimmed integer text as a bigint, else null."""
    t = strip_text(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_iso_date(c: Column | str) -> Column:
    """Trimmed text as a date when it is a real calendar date written YYYY-MM-DD."""
    t = strip_text(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
