"""Parsing of inbound feed text.

Feed values arrive as text.  A value is *omitted* when it is NULL, empty
or spaces only; a present value is trimmed of surrounding spaces before it
is checked or typed.  Every parser here is a built-in expression (regular
expression plus ``try_cast``), so validation stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes a present value must have (after trimming) for its declared type.  They end in \z, as $
# would also match before a line break at the end.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Money and distance columns hold decimal(6,2): magnitudes must stay below this.
DECIMAL_LIMIT = 10_000


def present(col: Column) -> Column:
    """True when the value is neither NULL nor empty nor spaces only."""
    return col.isNotNull() & (F.trim(col) != "")


def clean(col: Column) -> Column:
    """The trimmed value, or NULL when it is omitted."""
    return F.when(present(col), F.trim(col))


def feed_id(col: Column) -> Column:
    """The value as a 64-bit integer, NULL when omitted or invalid."""
    value = clean(col)
    return F.when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint"))


def feed_id_valid(col: Column) -> Column:
    """True for a present value that is a sign and digits within 64 bits."""
    return feed_id(col).isNotNull()


def feed_decimal(col: Column) -> Column:
    """The value rounded half up to 2 places as ``decimal(38,2)``, NULL when
    omitted or not a sign, digits and an optional point with digits.

    Half-up rounding to 2 places depends on the third fraction digit only,
    so the text is cut to 3 fraction digits before the exact cast."""
    value = clean(col)
    sign = F.regexp_extract(value, DECIMAL_PATTERN, 1)
    whole = F.regexp_extract(value, DECIMAL_PATTERN, 2)
    frac = F.regexp_extract(value, DECIMAL_PATTERN, 3)
    three = F.concat(sign, whole, F.lit("."), F.rpad(F.substring(frac, 1, 3), 3, "0"))
    exact = F.when(value.rlike(DECIMAL_PATTERN), three.try_cast("decimal(38,3)"))
    return F.round(exact, 2)


def feed_decimal_valid(col: Column) -> Column:
    """True for a present decimal whose rounded magnitude is below 10000."""
    v = feed_decimal(col)
    return v.isNotNull() & (F.abs(v) < F.lit(DECIMAL_LIMIT))


def feed_date(col: Column) -> Column:
    """The value as a date when it is a real calendar date written yyyy-MM-dd."""
    value = clean(col)
    return F.when(value.rlike(DATE_PATTERN), value.try_cast("date"))


def feed_timestamp(col: Column) -> Column:
    """The value as a wall-clock timestamp when it is a real date and time
    written yyyy-MM-dd HH:mm:ss."""
    value = clean(col)
    return F.when(value.rlike(TIMESTAMP_PATTERN), value.try_cast("timestamp_ntz"))
