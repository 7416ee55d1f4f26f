"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so plans stay inside whole-stage
code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lower-case version-4 UUID text: 8-4-4-4-12 hex digits, version digit 4,
# variant digit 8, 9, a or b.
UUID_V4_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"

# Java regular expression for leading or trailing white space.
EDGE_WHITESPACE = r"^\s+|\s+$"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def is_uuid_v4(c: Column) -> Column:
    """True when ``c`` is a well-formed lower-case version-4 UUID string."""
    return F.coalesce(c.rlike(UUID_V4_PATTERN), F.lit(False))


def strip_fold(c: Column) -> Column:
    """Remove leading and trailing white space and lower-case."""
    return F.lower(F.regexp_replace(c, EDGE_WHITESPACE, ""))


def keep_unless_null(incoming: Column, stored: Column) -> Column:
    """The upsert rule: an incoming NULL never erases a stored value."""
    return F.coalesce(incoming, stored)


def differs(a: Column, b: Column) -> Column:
    """True when two values differ: NULL equals NULL and NaN equals NaN."""
    return ~a.eqNullSafe(b)


def fits_text(c: Column, limit: int) -> Column:
    """True unless a text has other characters than blanks beyond its first ``limit`` ones; NULL for NULL."""
    return F.char_length(F.rtrim(c)) <= limit


def cut_blanks(c: Column, limit: int) -> Column:
    """The text without the blanks beyond its first ``limit`` characters; others are never cut."""
    return F.when((F.char_length(c) > limit) & fits_text(c, limit), F.substring(c, 1, limit)).otherwise(c)


class ConversionError(TypeError):
    """A source column cannot be assigned to its target column."""


# Values of each integer type lie in [-bound, bound - 1].
_INT_BOUNDS = {T.ByteType: 2**7, T.ShortType: 2**15, T.IntegerType: 2**31, T.LongType: 2**63}


def _guarded(value: Column, checked: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """``value``, or an error whatever the session's ANSI setting, when
    ``checked`` (the rounded source) does not fit ``target``. NaN never fits."""
    if isinstance(target, _INTEGRAL):
        bound = _INT_BOUNDS[type(target)]
        if isinstance(source, _FRACTIONAL):
            probe = checked.cast("double")
            out_of_range = (probe < F.lit(-float(bound))) | (probe >= F.lit(float(bound))) | F.isnan(probe)
        else:
            probe = checked.cast("decimal(38,0)")
            out_of_range = ((probe < F.lit(-bound).cast("decimal(38,0)"))
                            | (probe > F.lit(bound - 1).cast("decimal(38,0)")))
    elif isinstance(target, T.DecimalType):
        bound = 10 ** (target.precision - target.scale)
        if isinstance(source, _FRACTIONAL):
            probe = checked.cast("double")
            out_of_range = (F.abs(probe) >= F.lit(float(bound))) | F.isnan(probe)
        elif target.precision - target.scale >= 38:
            return value
        else:
            exact = checked if isinstance(source, T.DecimalType) else checked.cast("decimal(20,0)")
            out_of_range = F.abs(exact) >= F.lit(Decimal(bound))
    else:
        return value
    return F.when(checked.isNotNull() & out_of_range,
                  F.raise_error(F.lit(f"column {name!r}: value out of range for {target.simpleString()}"))
                  ).otherwise(value)


def assign_cast(c: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Convert ``c`` from ``source`` to ``target`` as an assignment would.

    Fractions going into integer columns are rounded first (halves to even for
    floating point, away from zero for decimals) instead of truncated; decimal
    targets round halves away from zero. Text is never parsed into numbers,
    dates or binary, and nested values must already have the target's type.
    A value that does not fit the target type is an error, never NULL; of a text
    that is too long, blanks beyond the limit are cut.
    """
    if isinstance(target, (T.VarcharType, T.CharType)):
        text = assign_cast(c, source, T.StringType(), name)
        too_long = F.raise_error(F.lit(f"column {name!r}: text longer than {target.simpleString()}"))
        return F.when(fits_text(text, target.length), cut_blanks(text, target.length)).when(text.isNotNull(), too_long)
    if source == target or isinstance(source, T.NullType):
        return c.cast(target)
    if isinstance(target, _INTEGRAL):
        if isinstance(source, _INTEGRAL):
            return _guarded(c.cast(target), c, source, target, name)
        if isinstance(source, _FRACTIONAL):
            rounded = F.bround(c, 0)
            return _guarded(rounded.cast(target), rounded, source, target, name)
        if isinstance(source, T.DecimalType):
            rounded = F.round(c, 0)
            return _guarded(rounded.cast(target), rounded, source, target, name)
    elif isinstance(target, T.DecimalType):
        if isinstance(source, (*_INTEGRAL, *_FRACTIONAL, T.DecimalType)):
            return _guarded(c.cast(target), F.round(c, target.scale), source, target, name)
    elif isinstance(target, _FRACTIONAL):
        if isinstance(source, (*_INTEGRAL, *_FRACTIONAL, T.DecimalType)):
            return c.cast(target)
    elif isinstance(target, T.StringType):
        if isinstance(source, (T.StringType, T.VarcharType, T.CharType, *_INTEGRAL,
                               *_FRACTIONAL, T.DecimalType, T.BooleanType)):
            return c.cast(target)
    elif isinstance(target, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        if isinstance(source, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            return c.cast(target)
    elif isinstance(target, (T.ArrayType, T.MapType, T.StructType)):
        if source.simpleString() == target.simpleString():
            return c.cast(target)
    raise ConversionError(
        f"column {name!r}: cannot assign {source.simpleString()} to {target.simpleString()}"
    )
