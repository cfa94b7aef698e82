"""Numeric expressions: strict parsing and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, when

MB = 2**20
GB = 2**30

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"(?:[eE][+-]?[0-9]++)?"


def parse_number(text: Column, allow_exponent: bool = True) -> Column:
    """Parse a decimal number as a double. Unlike a cast, this returns null for 'NaN', 'Infinity' and '1d'."""
    pattern = rf"\A{_DECIMAL}{_EXPONENT if allow_exponent else ''}\z"
    value = text.try_cast("double")
    return when(text.rlike(pattern), when(F.abs(value) < float("inf"), value))


def parse_digits(text: Column, max_digits: int = 18) -> Column:
    """Parse a string of ASCII digits as a bigint, returning null for invalid input."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))


def widen_integer(value: Column) -> Column:
    """Cast an integer to decimal(38,0) to avoid overflow in multiplication."""
    return value.cast("decimal(38,0)")


def truncated_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide integers exactly, truncating toward zero. Return null for a zero denominator."""
    return call_function("div", numerator, when(denominator != 0, denominator))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide integers exactly, rounding half away from zero.

    Floating-point error can make a quotient near .5 round the wrong way, which would change the
    result of a threshold check.
    """
    rounding_offset = when(numerator < 0, -F.abs(denominator)).otherwise(
        F.abs(denominator)
    )
    return truncated_ratio(
        widen_integer(numerator) * 2 + rounding_offset, widen_integer(denominator) * 2
    )
