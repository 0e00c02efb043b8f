"""Exact arithmetic for reported metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nanvl

MS_PER_MINUTE = 60_000


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide two integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def divide_and_round(dividend: Column, divisor: Column, scale: int = 2) -> Column:
    """Divide two integers exactly, then round half away from zero.

    Uses decimals because floating-point error can make a tie round in the wrong direction.
    """
    quotient = dividend.cast("decimal(20,0)") / divisor.cast("decimal(20,0)")
    return F.round(quotient, scale).cast("double")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null in a floating-point column."""
    return nanvl(value, lit(None))
