"""Numeric column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)


def integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def pair_count(size: Column) -> Column:
    """Return the number of unordered pairs among ``size`` items."""
    return integer_divide(size * (size - 1), 2)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def deterministic_random(seed: int | str, *cols: Column | str) -> Column:
    """Return a pseudorandom number strictly between 0 and 1, derived from a hash of the arguments.

    Unlike ``rand()``, the result is stable across task retries, repartitioning and reruns.
    """
    return (shiftrightunsigned(xxhash64(lit(seed), *cols), 12) + 0.5) / float(1 << 52)
