"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def is_within_after(
    start: Column | str, end: Column | str, max_gap: timedelta
) -> Column:
    """Return whether ``end`` is strictly after ``start``, by at most ``max_gap``."""
    return elapsed_micros(start, end).between(1, to_micros(max_gap))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of size ``duration`` that contains ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(index: Column, duration: timedelta) -> Column:
    return timestamp_micros(index * to_micros(duration))


def epoch_day(timestamp: Column | str) -> Column:
    """Return the UTC date as days since the epoch."""
    return period_index(timestamp, DAY).cast("int")
