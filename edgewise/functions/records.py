"""Parse and validate ``from,to`` text records. Fields are not trimmed, and those after the second are ignored."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, rtrim, split, substring_index, when

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
TWO_INTEGERS_PATTERN = r"\A[+-]?[0-9]+,[+-]?[0-9]+(?:,|\z)"
# Fast path: up to 18 digits cannot overflow a long, so one regex match validates nearly every line.
TWO_SHORT_INTEGERS_PATTERN = r"\A[+-]?[0-9]{1,18},[+-]?[0-9]{1,18}(?:,|\z)"


def first_field(record: Column) -> Column:
    return substring_index(record, ",", 1)


def second_field(record: Column) -> Column:
    """Return the second field. The record must contain a comma."""
    return substring_index(substring_index(record, ",", 2), ",", -1)


def edge_line_problem(line: Column) -> Column:
    """Why a line does not start with two 64-bit integers, or null if it does."""
    src, dst = first_field(line), second_field(line)
    overflows = src.try_cast("long").isNull() | dst.try_cast("long").isNull()
    return (
        when(line.rlike(TWO_SHORT_INTEGERS_PATTERN), None)
        .when(line.rlike(TWO_INTEGERS_PATTERN), when(overflows, "overflow"))
        .when(rtrim(line) == "", "blank")
        .when(~line.contains(",") | (src == "") | (dst == ""), "missing_field")
        .otherwise("not_integer")
    )


def line_tokens(line: Column) -> Column:
    """Split a line into space-separated tokens.

    Trailing spaces are ignored, but a leading or doubled space produces an empty token. An empty line
    yields one empty token, while a line containing only spaces yields null.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), split(trimmed, " "))


def token_problem(token: Column) -> Column:
    """Return the rejection reason for a token, or null if it identifies a followed user."""
    return (
        when(rtrim(token, lit(",")).contains(","), None)
        .when(token == "", "empty")
        .when(~token.contains(","), "no_comma")
        .otherwise("no_followed_user")
    )


def format_tuple_line(key: Column, value: Column) -> Column:
    """Format a pair as ``(key,value)`` without quoting."""
    return concat(
        lit("("), key.cast("string"), lit(","), value.cast("string"), lit(")")
    )
