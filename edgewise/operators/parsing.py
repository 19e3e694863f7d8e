"""Parse text lines into edges. The parsers support batch and streaming DataFrames and preserve other columns.

An *edge line* holds one pair of integers. A *follower line* holds any number of space-separated
``from,to`` tokens, whose ids are arbitrary strings.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    when,
)

from edgewise.functions.records import (
    edge_line_problem,
    first_field,
    line_tokens,
    second_field,
    token_problem,
)


def parse_edge_lines(lines: DataFrame, id_type: str = "long") -> DataFrame:
    """Add ``src`` and ``dst`` to valid lines and a rejection ``reason`` to invalid ones.

    With ``id_type="string"`` ids are preserved verbatim, so ``02`` and ``2`` are different users.
    """
    if id_type not in ("long", "string"):
        raise ValueError(f"id_type must be 'long' or 'string', not {id_type!r}")
    return _parse_edge_records(lines, col("line"), edge_line_problem, id_type)


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Explode each ``line`` into one row per token, with a 1-based ``token_no``."""
    tokens = lines.select(
        "*", posexplode(line_tokens(col("line"))).alias("token_no", "token")
    )
    return tokens.withColumn("token_no", col("token_no") + 1).drop("line")


def parse_follower_lines(lines: DataFrame) -> DataFrame:
    """Return one row per token, with verbatim ``src`` and ``dst`` strings if valid, or a rejection ``reason``."""
    return _parse_edge_records(
        tokenize_lines(lines), col("token"), token_problem, "string"
    )


def _parse_edge_records(
    df: DataFrame, record: Column, validator: Callable[[Column], Column], id_type: str
) -> DataFrame:
    # Use explode so the reason is evaluated once; the optimizer would inline a plain column into every filter.
    validated = df.withColumn("reason", explode(array(validator(record))))
    is_valid = col("reason").isNull()
    return validated.withColumns(
        {
            "src": when(is_valid, first_field(record).cast(id_type)),
            "dst": when(is_valid, second_field(record).cast(id_type)),
        }
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL").drop("reason")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").drop("src", "dst")


def file_report(parsed: DataFrame) -> DataFrame:
    """Summarize parsed edge lines per file: line, reject and self-follow counts, rejection rate and id range."""
    return parsed.groupBy("file_name").agg(
        count("*").alias("lines"),
        count("reason").alias("rejected"),
        expr("count(reason) / count(*) AS rejected_share"),
        expr("count_if(src = dst) AS self_follows"),
        F.min(least("src", "dst")).alias("lowest_id"),
        F.max(greatest("src", "dst")).alias("highest_id"),
    )
