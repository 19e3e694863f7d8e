"""Count followers from a folder of text files with space-separated ``from,to`` tokens."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, when

from edgewise.functions.numbers import total
from edgewise.jobs.output import JobOutput
from edgewise.operators.followers import PREVIEW_ROWS, fold_partial_counts, preview
from edgewise.operators.parsing import (
    get_valid_records,
    parse_follower_lines,
    get_rejected_records,
)
from edgewise.plans.scratch import store
from edgewise.sources.text import read_lines


@dataclass(frozen=True)
class Variant:
    folds: bool = False
    writes_csv: bool = False


# The public variant names stand for group, reduce, fold, aggregate and Dataset. Group, reduce and
# aggregate produce the same counts, and all run as a single aggregation with partial sums.
VARIANTS = {
    "RDDG": Variant(),
    "RDDR": Variant(),
    "RDDF": Variant(folds=True),
    "RDDA": Variant(),
    "DSET": Variant(writes_csv=True),
}
FOLD_START_VALUE = 10


def count_followers(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    variant: str = "RDDR",
    *,
    start_value: int = FOLD_START_VALUE,
    strict: bool = False,
    replace: bool = False,
    rejects_folder: str | None = None,
) -> int:
    """Write the token count for each followed user and return the number of quarantined tokens.

    The output is ``(user,count)`` lines. ``RDDF`` adds ``start_value`` for every file in which the user is
    followed. ``DSET`` prints a preview and writes a single CSV file instead. Ids are compared as raw strings.
    """
    if variant not in VARIANTS:
        raise ValueError(
            f"unknown variant {variant!r}; choose from {', '.join(VARIANTS)}"
        )
    variant_config = VARIANTS[variant]
    output = JobOutput(spark, output_folder, strict, replace, rejects_folder)

    # Aggregate followed users and rejected tokens together so the input is scanned only once.
    is_invalid = col("reason").isNotNull()
    grouped = parse_follower_lines(read_lines(spark, input_folder)).groupBy(
        "dst",
        when(is_invalid | variant_config.folds, col("file_name")).alias("file_name"),
        when(is_invalid, col("token")).alias("token"),
        "reason",
    )
    with output.running():
        totals = store(
            grouped.agg(count("*").alias("copies")),
            invalid=total(when(is_invalid, col("copies"))),
        )
        output.set_aside(get_rejected_records(totals.rows), totals.metrics["invalid"])
        if variant_config.folds:
            follower_counts = fold_partial_counts(
                get_valid_records(totals.rows), start_value
            )
        else:
            follower_counts = get_valid_records(totals.rows).selectExpr(
                "dst AS user_id", "copies AS followers"
            )
        if variant_config.writes_csv:
            preview(follower_counts).show(PREVIEW_ROWS)
            output.result.write_csv(follower_counts, single_file=True)
        else:
            output.result.write_tuples(follower_counts)
    return totals.metrics["invalid"]
