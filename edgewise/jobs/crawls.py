"""Merge several crawls into one deduplicated edge list that both the follower and the triangle jobs can read."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, when

from edgewise.functions.numbers import total
from edgewise.jobs.output import JobOutput
from edgewise.operators.parsing import (
    get_valid_records,
    parse_edge_lines,
    get_rejected_records,
    tokenize_lines,
)
from edgewise.plans.scratch import store
from edgewise.plans.totals import repartition_with_counts
from edgewise.sources.text import read_lines_from_locations

MERGED_SCHEMA = "src bigint, dst bigint, copies bigint, crawls int"


def merge_crawls(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    strict: bool = False,
    replace: bool = False,
    rejects_folder: str | None = None,
) -> int:
    """Write one ``src,dst,copies,crawls`` line per distinct edge and return the number of quarantined tokens.

    ``input_folder`` is a comma-separated list of crawls, whose lines contain space-separated ``from,to`` tokens.
    Ids are parsed as integers, so ``02`` equals ``2``. ``copies`` is the edge's total number of occurrences, and
    ``crawls`` is the number of crawls that contain it.
    """
    output = JobOutput(spark, output_folder, strict, replace, rejects_folder)
    tokens = tokenize_lines(
        read_lines_from_locations(spark, input_folder)
    ).withColumnRenamed("token", "line")
    is_invalid = F.col("reason").isNotNull()
    reject_cols = {
        "crawl": "location_no",
        "file_name": "file_name",
        "token": "line",
        "reason": "reason",
    }
    parsed = parse_edge_lines(tokens).select(
        "src",
        "dst",
        *(
            when(is_invalid, F.col(col)).alias(name)
            for name, col in reject_cols.items()
        ),
        "location_no",
    )
    keys = ["src", "dst", *reject_cols]
    with output.running():
        per_crawl = (
            repartition_with_counts(parsed, keys)
            .groupBy(*parsed.columns)
            .agg(total("copies").alias("copies"))
        )
        merged = per_crawl.groupBy(*keys).agg(
            total("copies").alias("copies"), count("location_no").alias("crawls")
        )
        counts = store(merged, invalid=total(when(is_invalid, F.col("copies"))))
        output.set_aside(
            get_rejected_records(counts.rows).drop("crawls"), counts.metrics["invalid"]
        )
        output.result.write_lines(
            get_valid_records(counts.rows).select(
                concat_ws(",", "src", "dst", "copies", "crawls")
            )
        )
    return counts.metrics["invalid"]
