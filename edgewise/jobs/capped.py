"""Jobs that read text files with one ``from,to`` edge per line and process the users below an id cap.

Every line is validated, including those above the cap. Each job returns the number of lines it quarantined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from edgewise.jobs.output import JobOutput
from edgewise.operators.edges import DEFAULT_ID_CAP, below_cap
from edgewise.operators.parsing import (
    get_valid_records,
    parse_edge_lines,
    get_rejected_records,
)
from edgewise.operators.walks import triangle_count
from edgewise.plans.scratch import store
from edgewise.sources.text import read_lines

# Maps (replicated, job_type) to (output label, join strategy).
TRIANGLE_VARIANTS = {
    (False, "RDD"): ("RDD Reduce Join", "shuffle_hash"),
    (False, "DF"): ("DF Reduce Join", "sort_merge"),
    (True, "RDD"): ("RDD Replicated Join", "broadcast"),
    (True, "DF"): ("DF Replicated Join", "broadcast"),
}


def count_triangles(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    cap: int | None = DEFAULT_ID_CAP,
    job_type: str = "DF",
    *,
    replicated: bool = False,
    strict: bool = False,
    replace: bool = False,
    rejects_folder: str | None = None,
) -> int:
    """Count triangles and write ``(label,triangles)`` to one file, which is empty if there are no closed 3-walks.

    User ids are compared as raw strings. Shuffle joins are the default, so the filtered edges need not fit on one
    machine. ``replicated`` broadcasts the adjacency lists instead, if they are small enough.
    """
    if (replicated, job_type) not in TRIANGLE_VARIANTS:
        raise ValueError(f"unknown type {job_type!r}; choose RDD or DF")
    label, strategy = TRIANGLE_VARIANTS[replicated, job_type]
    output = JobOutput(spark, output_folder, strict, replace, rejects_folder)
    with output.running():
        capped_edges, invalid_count = _read_capped_lines(
            spark, input_folder, cap, output
        )
        count_df = triangle_count(capped_edges, strategy=strategy)
        output.result.write_tuples(
            count_df.select(lit(label).alias("label"), "triangles"), single_file=True
        )
    return invalid_count


def export_capped_edges(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    cap: int | None = DEFAULT_ID_CAP,
    *,
    single_file: bool = False,
    strict: bool = False,
    replace: bool = False,
    rejects_folder: str | None = None,
) -> int:
    """Export the lines with both ids below ``cap`` verbatim, as a smaller input for other jobs."""
    output = JobOutput(spark, output_folder, strict, replace, rejects_folder)
    with output.running():
        capped_edges, invalid_count = _read_capped_lines(
            spark, input_folder, cap, output
        )
        output.result.write_lines(capped_edges.select("line"), single_file)
    return invalid_count


def _read_capped_lines(
    spark: SparkSession, folder: str, cap: int | None, output: JobOutput
) -> tuple[DataFrame, int]:
    """Scan the input once, quarantine invalid lines, and return the edges below ``cap`` and the invalid count."""
    is_invalid = col("reason").isNotNull()
    parsed = parse_edge_lines(read_lines(spark, folder), id_type="string")
    filtered = store(
        parsed.filter(is_invalid | below_cap(cap)), invalid=count("reason")
    )
    output.set_aside(get_rejected_records(filtered.rows), filtered.metrics["invalid"])
    return get_valid_records(filtered.rows), filtered.metrics["invalid"]
