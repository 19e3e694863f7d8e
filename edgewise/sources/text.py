"""Read folders of text files as rows of ``file_name`` and ``line``.

A folder contains either plain files or one ``file_name=<name>`` partition per logical file. The partitioned
layout is produced by ``partitionBy("file_name")`` and lets multiple tasks write one very large file in parallel.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    replace,
    url_decode,
    when,
)

from edgewise.sources.paths import StoragePath

PARTITIONED_TEXT_SCHEMA = "value string, file_name string"
# By default, a file stream ignores files modified more than a week before the newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_lines(
    spark: SparkSession, folder: str, entries: Sequence[str] | None = None
) -> DataFrame:
    """Read lines from a folder, optionally restricted to the files or subfolders in ``entries``.

    Without ``entries``, ``folder`` may also be a file, a glob pattern, or a comma-separated list of any of these.
    For a list, file names are prefixed with their location's 1-based index to avoid name collisions.
    """
    if entries is None and len(split_locations(spark, folder)) > 1:
        lines = read_lines_from_locations(spark, folder)
        return lines.select(
            concat_ws("/", "location_no", "file_name").alias("file_name"), "line"
        )
    paths = (
        folder
        if entries is None
        else [f"{folder}/{_escape_glob(name)}" for name in entries]
    )
    if _is_partitioned_by_file_name(spark, folder):
        return _with_file_name_from_partition(
            spark.read.schema(PARTITIONED_TEXT_SCHEMA)
            .option("basePath", folder)
            .text(paths)
        )
    return _with_file_name_from_path(spark.read.text(paths))


def read_lines_from_locations(spark: SparkSession, locations: str) -> DataFrame:
    """Union the lines from comma-separated locations, adding a 1-based ``location_no`` column."""
    indexed_paths = enumerate(split_locations(spark, locations), 1)
    return reduce(
        DataFrame.union,
        (
            read_lines(spark, path).withColumn("location_no", lit(i))
            for i, path in indexed_paths
        ),
    )


def split_locations(spark: SparkSession, locations: str) -> list[str]:
    """Split on commas outside glob braces, unless the whole string is an existing path."""
    paths = [location for location in re.split(r",(?![^{]*\})", locations) if location]
    is_single_path = len(paths) < 2 or (
        ":" not in "".join(paths[1:]) and StoragePath(spark, locations).exists()
    )
    return [locations] if is_single_path else paths


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from a folder as files arrive. The folder layout is detected once, at call time."""
    reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_partitioned_by_file_name(spark, folder):
        return _with_file_name_from_partition(
            reader.schema(PARTITIONED_TEXT_SCHEMA).text(folder)
        )
    return _with_file_name_from_path(reader.text(folder))


def _is_partitioned_by_file_name(spark: SparkSession, folder: str) -> bool:
    return StoragePath(spark, f"{folder}/file_name=*").matches() > 0


def _escape_glob(name: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def _with_file_name_from_partition(df: DataFrame) -> DataFrame:
    return df.select(
        coalesce("file_name", lit("")).alias("file_name"), col("value").alias("line")
    )


def _with_file_name_from_path(df: DataFrame) -> DataFrame:
    encoded_name = col("_metadata.file_name")
    decoded_name = when(
        encoded_name.contains("%"),
        url_decode(replace(encoded_name, lit("+"), lit("%2B"))),
    )
    return df.select(
        decoded_name.otherwise(encoded_name).alias("file_name"),
        col("value").alias("line"),
    )
