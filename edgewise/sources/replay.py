"""Backfill helpers that replay archived rows, unchanged, as input files for file-based jobs."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    lit,
    percentile_approx,
    pmod,
    timestamp_micros,
    unix_micros,
)

from edgewise.functions.records import BYTE_ORDER_MARK
from edgewise.plans.scratch import allocate_scratch_folder
from edgewise.plans.skew import get_skew_threshold
from edgewise.sources.paths import StoragePath
from edgewise.sources.tables import stream_events
from edgewise.sources.text import stream_lines

REPLAY_BATCHES = 3


def restore_files(lines: DataFrame) -> str:
    """Write an archive of ``line_id``, ``file_name`` and ``line`` to a scratch folder of text files."""
    folder = str(allocate_scratch_folder(lines.sparkSession, "text"))
    has_bom = col("line").startswith(BYTE_ORDER_MARK)
    metrics = Observation()
    non_bom_lines = (
        lines.select("file_name", "line")
        .observe(metrics, count_if(has_bom).alias("marked"))
        .filter(~has_bom)
    )
    non_bom_lines.write.partitionBy("file_name").text(folder)
    if metrics.get["marked"]:
        _restore_lines_with_bom(lines.filter(has_bom), metrics.get["marked"], folder)
    return folder


def _restore_lines_with_bom(lines: DataFrame, line_count: int, folder: str) -> None:
    """Write lines to part files prefixed with an extra byte order mark, since text readers strip the first one."""
    bucket = pmod(F.hash("line_id"), lit(line_count // get_skew_threshold(lines) + 1))
    content = concat(lit(BYTE_ORDER_MARK), concat_ws("\n", collect_list("line")))
    parts = (
        lines.groupBy("file_name", bucket.alias("part"))
        .agg(content.alias("content"))
        .drop("part")
    )
    parts.write.mode("append").option("maxRecordsPerFile", 1).partitionBy(
        "file_name"
    ).text(folder)


def replay_files(lines: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay archived lines as a file stream in approximately ``num_batches`` micro-batches."""
    folder = restore_files(lines)
    file_count = StoragePath(lines.sparkSession, f"{folder}/*/part-*").matches()
    return stream_lines(
        lines.sparkSession, folder, files_per_batch=-(-file_count // num_batches)
    )


def split_by_receipt_time(
    events: DataFrame, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split archived events into at most ``num_batches`` batches of similar size, in ``received_at`` order."""
    received_us = unix_micros("received_at")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        sorted(
            set(events.agg(percentile_approx(received_us, quantiles)).first()[0] or ())
        )
        if quantiles
        else []
    )
    batches = []
    for cutoff in cutoffs:
        in_batch = col("received_at") <= timestamp_micros(lit(cutoff))
        batches.append(events.filter(in_batch))
        events = events.filter(~in_batch)
    return [*batches, events]


def replay_events(
    events: DataFrame, num_batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Append event batches to a scratch folder in ``received_at`` order, yielding its stream after each batch."""
    landing_folder = str(allocate_scratch_folder(events.sparkSession, "inbox"))
    for batch in split_by_receipt_time(events, num_batches):
        batch.write.mode("append").parquet(landing_folder)
        yield stream_events(events.sparkSession, landing_folder)
