"""Physical join strategy selection, with a size limit on broadcasts."""

import logging

from pyspark.sql import DataFrame

JOIN_STRATEGIES = ("auto", "shuffle_hash", "sort_merge", "broadcast")

BROADCAST_LIMIT_SETTING = "spark.edgewise.replicationBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
AUTO_BROADCAST_LIMIT = 32 * 1024 * 1024

log = logging.getLogger(__name__)


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the maximum size, in bytes, of a table that may be broadcast."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def should_broadcast(df: DataFrame, strategy: str, size_bytes: int) -> bool:
    """Return whether ``hint_build_side`` would broadcast ``df``."""
    if strategy == "auto" and not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        return size_bytes <= min(get_broadcast_limit(df), AUTO_BROADCAST_LIMIT)
    return strategy == "broadcast" and size_bytes <= get_broadcast_limit(df)


def hint_build_side(
    df: DataFrame, strategy: str, size_bytes: int, num_partitions: int | None = None
) -> DataFrame:
    """Add a join hint marking ``df``, about ``size_bytes`` in memory, as the build side.

    ``broadcast`` broadcasts it up to a configurable size limit, and ``auto`` up to a much smaller one.
    ``shuffle_hash`` holds one of ``num_partitions`` partitions in memory at a time, up to the configurable limit.
    Above their limit, all strategies fall back to a sort-merge join, which can spill and so handles any size.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(
            f"unknown join strategy {strategy!r}; choose from {', '.join(JOIN_STRATEGIES)}"
        )
    conf = df.sparkSession.conf
    limit = get_broadcast_limit(df)
    if should_broadcast(df, strategy, size_bytes):
        return df.hint("broadcast")
    if strategy == "broadcast":
        log.warning(
            "%d bytes exceed the replication limit of %d; shuffling instead",
            size_bytes,
            limit,
        )
    if strategy == "shuffle_hash":
        if size_bytes <= limit * (
            num_partitions or int(conf.get("spark.sql.shuffle.partitions"))
        ):
            return df.hint("shuffle_hash")
        log.warning(
            "%d bytes exceed the limit of %d for each partition; sorting instead",
            size_bytes,
            limit,
        )
    return df.hint("merge")
