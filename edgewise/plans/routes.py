"""Message passing along a fixed set of edges, for iterative algorithms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from edgewise.plans.skew import (
    SHARD,
    HotKeys,
    choose_partition_count,
    get_shuffle_partitions,
)
from edgewise.plans.strategies import hint_build_side

VALUE_BYTES = 16


class Routes:
    """About ``count`` edges, partitioned once by ``src`` so that an iteration shuffles only per-user state.

    The edges of a hot ``src`` key are salted across several partitions, and that user's state is replicated
    to each. Skew on ``dst`` is handled by the partial aggregation that follows ``send``. Caching is
    only an optimization: a lost partition is recomputed from the stored edges.

    The ``channels`` columns are additional join keys: a state row is sent only along edges that match on them.
    """

    def __init__(
        self,
        edges: DataFrame,
        count: int,
        hot_keys: HotKeys,
        channels: Sequence[str] = (),
    ):
        self._hot = hot_keys
        self._count = count
        self._key = [*hot_keys.with_shard("src"), *channels]
        self._partitions = choose_partition_count(edges, count)
        self._edges = hot_keys.scatter(edges, "src").repartition(
            self._partitions, *self._key
        )

    def __enter__(self) -> "Routes":
        self._edges.persist()
        return self

    def __exit__(self, *error) -> None:
        self._edges.unpersist()

    def send(self, state: DataFrame, count: int | None = None) -> DataFrame:
        """Send each row of ``state`` along the outgoing edges of its ``user_id``.

        In the result, ``user_id`` is the receiver and ``src`` the sender; edge columns are retained. If ``state``
        may have more rows than there are edges, pass its row ``count``, which determines the join strategy.
        """
        outgoing_df = self._hot.replicate(
            state.withColumnRenamed("user_id", "src"), "src"
        )
        if self._partitions != get_shuffle_partitions(state):
            outgoing_df = outgoing_df.repartition(self._partitions, *self._key)
        size_bytes = (count or self._count) * len(outgoing_df.columns) * VALUE_BYTES
        messages_df = self._edges.join(
            hint_build_side(outgoing_df, "shuffle_hash", size_bytes, self._partitions),
            self._key,
        )
        return messages_df.drop(SHARD).withColumnRenamed("dst", "user_id")
