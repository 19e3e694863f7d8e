"""Iterative message passing along all edges, implemented as sparse block matrix multiplication.

``Routes`` shuffles one row per edge per iteration. Here users are hash-partitioned into blocks, and each iteration
shuffles one row per block pair: the compressed values the target block needs, in a fixed order so no ids are sent.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from edgewise.plans.scratch import store
from edgewise.plans.shipping import ship_library
from edgewise.plans.skew import get_skew_threshold

SHARDS_PER_BLOCK = 50
MIN_BLOCK_EDGES = 1000
CPU_CACHE_BYTES = 1 << 20
CODEC = "zstd"


@dataclass(frozen=True)
class IncomingMessages:
    """Messages received by a block's ``users``. Edges are sorted by receiver, and ``counts`` gives the number for each.

    Each edge has an entry in ``weights``, and one in ``slots`` that indexes its row of ``values``. ``own`` is the
    index of each user's self-loop edge, or -1 if that edge is in another block.
    """

    users: pa.Array
    counts: np.ndarray
    own: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    values: np.ndarray

    @property
    def receivers(self) -> np.ndarray:
        """The index in ``users`` of each edge's receiver."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class Blocks:
    """A reusable block partitioning of about ``count`` edges (``src``, ``dst``, ``weight``) between distinct users.

    ``users`` holds ``user_id``, the in-degree as ``degree``, and the ``weight`` of the user's self-loop. Each edge is
    assigned to its receiver's block. Edges to a user who would fill half a block are assigned to their senders'
    blocks instead: such a user is split (see ``is_split``) and gets a partial result from each of those blocks.
    """

    def __init__(self, edges: DataFrame, users: DataFrame, count: int):
        spark = edges.sparkSession
        shard_size = get_skew_threshold(edges)
        ship_library(spark)
        min_blocks = ceil(count / max(SHARDS_PER_BLOCK * shard_size, MIN_BLOCK_EDGES))
        self.count = max(
            min_blocks,
            min(spark.sparkContext.defaultParallelism, count // shard_size),
            1,
        )
        hot_users = users.filter(col("degree") > SHARDS_PER_BLOCK * shard_size // 2)
        self._split = [
            key for (key,) in hot_users.select(xxhash64("user_id")).collect()
        ]
        self.splits_users = bool(self._split)
        edges = edges.select("src", "dst", "weight").union(
            users.select("user_id", "user_id", "weight")
        )
        block = when(self.is_split("dst"), self._home("src")).otherwise(
            self._home("dst")
        )
        partitioned_edges = self._by_block(
            edges.withColumns({"block": block, "origin": self._home("src")})
        )
        self.id_type = edges.schema["src"].dataType.simpleString()
        self.stacked_schema = f"user_id array<{self.id_type}>, values binary"
        schema = (
            f"block int, origin int, ids array<{self.id_type}>, edges array<binary>"
        )
        self._table = store(
            partitioned_edges.groupBy("block").applyInArrow(_build_block_layout, schema)
        )
        routing_table = self._table.rows.filter("origin >= 0").selectExpr(
            "origin AS block", "block AS target", "ids"
        )
        self._outgoing = self._by_block(routing_table)
        self._incoming = self._by_block(
            self._table.in_session(spark).rows.filter("origin < 0").drop("origin")
        )

    def __enter__(self) -> "Blocks":
        self._outgoing.persist()
        self._incoming.persist()
        return self

    def __exit__(self, *error) -> None:
        self._outgoing.unpersist()
        self._incoming.unpersist()
        self._table.release()

    def _home(self, user_col: Column | str) -> Column:
        return pmod(xxhash64(user_col), lit(self.count)).cast("int")

    def is_split(self, user_col: str = "user_id") -> Column:
        return xxhash64(user_col).isin(self._split)

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.count, "block")

    def at_home(self, state: DataFrame) -> GroupedData:
        """Group state rows, either plain or from ``stack_state``, by the block their users hash to."""
        user_col = (
            col("user_id")[0]
            if dict(state.dtypes)["user_id"].startswith("array")
            else "user_id"
        )
        return self._by_block(state.withColumn("block", self._home(user_col))).groupBy(
            "block"
        )

    def gather(
        self,
        state: DataFrame,
        pack: Callable[[pa.Table], np.ndarray],
        combine: Callable[[IncomingMessages], dict],
        schema: str,
    ) -> DataFrame:
        """Send each user's value along their edges; ``combine`` reduces the messages to the columns of ``schema``.

        ``state`` must contain every ``user_id``. ``pack`` converts a block's rows to a matrix with one row of values
        per distinct user, in the order of ``distinct_user_ids``.
        """

        def send(block_state: pa.Table, routing_table: pa.Table) -> pa.Table:
            values = np.ascontiguousarray(pack(block_state))
            ids = routing_table["ids"].combine_chunks()
            positions = pc.index_in(
                ids.flatten(), distinct_user_ids(block_state)
            ).to_numpy()
            per_target = np.split(
                positions, np.cumsum(ids.value_lengths().to_numpy())[:-1]
            )
            payloads = pa.array(
                [
                    serialize_array(values.take(indices, axis=0))
                    for indices in per_target
                ],
                pa.binary(),
            )
            return pa.table(
                {
                    "block": routing_table["target"],
                    "origin": routing_table["block"],
                    "values": payloads,
                }
            )

        def receive(payloads: pa.Table, layout: pa.Table) -> pa.Table:
            values = np.concatenate(
                [
                    unpacked(payload.as_py())
                    for payload in payloads.sort_by("origin")["values"]
                ]
            )
            messages = IncomingMessages(
                layout["ids"][0].values,
                *map(unpacked, layout["edges"][0].as_py()),
                values,
            )
            return pa.table(combine(messages))

        sent = self.at_home(state).cogroup(self._outgoing.groupBy("block"))
        sent = self._by_block(
            sent.applyInArrow(send, "block int, origin int, values binary")
        )
        return (
            sent.groupBy("block")
            .cogroup(self._incoming.groupBy("block"))
            .applyInArrow(receive, schema)
        )


def _build_block_layout(edges: pa.Table) -> pa.Table:
    """Build one row of required sender ids per ``origin`` block, plus an origin -1 row with the receivers and edges."""
    edges = edges.sort_by("origin")
    senders, receivers = (
        edges[endpoint].combine_chunks().dictionary_encode()
        for endpoint in ("src", "dst")
    )
    sender_idx = senders.indices.to_numpy()
    receiver_idx = receivers.indices.to_numpy()
    origins, origin_starts = np.unique(edges["origin"].to_numpy(), return_index=True)
    order = np.argsort(receiver_idx, kind="stable")
    self_loops = np.flatnonzero(pc.equal(edges["src"], edges["dst"]).to_numpy()[order])
    self_loop_by_user = np.full(len(receivers.dictionary), -1)
    self_loop_by_user[receiver_idx[order[self_loops]]] = self_loops
    arrays = (
        np.bincount(receiver_idx),
        self_loop_by_user,
        sender_idx[order],
        edges["weight"].to_numpy()[order],
    )
    ids = pa.concat_arrays([senders.dictionary, receivers.dictionary])
    offsets = pa.array(
        [*sender_idx[origin_starts], len(senders.dictionary), len(ids)], pa.int32()
    )
    return pa.table(
        {
            "block": pa.repeat(edges["block"][0], len(origins) + 1),
            "origin": pa.array([*origins, -1], pa.int32()),
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "edges": pa.array(
                [None] * len(origins) + [[serialize_array(array) for array in arrays]],
                pa.list_(pa.binary()),
            ),
        }
    )


def serialize_array(array: np.ndarray) -> bytes:
    header = " ".join([array.dtype.str, *map(str, array.shape)])
    return f"{header}\n".encode() + pa.compress(
        np.ascontiguousarray(array), CODEC, asbytes=True
    )


def unpacked(parcel: bytes) -> np.ndarray:
    header, _, body = parcel.partition(b"\n")
    dtype, *dims = header.decode().split()
    shape = [int(dim) for dim in dims]
    buffer = pa.decompress(body, int(np.prod(shape)) * np.dtype(dtype).itemsize, CODEC)
    return np.frombuffer(buffer, dtype).reshape(shape)


def split_into_cache_chunks(rows: np.ndarray, row_bytes: int) -> list[np.ndarray]:
    """Split ``rows`` into chunks that fit the CPU cache, given a working set of ``row_bytes`` per row."""
    chunk_size = max(CPU_CACHE_BYTES // row_bytes, 1)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def segment_reduce(
    ufunc: np.ufunc, values: np.ndarray, indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Reduce consecutive segments of ``values[indices]``. Batching them by length is far faster than ``reduceat``."""
    starts = np.cumsum(counts) - counts
    order = np.argsort(counts)
    result = np.empty((len(counts), values.shape[1]), values.dtype)
    for segments in np.split(order, np.flatnonzero(np.diff(counts[order])) + 1):
        offsets = np.arange(counts[segments[0]])[:, None]
        for chunk in split_into_cache_chunks(segments, len(offsets) * values[0].nbytes):
            result[chunk] = ufunc.reduce(
                values.take(indices[starts[chunk] + offsets], axis=0), axis=0
            )
    return result


def stack_state(users: pa.Array, values: np.ndarray, is_local: np.ndarray) -> dict:
    """Pack the ids and ``values`` of all ``is_local`` users into one state row, with a separate row per other user."""
    groups = [np.flatnonzero(is_local), *np.flatnonzero(~is_local)[:, None]]
    offsets = pa.array(np.cumsum([0, *map(len, groups)]), pa.int32())
    return {
        "user_id": pa.ListArray.from_arrays(
            offsets, users.take(np.concatenate(groups))
        ),
        "values": pa.array(
            [serialize_array(values.take(group, axis=0)) for group in groups],
            pa.binary(),
        ),
    }


def unstack_state(ufunc: np.ufunc, state: pa.Table) -> np.ndarray:
    """Deserialize the values of ``stack_state`` rows, merging the partial results of split users with ``ufunc``."""
    values = np.concatenate([unpacked(payload.as_py()) for payload in state["values"]])
    if len(state) == 1:
        return values
    user_idx = (
        state["user_id"]
        .combine_chunks()
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )
    return segment_reduce(
        ufunc, values, np.argsort(user_idx, kind="stable"), np.bincount(user_idx)
    )


def distinct_user_ids(state: pa.Table) -> pa.Array:
    """Return the distinct user ids of plain or ``stack_state`` rows, in order of first appearance."""
    ids = state["user_id"].combine_chunks()
    return pc.unique(ids.flatten() if isinstance(ids, pa.ListArray) else ids)
