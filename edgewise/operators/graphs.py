"""Materialized graphs with cached degrees and hot keys, for analyses that read the edges repeatedly."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit

from edgewise.operators.edges import degrees, symmetrize_links, simple_edges
from edgewise.plans.blocks import Blocks
from edgewise.plans.routes import Routes
from edgewise.plans.scratch import Stored, store
from edgewise.plans.skew import HotKeys
from edgewise.plans.strategies import should_broadcast

ROW_OVERHEAD_BYTES = 32
LOWEST_RANK = 32


class DirectedGraph:
    """A directed graph of distinct ``src``, ``dst`` pairs, with optional attribute columns."""

    def __init__(self, pairs: DataFrame, **metrics: Column):
        self.table = store(pairs, **metrics)
        self.edges = self.table.rows

    @classmethod
    def simple(cls, edges: DataFrame) -> "DirectedGraph":
        return cls(simple_edges(edges))

    @cached_property
    def users(self) -> Stored:
        """Per-user degrees: ``user_id``, ``followers`` and ``followees``."""
        return store(
            degrees(self.edges),
            followers=F.max("followers"),
            followees=F.max("followees"),
        )

    @cached_property
    def hot(self) -> dict[str, HotKeys]:
        """The hot keys of the ``src`` and ``dst`` columns."""
        return {
            "src": HotKeys.of_counts(self.users, "user_id", "followees"),
            "dst": HotKeys.of_counts(self.users, "user_id", "followers"),
        }

    def replace(self, pairs: DataFrame) -> "DirectedGraph":
        """Materialize the next iteration's graph, then release this graph's edges."""
        next_graph = DirectedGraph(pairs)
        self.table.release()
        return next_graph

    def attach(
        self, edges: DataFrame, join_key: str, values: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join per-user ``values`` to ``edges`` on ``src`` or ``dst``. The edges must belong to this graph."""
        return self.hot[join_key].join(
            edges, values.withColumnRenamed("user_id", join_key), join_key, how
        )

    def forward(self) -> Routes:
        """Build routes from each user to their followees."""
        return Routes(self.edges, self.table.count, self.hot["src"])

    def both_ways(self) -> Routes:
        """Build routes to followees for state rows where ``forward`` is true, and to followers otherwise."""
        edges = self.edges.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
        )
        return Routes(
            edges,
            2 * self.table.count,
            self.hot["src"] | self.hot["dst"],
            channels=["forward"],
        )


class LinkGraph:
    """An undirected graph of pairs ``user_a <= user_b``, with optional attribute columns.

    ``self_links`` holds the self-loops and ``links`` all other pairs. ``id_bytes`` is an upper bound on id size.
    """

    def __init__(self, pairs: DataFrame, **metrics: Column):
        has_string_ids = dict(pairs.dtypes)["user_a"] == "string"
        max_len = (
            "max(greatest(octet_length(user_a), octet_length(user_b)))"
            if has_string_ids
            else "max(0)"
        )
        self.table = store(
            pairs,
            text_bytes=expr(max_len),
            self_links=expr("count_if(user_a = user_b)"),
            **metrics,
        )
        self.id_bytes = 8 + (self.table.metrics["text_bytes"] or 0)
        self.links = self.table.rows.filter("user_a < user_b")
        self.self_links = self.table.rows.filter("user_a = user_b")

    @cached_property
    def users(self) -> Stored:
        """Per-user degrees, excluding self-loops: ``user_id`` and ``neighbours``."""
        endpoints = self.links.selectExpr("explode(array(user_a, user_b)) AS user_id")
        counts = endpoints.groupBy("user_id").agg(count("*").alias("neighbours"))
        return store(
            counts,
            neighbours=F.max("neighbours"),
            ranked=count_if(col("neighbours") > LOWEST_RANK),
        )

    @cached_property
    def hot(self) -> HotKeys:
        return HotKeys.of_counts(self.users, "user_id", "neighbours")

    def with_values(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join per-user ``values`` to both endpoints of each link, suffixing the columns with ``_a`` and ``_b``."""
        df = self.links
        for side in "ab":
            aliases = [
                f"user_{side}" if name == "user_id" else f"{name}_{side}"
                for name in values.columns
            ]
            df = self.hot.join(df, values.toDF(*aliases), f"user_{side}", how)
        return df

    def with_degrees(self, strategy: str = "auto") -> DataFrame:
        """Return the links with their endpoint degrees as ``neighbours_a`` and ``neighbours_b``."""
        df = self.links
        size_bytes = self.users.count * (self.id_bytes + ROW_OVERHEAD_BYTES)
        for side in "ab":
            counts = self.users.rows.toDF(f"user_{side}", f"neighbours_{side}")
            df = self.hot.bounded_join(
                df, counts, f"user_{side}", self.table.count, strategy, size_bytes
            )
        return df

    def with_ranks(self, strategy: str = "auto") -> DataFrame:
        """Return the links with ``rank_a`` and ``rank_b``, which order users by ascending degree.

        A user's rank is their degree. Order matters little among the many low-degree users, so ``auto`` assigns
        them all ``LOWEST_RANK`` if the remaining users can then be broadcast. This avoids shuffling the links.
        """
        size_bytes = self.users.metrics["ranked"] * (self.id_bytes + ROW_OVERHEAD_BYTES)
        if strategy != "auto" or not should_broadcast(
            self.links, "broadcast", size_bytes
        ):
            return self.with_degrees(strategy).withColumnsRenamed(
                {"neighbours_a": "rank_a", "neighbours_b": "rank_b"}
            )
        df = self.links
        ranked_users = self.users.rows.filter(col("neighbours") > LOWEST_RANK)
        for side in "ab":
            df = df.join(
                broadcast(ranked_users.toDF(f"user_{side}", f"rank_{side}")),
                f"user_{side}",
                "left",
            )
        return df.fillna(LOWEST_RANK, ["rank_a", "rank_b"])

    def routes(self, include_self: bool = False) -> Routes:
        """Build routes from each user to all neighbours, optionally adding self-loops."""
        edges = symmetrize_links(self.links).withColumnsRenamed(
            {"user_id": "src", "other": "dst"}
        )
        if include_self:
            self_loops = self.users.rows.selectExpr("user_id AS src", "user_id AS dst")
            edges = edges.unionByName(self_loops, allowMissingColumns=True)
        return Routes(edges, 2 * self.table.count, self.hot)

    def blocks(self, nodes: DataFrame | None = None) -> Blocks:
        """Build blocks in which each user receives messages from all neighbours and through a self-loop.

        Links use their ``weight`` column, or 1 if there is none. A self-loop's weight is the user's degree, unless
        ``nodes`` provides a ``weight`` per ``user_id``. ``nodes`` may include isolated users.
        """
        edges = symmetrize_links(self.links).withColumnsRenamed(
            {"user_id": "src", "other": "dst"}
        )
        if "weight" not in edges.columns:
            edges = edges.withColumn("weight", lit(1))
        users = self.users.rows.selectExpr(
            "user_id", "neighbours AS degree", "neighbours AS weight"
        )
        if nodes is not None:
            users = nodes.join(users.drop("weight"), "user_id", "left")
        return Blocks(
            edges,
            users,
            2 * self.table.count
            + (self.users.count if nodes is None else nodes.count()),
        )
