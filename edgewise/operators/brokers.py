"""Betweenness centrality from sampled shortest paths (Riondato and Kornaropoulos, 2016; Borassi and Natale, 2016).

Thousands of breadth-first searches run together in one state table. Each row records that a ``search`` has
visited a user, either ``forward`` from its source or backward from its target. It holds the number of shortest
``paths`` and one uniformly sampled path (``trail``), so no backtracking pass is needed. Once settled rows far
outnumber frontier rows, they move to append-only state that later steps read but do not rewrite.
Each step shuffles the state rows once, along with only the outgoing edges of the frontiers.
"""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    log,
    min_by,
    struct,
    when,
)

from edgewise.functions.numbers import deterministic_random, total
from edgewise.operators.components import label_connected_components
from edgewise.operators.edges import links, reverse_edges
from edgewise.operators.graphs import DirectedGraph
from edgewise.plans.frontier import KEY_BYTES, AppendOnlyState, filter_by_keys
from edgewise.plans.ordering import with_row_number
from edgewise.plans.routes import Routes
from edgewise.plans.scratch import Stored, store
from edgewise.plans.skew import repartition_by_size, get_skew_threshold
from edgewise.plans.strategies import hint_build_side, should_broadcast

STANDARD_ERRORS = 3.5
SUM_TOLERANCE = 0.1
MIN_CONNECTED_SHARE = 0.05
CHEAP_STEP_EDGES = 150
SETTLED_PER_FRESH = 4
COSTLY_STEP_EDGES = 8_000_000
VISIT = ["user_id", "search", "forward"]
STATE = ["search", "forward", "user_id", "depth", "paths", "trail", "fresh"]


def approx_broker_scores(
    edges: DataFrame, tolerance: float = 0.03, samples: int = 2000, seed: int = 0
) -> DataFrame:
    """Estimate each user's betweenness: the fraction of shortest paths through them, over all ordered pairs.

    Sampling continues until 3.5 standard errors are within ``tolerance`` for every user, and within 10%
    for the sum of all scores. The required sample size does not grow with the graph.
    """
    graph = DirectedGraph.simple(edges)
    scores = graph.users.rows.select("user_id", lit(0.0).alias("score"))
    if graph.table.count:
        sampler = _PathSampler(graph, tolerance, seed)
        pair_scores = sampler.from_pairs(samples)
        scores = scores.union(
            sampler.from_sources(samples) if pair_scores is None else pair_scores
        )
    return scores.groupBy("user_id").agg(
        least(F.sum("score"), lit(1.0)).alias("score_estimate")
    )


class _PathSampler:
    """Sample shortest paths by pair or by source. Both return ``user_id`` and ``score`` for intermediate users."""

    def __init__(self, graph: DirectedGraph, tolerance: float, seed: int):
        self._graph = graph
        self._users = graph.users.rows
        self._islands: DataFrame | None = None
        self._tolerance = tolerance
        self._seed = seed
        self._all_pairs = graph.users.count * (graph.users.count - 1)

    def from_pairs(self, samples: int) -> DataFrame | None:
        """Estimate scores from random pairs, or return None if too few pairs have an intermediate user.

        A bidirectional search typically visits only a tiny fraction of a social graph.
        """
        endpoints = {
            forward: store(
                with_row_number(
                    store(self._users.filter(f"{degree} > 0")),
                    [],
                    ["user_id"],
                    "position",
                )
            )
            for forward, degree in ((True, "followees"), (False, "followers"))
        }
        pair_fraction = endpoints[True].count * endpoints[False].count / self._all_pairs
        path_batches, num_sampled, num_searched = [], 0, 0
        while num_sampled < samples:
            searches = self._users.sparkSession.range(num_sampled, samples).toDF(
                "search"
            )
            starts = [
                self._draw(searches, users, forward)
                for forward, users in endpoints.items()
            ]
            starts = store(starts[0].union(starts[1]))
            path_batches.append(self._meet(starts.rows))
            num_searched += (
                samples - num_sampled
                if self._islands is None
                else self._on_one_island(starts.rows).count()
            )
            num_sampled = samples
            scores, sample_ratio, hits = self._assess(
                reduce(DataFrame.union, path_batches), num_sampled, pair_fraction
            )
            if not hits or hits < MIN_CONNECTED_SHARE * num_searched:
                return None
            if sample_ratio > 1:
                samples = ceil(1.2 * sample_ratio * num_sampled)
        return scores

    def from_sources(self, samples: int) -> DataFrame:
        """Estimate scores with a full BFS from random sources, which is cheap when users reach few others."""
        fraction = samples / self._graph.users.count
        while True:
            fraction = min(fraction, 1.0)
            sources = store(
                self._users.filter(
                    deterministic_random(self._seed, "user_id") < fraction
                )
            )
            visited = self._start(
                sources.rows.selectExpr("user_id AS search", "true AS forward", "*")
            )
            settled = AppendOnlyState()
            while visited.metrics["fresh"]:
                state = visited.rows.withColumn("expands", col("fresh"))
                visited = self._advance(
                    visited, state, settled, visited.metrics["fresh"]
                )
            settled.append(visited.viewed(*STATE))
            sampled_paths = settled.rows.filter("depth > 1").selectExpr(
                "search", "trail AS brokers"
            )
            n_sources = max(sources.count, 1)
            scores, sample_ratio, hits = self._assess(
                sampled_paths, n_sources, n_sources / fraction / self._all_pairs
            )
            if fraction == 1 or (
                sample_ratio <= 1 and hits >= MIN_CONNECTED_SHARE * samples
            ):
                return scores
            fraction *= max(4.0, 1.2 * sample_ratio)

    def _draw(self, searches: DataFrame, users: Stored, forward: bool) -> DataFrame:
        position = (
            floor(deterministic_random(self._seed, "search", "forward") * users.count)
            + 1
        )
        sampled_positions = searches.withColumn("forward", lit(forward)).withColumn(
            "position", position
        )
        return sampled_positions.join(users.rows, "position")

    def _on_one_island(self, starts: DataFrame) -> DataFrame:
        """Return each ``search`` whose endpoints are in the same weakly connected component.

        Any other search could traverse an entire component without finding a path.
        """
        if self._islands is None:
            self._islands = store(
                label_connected_components(links(self._graph.edges))
            ).rows
        endpoint_counts = (
            starts.join(self._islands, "user_id").groupBy("search", "label").count()
        )
        return endpoint_counts.filter("count = 2").select("search")

    def _start(self, starts: DataFrame) -> Stored:
        rows = starts.select(
            "search",
            "forward",
            "user_id",
            lit(0).alias("depth"),
            lit(1.0).alias("paths"),
            array().cast("array<bigint>").alias("trail"),
            lit(True).alias("fresh"),
        )
        return store(self._with_meetings(rows), fresh=count_if("fresh"))

    def _advance(
        self,
        visited: Stored,
        state: DataFrame,
        settled: AppendOnlyState,
        senders: int,
        crossings: int | None = None,
    ) -> Stored:
        """Run one BFS step from the rows flagged ``expands``.

        ``senders`` is the number of those rows, and ``crossings`` is the number of edges to traverse, if known.
        Two searches can only meet on their last two frontiers, so older rows are needed only to prevent revisits.
        """
        frontier_size = visited.metrics["fresh"]
        if visited.count - frontier_size > max(
            SETTLED_PER_FRESH * frontier_size, get_skew_threshold(state)
        ):
            settled.append(
                store(
                    state.filter("NOT fresh")
                    .select(*STATE)
                    .sortWithinPartitions(*VISIT)
                )
            )
            state = state.filter("fresh")
        outgoing = state.filter("expands").selectExpr(
            "search",
            "forward",
            "user_id",
            "depth + 1 AS depth",
            "paths",
            "IF(depth = 0, trail, array_append(trail, user_id)) AS trail",
        )
        incoming = self._routes(
            outgoing, senders, crossings or self._graph.table.count
        ).send(outgoing, senders)
        incoming = incoming.withColumns({"fresh": lit(True), "lot": self._lot("src")})
        existing = state.withColumns(
            {"fresh": expr("fresh AND NOT expands"), "lot": lit(-1.0)}
        )
        rows = existing.select(*STATE, "lot").union(incoming.select(*STATE, "lot"))
        if crossings:
            rows = repartition_by_size(
                rows, visited.count + crossings, "search", "user_id"
            )
        merged = rows.groupBy("search", "user_id", "forward").agg(
            F.min("depth").alias("depth"),
            expr("coalesce(max(paths) FILTER (WHERE lot < 0), sum(paths)) AS paths"),
            min_by("trail", "lot").alias("trail"),
            min_by("fresh", "lot").alias("fresh"),
        )
        visited = visited.replace(
            self._with_meetings(merged) if crossings else merged,
            fresh=count_if("fresh"),
        )
        if not settled.parts:
            return visited
        unsettled = visited.rows.join(
            filter_by_keys(settled.rows, visited, VISIT), VISIT, "anti"
        )
        return visited.replace(unsettled, fresh=count_if("fresh"))

    def _routes(self, outgoing: DataFrame, num_senders: int, num_edges: int) -> Routes:
        """Build the routes for one step. If the senders fit in a broadcast, filter the scan to their edges."""
        graph, edge_dfs = self._graph, []
        can_broadcast = should_broadcast(outgoing, "broadcast", num_senders * KEY_BYTES)
        for forward, edges in (
            (True, graph.edges),
            (False, reverse_edges(graph.edges)),
        ):
            if can_broadcast and graph.table.count > get_skew_threshold(edges):
                sender_ids = outgoing.filter(col("forward") == forward).selectExpr(
                    "user_id AS src"
                )
                edges = edges.join(broadcast(sender_ids), "src", "semi")
            edge_dfs.append(edges.withColumn("forward", lit(forward)))
        return Routes(
            edge_dfs[0].union(edge_dfs[1]),
            num_edges,
            graph.hot["src"] | graph.hot["dst"],
            channels=["forward"],
        )

    def _lot(self, *key_cols: str, paths: str = "paths") -> Column:
        """Return a weighted sampling key. A row has the lowest key with probability proportional to ``paths``."""
        return -log(
            deterministic_random(self._seed, "search", "user_id", *key_cols)
        ) / expr(paths)

    def _with_meetings(self, rows: DataFrame) -> DataFrame:
        """Add a ``meeting`` struct, set on one of the two rows when a search visits a user from both directions."""
        window = Window.partitionBy("search", "user_id").orderBy("forward")
        paired = rows.withColumns(
            {
                f"other_{name}": lag(name).over(window)
                for name in ("depth", "paths", "trail")
            }
        )
        path = "concat(other_trail, trail)"
        meeting = struct(
            expr("depth + other_depth AS length"),
            self._lot(paths="paths * other_paths").alias("lot"),
            expr(
                f"IF(least(depth, other_depth) = 0, {path}, array_append({path}, user_id)) AS brokers"
            ),
        )
        return paired.select(
            *STATE, when(col("other_depth").isNotNull(), meeting).alias("meeting")
        )

    def _meet(self, starts: DataFrame) -> DataFrame:
        """Run bidirectional BFS and return the intermediate users (``brokers``) of each connected search.

        A search stops when its frontiers meet or one is exhausted. Connected components are computed lazily,
        once a single step would cost about as much as computing them.
        """
        candidates = (
            starts
            if self._islands is None
            else starts.join(self._on_one_island(starts), "search")
        )
        visited = self._start(candidates)
        settled = AppendOnlyState()
        path_batches = []
        metrics = {name: total(name) for name in ("senders", "crossings")}
        while True:
            status = store(self._status(visited), **metrics)
            if self._islands is None and status.metrics["crossings"] > max(
                self._graph.table.count, COSTLY_STEP_EDGES
            ):
                status = status.replace(
                    status.rows.join(self._on_one_island(starts), "search"), **metrics
                )
            path_batches.append(
                status.rows.filter("size(brokers) > 0").select("search", "brokers")
            )
            if not status.metrics["crossings"]:
                break
            active_searches = status.rows.filter("crossings > 0").select(
                "search", "goes_ahead", "goes_behind"
            )
            state = visited.rows.join(
                hint_build_side(active_searches, "broadcast", status.count * KEY_BYTES),
                "search",
            )
            state = state.withColumn(
                "expands", expr("fresh AND IF(forward, goes_ahead, goes_behind)")
            )
            visited = self._advance(visited, state, settled, **status.metrics)
        visited.release()
        settled.release()
        return store(reduce(DataFrame.union, path_batches)).rows

    def _status(self, visited: Stored) -> DataFrame:
        """Return each search's ``brokers`` if its frontiers met, otherwise the directions to expand next.

        ``senders`` counts the frontier rows to expand, and ``crossings`` counts the edges they will traverse.
        """
        frontier = visited.rows.filter("fresh").select(*VISIT)
        frontier = self._users.join(
            hint_build_side(frontier, "auto", visited.metrics["fresh"] * 2 * KEY_BYTES),
            "user_id",
        )
        meetings = visited.rows.filter("meeting IS NOT NULL").groupBy("search")
        frontier_stats = frontier.groupBy("search").agg(
            expr("sum(IF(forward, followees, 0)) AS ahead"),
            expr("sum(IF(NOT forward, followers, 0)) AS behind"),
            expr("count_if(forward) AS users_ahead"),
            expr("count_if(NOT forward) AS users_behind"),
        )
        status = frontier_stats.join(
            meetings.agg(F.min("meeting")["brokers"].alias("brokers")), "search", "full"
        )
        # Expand the side with fewer edges to traverse, to avoid fanning out over a hub's followers.
        edge_budget = f"greatest(least(ahead, behind), {CHEAP_STEP_EDGES})"
        is_active = "brokers IS NULL AND ahead > 0 AND behind > 0"
        flags = {
            f"goes_{side}": expr(f"{is_active} AND {side} <= {edge_budget}")
            for side in ("ahead", "behind")
        }
        return status.withColumns(flags).selectExpr(
            "search",
            "brokers",
            *flags,
            "IF(goes_ahead, users_ahead, 0) + IF(goes_behind, users_behind, 0) AS senders",
            "IF(goes_ahead, ahead, 0) + IF(goes_behind, behind, 0) AS crossings",
        )

    def _assess(
        self, sampled_paths: DataFrame, num_searches: int, scale: float
    ) -> tuple[DataFrame, float, int]:
        """Return the scores, the ratio of required to current sample size, and the number of searches with a broker."""
        visits = store(
            sampled_paths.withColumn("user_id", explode("brokers"))
            .groupBy("search", "user_id")
            .count()
        )

        def compute_moments(column: str) -> list[Column]:
            mean = total(column) / num_searches
            variance = total(F.pow(column, 2)) / num_searches - mean * mean
            return [
                (mean * scale).alias("score"),
                (variance * scale**2 / num_searches).alias("variance"),
            ]

        scores = store(
            visits.rows.groupBy("user_id").agg(*compute_moments("count")),
            variance=F.max("variance"),
        )
        totals = visits.rows.groupBy("search").agg(F.sum("count").alias("count"))
        totals = totals.agg(*compute_moments("count"), count("*").alias("hits")).first()
        if not totals.hits:
            return scores.rows.drop("variance"), 0.0, 0
        sample_ratio = STANDARD_ERRORS**2 * max(
            scores.metrics["variance"] / self._tolerance**2,
            totals.variance / (SUM_TOLERANCE * totals.score) ** 2,
        )
        return scores.rows.drop("variance"), sample_ratio, totals.hits
