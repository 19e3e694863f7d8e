"""Weakly and strongly connected components, each identified by its lowest user ID.

Neither algorithm traverses a long chain one edge at a time: the number of iterations is logarithmic in the
chain length.
"""

from collections import Counter
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    min_by,
    xxhash64,
)

from edgewise.operators.distances import (
    MAX_STEPS_BEFORE_SHORTCUTS,
    with_chain_shortcuts,
)
from edgewise.operators.edges import (
    symmetrize_links,
    links,
    simple_edges,
    unordered_pairs,
    users,
)
from edgewise.operators.graphs import DirectedGraph
from edgewise.plans.frontier import AppendOnlyState
from edgewise.plans.scratch import Stored, store
from edgewise.plans.skew import HotKeys, skew_lookup_join

MIN_TRIM_FRACTION = 0.1
MIN_FRONTIER_FRACTION = 0.01


def weak_components(edges: DataFrame) -> DataFrame:
    """Return ``user_id``, ``component_id`` and ``component_size``, ignoring edge direction."""
    return _assign_component_ids(label_connected_components(unordered_pairs(edges)))


def _assign_component_ids(labels: DataFrame) -> DataFrame:
    members = store(labels)
    components = members.rows.groupBy("label").agg(
        F.min("user_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_lookup_join(members, components, "label").drop("label")


def label_connected_components(pairs: DataFrame) -> DataFrame:
    """Return the ``user_id`` and component ``label`` of every user in ``pairs`` (``user_a``, ``user_b``).

    Each iteration ranks users in a new random order and contracts the graph by merging every user into the
    lowest-ranked user within two hops (Lacki, Mirrokni and Wlodarczyk, 2018). A label is the ID of an arbitrary member.
    """
    remaining = store(pairs)
    label_mappings: list[Stored] = []
    for seed in count():
        adjacency = symmetrize_links(remaining.rows)
        min_label = min_by("label", xxhash64(lit(seed), "label")).alias("label")
        min_endpoint = expr(
            f"IF(xxhash64({seed}, user_id) < xxhash64({seed}, other), user_id, other)"
        )
        per_user = adjacency.withColumn("label", min_endpoint).groupBy("user_id")
        one_hop_labels = store(
            per_user.agg(min_label, F.count("*").alias("links")), links=F.max("links")
        )
        hot_keys = HotKeys.of_counts(one_hop_labels, "user_id", "links")
        messages = hot_keys.join(
            adjacency.drop("label"), one_hop_labels.rows, "user_id"
        ).select("other", "label")
        mapping = one_hop_labels.replace(
            one_hop_labels.rows.drop("links")
            .union(messages)
            .groupBy("user_id")
            .agg(min_label)
        )
        label_mappings.append(mapping)
        contracted = remaining.rows
        for endpoint, label_col in (("user_a", "src"), ("user_b", "dst")):
            contracted = hot_keys.join(
                contracted, mapping.rows.toDF(endpoint, label_col), endpoint
            )
        remaining = remaining.replace(links(contracted))
        if not remaining.count:
            break
    labels = label_mappings.pop().rows
    for mapping in reversed(label_mappings):
        resolved = skew_lookup_join(
            mapping, labels.toDF("label", "merged"), "label", "left"
        )
        labels = resolved.select("user_id", coalesce("merged", "label").alias("label"))
    return labels


def strong_components(
    edges: DataFrame, plain_steps: int = MAX_STEPS_BEFORE_SHORTCUTS
) -> DataFrame:
    """Return ``user_id``, ``component_id`` and ``component_size`` for the strongly connected components (SCCs).

    Most users of a social graph are in one giant SCC. A forward-backward search from a high-degree pivot finds nearly
    all of it, traversing each edge once per direction. Contracting it to one vertex leaves a small graph to label.
    """
    graph = DirectedGraph.simple(edges)
    pivot_row = graph.users.rows.orderBy(
        least("followers", "followees").desc(), "user_id"
    ).first()
    if pivot_row is None:
        labels = _label_strong_components(graph, plain_steps)
    else:
        id_type = graph.users.rows.schema["user_id"].dataType
        pivot = lit(pivot_row.user_id).cast(id_type)
        pivot_scc = _find_pivot_component(graph, pivot, plain_steps)
        contracted = graph.edges
        for endpoint in ("src", "dst"):
            contracted = graph.attach(
                contracted,
                endpoint,
                pivot_scc.withColumn(f"new_{endpoint}", pivot),
                "left",
            )
        contracted = contracted.selectExpr(
            "coalesce(new_src, src) AS src", "coalesce(new_dst, dst) AS dst"
        )
        labels = _label_strong_components(
            graph.replace(simple_edges(contracted)), plain_steps
        )
        pivot_label_row = labels.filter(col("user_id") == pivot).first()
        label = lit(pivot_label_row.label).cast(id_type) if pivot_label_row else pivot
        labels = labels.filter(col("user_id") != pivot).union(
            pivot_scc.select("user_id", label)
        )
    labelled = users(edges).join(labels, "user_id", "left")
    return _assign_component_ids(
        labelled.select("user_id", coalesce("label", "user_id").alias("label"))
    )


def _find_pivot_component(
    graph: DirectedGraph, pivot: Column, max_steps: int
) -> DataFrame:
    """Find users that both reach ``pivot`` and are reachable from it. Stops early once few new users are found."""
    start = graph.users.rows.filter(col("user_id") == pivot)
    frontier = store(
        start.selectExpr("user_id", "explode(array(true, false)) AS forward")
    )
    visited = AppendOnlyState(frontier)
    visit_counts = Counter()
    with graph.both_ways() as routes:
        for _ in range(max_steps):
            messages = routes.send(frontier.rows).selectExpr(
                "user_id", "forward", "true AS fresh"
            )
            visits = messages.union(visited.rows.selectExpr("*", "false")).groupBy(
                "user_id", "forward"
            )
            new_visits = (
                visits.agg(F.min("fresh").alias("fresh")).filter("fresh").drop("fresh")
            )
            frontier = store(
                new_visits,
                ahead=count_if("forward"),
                behind=expr("count_if(NOT forward)"),
            )
            visited.append(frontier)
            visit_counts.update(frontier.metrics)
            if all(
                num_new <= MIN_FRONTIER_FRACTION * visit_counts[side]
                for side, num_new in frontier.metrics.items()
            ):
                break
    component = store(
        visited.rows.groupBy("user_id").count().filter("count = 2").select("user_id")
    )
    visited.release()
    return component.rows


def _label_strong_components(graph: DirectedGraph, plain_steps: int) -> DataFrame:
    """Return ``user_id`` and an SCC ``label``. Users in singleton components may be omitted.

    Label propagation finds each user's minimum ancestor and minimum descendant in a random order. If they are
    the same user, that user labels the component. Members of an SCC always share both values, so edges whose
    endpoints differ are dropped and the process repeats on the much smaller remainder. If propagation has not
    converged after ``plain_steps``, shortcut edges are added along chains, which does not change the components.
    """
    labels = graph.edges.select("src", "dst").limit(0).toDF("user_id", "label")
    while graph.table.count:
        min_labels = _propagate_min_labels(graph, plain_steps)
        if min_labels is None:
            graph = graph.replace(simple_edges(with_chain_shortcuts(graph)))
            plain_steps *= 4
            continue
        labels = labels.union(
            min_labels.filter("ancestor = descendant").select("user_id", "ancestor")
        )
        unresolved = min_labels.filter("ancestor <> descendant")
        edges = graph.edges
        for key in ("src", "dst"):
            edges = graph.attach(
                edges,
                key,
                unresolved.selectExpr("user_id", f"(ancestor, descendant) AS of_{key}"),
            )
        graph = _trim_sources_and_sinks(
            graph.replace(edges.filter("of_src = of_dst").select("src", "dst"))
        )
    return labels


def _trim_sources_and_sinks(graph: DirectedGraph) -> DirectedGraph:
    """Drop source and sink vertices, which cannot be on a cycle, until an iteration removes too few edges."""
    while graph.table.count:
        previous_count = graph.table.count
        remaining_edges = graph.edges
        internal_users = graph.users.rows.filter(
            "followers > 0 AND followees > 0"
        ).select("user_id")
        for endpoint in ("src", "dst"):
            remaining_edges = graph.attach(
                remaining_edges, endpoint, internal_users, "semi"
            )
        graph = graph.replace(remaining_edges.select("src", "dst"))
        if graph.table.count > (1 - MIN_TRIM_FRACTION) * previous_count:
            break
    return graph


def _propagate_min_labels(graph: DirectedGraph, max_steps: int) -> DataFrame | None:
    """Return each user's minimum ``ancestor`` and ``descendant``, or None if not converged within ``max_steps``.

    IDs are ordered by hash. There are no ties, because the hash is a bijection on 64-bit integers.
    """
    initial_exprs = (
        "user_id",
        "explode(array(true, false)) AS forward",
        "user_id AS first",
        "true AS changed",
    )
    state = store(graph.users.rows.selectExpr(*initial_exprs))
    min_label = min_by("first", xxhash64("first"))
    with graph.both_ways() as routes:
        for _ in range(max_steps):
            current = state.rows.selectExpr(
                "user_id", "forward", "first", "first AS known"
            )
            messages = routes.send(state.rows.filter("changed")).selectExpr(
                "user_id", "forward", "first", "NULL"
            )
            updated = current.union(messages).groupBy("user_id", "forward")
            updated = updated.agg(
                min_label.alias("first"), (min_label != F.min("known")).alias("changed")
            )
            state = state.replace(updated, changed=count_if("changed"))
            if not state.metrics["changed"]:
                min_labels = state.rows.groupBy("user_id").agg(
                    expr("min(first) FILTER (WHERE forward) AS ancestor"),
                    expr("min(first) FILTER (WHERE NOT forward) AS descendant"),
                )
                return state.replace(min_labels).rows
    state.release()
    return None
