"""Counts of network motifs: small follow patterns among distinct users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from edgewise.functions.numbers import pair_count, total
from edgewise.operators.edges import directed_links, follow_counts, symmetrize_links
from edgewise.operators.graphs import LOWEST_RANK, LinkGraph
from edgewise.operators.triangle_search import triangles
from edgewise.plans.scratch import store
from edgewise.plans.skew import (
    TASK_ROWS,
    salted_join,
    repartition_by_size,
    get_skew_threshold,
)

# Bit flags for the edge directions between a user and a neighbour.
OUT, IN, BOTH = 1, 2, 3
# Standard triad codes. An open triad is identified by the edge directions between its centre and the other two users.
OPEN_TRIADS = {
    "021D": ("out", "out"),
    "021U": ("in", "in"),
    "021C": ("in", "out"),
    "111D": ("in", "mutual"),
    "111U": ("mutual", "out"),
    "201": ("mutual", "mutual"),
}
# A closed triad is identified by the open triad left at each vertex when the opposite link is removed.
CLOSED_TRIADS = {
    "030T": ("021C", "021D", "021U"),
    "030C": ("021C", "021C", "021C"),
    "120D": ("021D", "111D", "111D"),
    "120U": ("021U", "111U", "111U"),
    "120C": ("021C", "111D", "111U"),
    "210": ("111D", "111U", "201"),
    "300": ("201", "201", "201"),
}


def _triad_code(parts: list[Column], codes: dict[str, tuple[str, ...]]) -> Column:
    lookup = map_from_arrays(
        lit([" ".join(sorted(signature)) for signature in codes.values()]),
        lit(list(codes)),
    )
    return lookup[array_join(sort_array(array(*parts)), " ")]


def triad_census(edges: DataFrame) -> DataFrame:
    """Count the user ``triples`` in each of the thirteen connected ``triad`` types.

    Open triads are never enumerated. Wedges are counted from each user's in-only, out-only and mutual
    degrees, then the three wedges closed by each triangle are subtracted.
    """
    graph = LinkGraph(directed_links(edges))
    degrees = follow_counts(graph.links).selectExpr(
        "followers - friends AS `in`",
        "followees - friends AS `out`",
        "friends AS mutual",
    )
    wedge_exprs = [
        (
            lit(code),
            pair_count(col(dir_a)) if dir_a == dir_b else col(dir_a) * col(dir_b),
        )
        for code, (dir_a, dir_b) in OPEN_TRIADS.items()
    ]
    wedge_counts = degrees.select(
        inline(array(*(_triad_count_struct(*pair) for pair in wedge_exprs)))
    )

    directions = ("ab", "ac", "ba", "bc", "ca", "cb")
    triangle_counts = (
        triangles(graph)
        .groupBy(*(col(edge).isNotNull().alias(edge) for edge in directions))
        .count()
    )
    dir_sql = "CASE WHEN {0} AND {1} THEN 'mutual' WHEN {0} THEN 'out' ELSE 'in' END"
    wedge_codes = {
        v: _triad_code(
            [
                expr(dir_sql.format(edge, edge[::-1]))
                for edge in directions
                if edge[0] == v
            ],
            OPEN_TRIADS,
        )
        for v in "abc"
    }
    delta_exprs = [_triad_count_struct(col(v), -col("count")) for v in "abc"]
    delta_exprs.append(
        _triad_count_struct(
            _triad_code([col(v) for v in "abc"], CLOSED_TRIADS), col("count")
        )
    )
    deltas = triangle_counts.withColumns(wedge_codes).select(
        inline(array(*delta_exprs))
    )

    zero_counts = edges.sparkSession.range(1).select(
        explode(lit([*OPEN_TRIADS, *CLOSED_TRIADS])), lit(0)
    )
    return (
        wedge_counts.union(deltas)
        .union(zero_counts)
        .groupBy("triad")
        .agg(F.sum("triples").alias("triples"))
    )


def _triad_count_struct(triad: Column, triples: Column) -> Column:
    return struct(triad.alias("triad"), triples.alias("triples"))


def four_cycle_count(edges: DataFrame) -> DataFrame:
    """Count the directed ``cycles`` over four distinct users.

    Each cycle is counted at its highest-ranked user ``top``, as one two-hop path to the opposite user ``far``
    and another back. Paths only visit users ranked below ``top``, so a hub is an intermediate vertex only for
    the few users of even higher rank. Most pairs have a single path, so paths are pre-aggregated before the
    shuffle only where ``far`` has enough neighbours to cause skew.
    """
    graph = LinkGraph(directed_links(edges))
    adjacency = symmetrize_links(graph.with_ranks()).selectExpr(
        "user_id AS middle",
        "other",
        "other_rank",
        f"tinyint(nvl2(outgoing, {OUT}, 0) + nvl2(incoming, {IN}, 0)) AS ways",
        "(other_rank, other) > (rank, user_id) AS other_is_above",
        "rank",
    )
    key_counts = adjacency.groupBy(
        when(col("rank") > LOWEST_RANK, col("middle")).alias("middle")
    ).agg(
        count_if("other_is_above").alias("left_rows"), F.max("rank").alias("right_rows")
    )
    join_stats = store(key_counts, paths=total(expr("double(left_rows) * right_rows")))
    top_df = (
        adjacency.filter("other_is_above")
        .drop("other_is_above", "rank")
        .toDF("middle", "top", "top_rank", "top_ways")
    )
    far_df = adjacency.drop("other_is_above", "rank").toDF(
        "middle", "far", "far_rank", "far_ways"
    )
    paths = (
        salted_join(top_df, far_df, "middle", join_stats.rows.dropna())
        .filter("far_rank < top_rank OR (far_rank = top_rank AND far < top)")
        .withColumn(
            "ways",
            expr(
                f"tinyint(far_ways & IF(top_ways = {BOTH}, {BOTH}, {BOTH} - top_ways))"
            ),
        )
        .filter("ways > 0")
    )
    is_skewed = (
        col("far_rank") > get_skew_threshold(edges) if graph.hot.shards else lit(False)
    )
    path_counts = paths.filter(~is_skewed).selectExpr(
        "top", "top_rank", "far", "ways", "1L AS count"
    )
    path_counts = path_counts.union(
        paths.filter(is_skewed).groupBy("top", "top_rank", "far", "ways").count()
    )
    out_sum, in_sum, both_sum = (
        f"sum(IF(ways & {mask} = {mask}, count, 0))" for mask in (OUT, IN, BOTH)
    )
    # Each top has at most rank squared paths. Co-locate them if they fit in one task, which improves compression.
    path_counts = path_counts.selectExpr(
        "top", f"pow(top_rank, 2) > {TASK_ROWS} AS is_spread", "count", "ways", "far"
    )
    shard = when(col("is_spread"), col("far"))
    by_pair = repartition_by_size(
        path_counts, join_stats.metrics["paths"] / 2, "top", shard
    ).groupBy("top", shard, "far")
    return by_pair.agg(expr(f"{out_sum} * {in_sum} - {both_sum} AS cycles")).agg(
        total("cycles").alias("cycles")
    )
