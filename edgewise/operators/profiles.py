"""Graph-level profiling: size, data quality, follow patterns and degree skew."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    desc,
    explode,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from edgewise.functions.numbers import total
from edgewise.operators.edges import (
    drop_null_edges,
    directed_links,
    symmetrize_links,
    links,
    simple_edges,
)
from edgewise.operators.followers import follower_counts
from edgewise.operators.graphs import DirectedGraph, LinkGraph
from edgewise.plans.totals import repartition_with_counts, sum_by_key

UNKNOWN_COUNTRY = "unknown"
TAIL_CUTOFFS = (2, 5, 10, 20, 50)


def graph_profile(edges: DataFrame) -> DataFrame:
    """Return a one-row summary that counts each input row as null, self-follow, distinct edge or duplicate.

    The table is scanned once: counts are rolled up from links to users to the total, with null and
    self-follow rows grouped under a null user id.
    """
    count_cols = [
        "total_rows",
        "null_rows",
        "self_follow_rows",
        "edges",
        "returned_edges",
    ]
    per_link = edges.groupBy(
        expr("IF(src <> dst, least(src, dst), NULL) AS user_a"),
        expr("IF(src <> dst, greatest(src, dst), NULL) AS user_b"),
    ).agg(
        count("*").alias("total_rows"),
        expr("count_if(src IS NULL OR dst IS NULL) AS null_rows"),
        expr("count_if(src = dst) AS self_follow_rows"),
        expr("int(any(src < dst)) + int(any(src > dst)) AS edges"),
        expr("IF(any(src < dst) AND any(src > dst), 2, 0) AS returned_edges"),
    )
    endpoints = per_link.selectExpr(
        "posexplode(array(user_a, user_b)) AS (once, user_id)", *count_cols
    )
    per_user = endpoints.groupBy("user_id").agg(
        *(expr(f"sum(once * {name}) AS {name}") for name in count_cols)
    )
    totals = per_user.agg(
        *(total(name).alias(name) for name in count_cols),
        count("user_id").alias("users"),
    )
    return totals.selectExpr(
        "total_rows",
        "null_rows",
        "self_follow_rows",
        "edges",
        "total_rows - null_rows - self_follow_rows - edges AS repeated_rows",
        "users",
        "returned_edges",
        "try_divide(returned_edges, edges) AS reciprocity",
    )


def reconcile(file_edges: DataFrame, snapshot_edges: DataFrame) -> DataFrame:
    """Return the pairs whose row counts differ between the two edge lists, with the mismatch type in ``status``."""
    tagged_file_edges = drop_null_edges(file_edges).withColumn("filed", lit(True))
    all_edges = tagged_file_edges.union(
        drop_null_edges(snapshot_edges).withColumn("filed", lit(False))
    )
    counts = (
        repartition_with_counts(all_edges, ["src", "dst"])
        .groupBy("src", "dst")
        .agg(
            total(expr("IF(filed, copies, 0)")).alias("in_files"),
            total(expr("IF(filed, 0, copies)")).alias("in_snapshot"),
        )
    )
    status = (
        when(col("in_snapshot") == 0, "files_only")
        .when(col("in_files") == 0, "snapshot_only")
        .otherwise("copies_differ")
    )
    return counts.filter("in_files <> in_snapshot").withColumn("status", status)


def degree_assortativity(edges: DataFrame) -> DataFrame:
    """Correlate source and destination degrees over the distinct edges, for each in/out-degree combination."""
    graph = DirectedGraph.simple(edges)
    edge_degrees = graph.edges
    for side in ("src", "dst"):
        edge_degrees = graph.attach(
            edge_degrees,
            side,
            graph.users.rows.toDF("user_id", f"{side}_in", f"{side}_out"),
        )
    correlations = [
        struct(
            lit(src_direction).alias("src_degree"),
            lit(dst_direction).alias("dst_degree"),
            _correlation(f"src_{src_direction}", f"dst_{dst_direction}").alias(
                "correlation"
            ),
        )
        for src_direction, dst_direction in product(("in", "out"), repeat=2)
    ]
    return edge_degrees.agg(array(*correlations).alias("results")).select(
        inline("results")
    )


def _correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null for a constant column, where ``corr`` would divide by zero."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )


def country_follow_flows(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count distinct and reciprocated follows per country pair, with its share of the source country's follows."""
    countries = accounts.select("user_id", "country").filter("country <> ''")
    links_with_country = LinkGraph(directed_links(edges)).with_values(countries, "left")
    flows = (
        symmetrize_links(
            links_with_country.fillna(UNKNOWN_COUNTRY, ["country_a", "country_b"])
        )
        .filter("outgoing > 0")
        .groupBy(
            col("country").alias("src_country"),
            col("other_country").alias("dst_country"),
        )
        .agg(count("*").alias("edges"), count("incoming").alias("returned_edges"))
    )
    return flows.withColumn(
        "src_share",
        col("edges") / F.sum("edges").over(Window.partitionBy("src_country")),
    )


def follower_power_law_fit(
    edges: DataFrame, tail_cutoffs: Sequence[int] = TAIL_CUTOFFS
) -> DataFrame:
    """Fit a power law to the distinct follower counts at or above each of ``tail_cutoffs``.

    ``alpha`` is the discrete maximum-likelihood approximation and ``misfit`` the Kolmogorov-Smirnov
    distance (Clauset, Shalizi and Newman, 2009). Both need only the histogram of the counts.
    """
    histogram = (
        follower_counts(simple_edges(edges))
        .groupBy("followers")
        .agg(count("*").alias("users"))
    )
    tails = histogram.withColumn("min_followers", explode(lit(list(tail_cutoffs))))
    tail_window = Window.partitionBy("min_followers")
    tail_size = F.sum("users").over(tail_window)
    fitted = tails.filter("followers >= min_followers").withColumns(
        {
            "alpha": 1
            + tail_size
            / expr("sum(users * ln(followers / (min_followers - 0.5D)))").over(
                tail_window
            ),
            "observed": F.sum("users").over(tail_window.orderBy(desc("followers")))
            / tail_size,
        }
    )
    expected = expr("power((followers - 0.5D) / (min_followers - 0.5D), 1 - alpha)")
    return fitted.groupBy("min_followers").agg(
        F.sum("users").alias("tail_users"),
        F.max("alpha").alias("alpha"),
        F.max(F.abs(col("observed") - expected)).alias("misfit"),
    )


def rich_club(edges: DataFrame) -> DataFrame:
    """For each power of two, return user count, link count and ``density`` among users with at least that degree."""
    graph = LinkGraph(links(edges))

    def count_by_threshold(
        df: DataFrame, degree_expr: str, count_col: str
    ) -> DataFrame:
        per_bucket = df.groupBy(expr(f"length(bin({degree_expr})) AS bits")).agg(
            count("*").alias(count_col)
        )
        powers = per_bucket.selectExpr(
            "explode(sequence(0, bits - 1)) AS power", count_col
        )
        return powers.selectExpr("shiftleft(1L, power) AS min_neighbours", count_col)

    user_counts = count_by_threshold(graph.users.rows, "neighbours", "users")
    link_counts = count_by_threshold(
        graph.with_degrees(), "least(neighbours_a, neighbours_b)", "links"
    )
    density = expr("try_divide(links, users * (users - 1D) / 2)")
    return sum_by_key("min_neighbours", user_counts, link_counts).withColumn(
        "density", density
    )
