"""Two-hop paths in the follow graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from edgewise.operators.edges import degrees, chunk_edge_copies, explode_copies
from edgewise.plans.scratch import Stored, store
from edgewise.plans.skew import HotKeys, salted_join, skew_lookup_join


def two_paths(edges: DataFrame) -> DataFrame:
    """Return every two-hop path ``a -> b -> c``. Users need not be distinct, and duplicate edges multiply the rows."""
    edge_chunks = store(chunk_edge_copies(edges)).rows
    first_hop = edge_chunks.toDF("a", "b", "bundle_ab", "ab")
    second_hop = edge_chunks.toDF("b", "c", "bundle_bc", "bc")
    paths = salted_join(
        first_hop,
        second_hop,
        "b",
        sizes=degrees(edge_chunks).toDF("b", "left_rows", "right_rows"),
    )
    return explode_copies(paths.selectExpr("a", "b", "c", "ab * bc AS copies"))


def two_path_hubs(edges: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top users by number of two-hop paths through them, with their cumulative share of all such paths."""
    path_counts = (
        degrees(edges)
        .withColumn("two_paths", expr("followers * followees"))
        .filter("two_paths > 0")
    )
    path_counts = store(path_counts, paths=F.sum(col("two_paths").cast("double")))
    sort_cols = [desc("two_paths"), "user_id"]
    rank_window = Window.orderBy(*sort_cols)
    running_share = F.sum("two_paths").over(rank_window) / lit(
        path_counts.metrics["paths"]
    ).cast("double")
    top_users = path_counts.rows.orderBy(*sort_cols).limit(top_n)
    return top_users.select(
        row_number().over(rank_window).alias("place"),
        "*",
        running_share.alias("running_share"),
    )


def find_closing_paths(
    probes: Stored, edges: DataFrame, user_degrees: DataFrame
) -> DataFrame:
    """Find the paths ``dst -> via -> src`` that close each probe edge ``src -> dst``.

    ``edges`` must have few rows per pair, and ``user_degrees`` holds its ``degrees``. Extra columns of ``edges``
    are returned twice, prefixed ``second_`` for ``dst -> via`` and ``third_`` for ``via -> src``.

    Each probe expands to the followees of ``dst`` or the followers of ``src``, whichever are fewer, and then
    looks up the remaining edge. This avoids enumerating a hub's followers for every new follow. Each step
    is materialized so that a small probe set is broadcast and the edges are scanned without a shuffle.
    """
    value_cols = [name for name in edges.columns if name not in ("src", "dst")]
    edges = edges.select("src", "dst", *value_cols)
    planned_probes = probes.rows
    for endpoint, degree_col in (("dst", "followees"), ("src", "followers")):
        endpoint_degrees = user_degrees.selectExpr(
            f"user_id AS {endpoint}", degree_col
        ).filter(f"{degree_col} > 0")
        planned_probes = HotKeys.of(probes, endpoint).join(
            planned_probes, endpoint_degrees, endpoint
        )
    planned_probes = store(
        planned_probes.selectExpr(
            *probes.rows.columns, "followees <= followers AS onwards"
        )
    ).rows

    def expand_probes(
        df: DataFrame, key: str, degree_col: str, endpoint_cols: list[str]
    ) -> DataFrame:
        probe_counts = df.groupBy(key).agg(count("*").alias("left_rows"))
        sizes = user_degrees.selectExpr(
            f"user_id AS {key}", f"{degree_col} AS right_rows"
        ).join(probe_counts, key, "left")
        return salted_join(
            df,
            edges.toDF(*endpoint_cols, *(f"listed_{name}" for name in value_cols)),
            key,
            sizes,
        )

    forward_paths = expand_probes(
        planned_probes.filter("onwards"), "dst", "followees", ["dst", "via"]
    )
    backward_paths = expand_probes(
        planned_probes.filter("NOT onwards"), "src", "followers", ["via", "src"]
    )
    open_paths = forward_paths.unionByName(backward_paths).selectExpr(
        "*", "IF(onwards, via, dst) AS gap_src", "IF(onwards, src, via) AS gap_dst"
    )
    closing_edges = edges.toDF(
        "gap_src", "gap_dst", *(f"gap_{name}" for name in value_cols)
    )
    return skew_lookup_join(
        store(open_paths), closing_edges, ["gap_src", "gap_dst"]
    ).selectExpr(
        *probes.rows.columns,
        "via",
        *(
            f"IF(onwards, listed_{name}, gap_{name}) AS second_{name}"
            for name in value_cols
        ),
        *(
            f"IF(onwards, gap_{name}, listed_{name}) AS third_{name}"
            for name in value_cols
        ),
    )
