"""Basic edge list transformations. Ids may be of any single orderable type."""

from itertools import chain

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

DEFAULT_ID_CAP = 10_000
COPIES_PER_CHUNK = 256


def to_edges(df: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    """Build an edge list from a follower column and a followee column, dropping rows with a null id."""
    return drop_null_edges(df.select(src, dst).toDF("src", "dst"))


def drop_null_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with a null endpoint, keeping duplicates and self-follows."""
    return edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL")


def simple_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and drop self-follows."""
    return edges.select("src", "dst").filter("src <> dst").distinct()


def count_edge_copies(edges: DataFrame) -> DataFrame:
    """Count the occurrences of each edge as ``copies``, including self-follows."""
    return drop_null_edges(edges).groupBy("src", "dst").agg(count("*").alias("copies"))


def chunk_edge_copies(edges: DataFrame) -> DataFrame:
    """Split each edge's copies into bounded chunks, returning ``src``, ``dst``, ``bundle`` and ``copies``.

    Identical rows cannot be salted by content, but chunks can, as each has its own ``bundle`` number. An edge with
    a million duplicates is then distributed across join tasks just like a user with a million followers.
    """
    chunks = count_edge_copies(edges).withColumn("bundle", lit(0).cast("long"))
    # Split in two passes to keep each sequence within the array size limit, even for trillions of copies.
    for chunk_size in (COPIES_PER_CHUNK**3, COPIES_PER_CHUNK):
        offsets = chunks.withColumn(
            "offset", expr(f"explode(sequence(0L, copies - 1, {chunk_size}L))")
        )
        chunks = offsets.selectExpr(
            "src",
            "dst",
            "bundle + offset AS bundle",
            f"least(copies - offset, {chunk_size}) AS copies",
        )
    return chunks


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Counts must be small, such as those from ``chunk_edge_copies``."""
    other_cols = [name for name in df.columns if name != "copies"]
    return df.selectExpr(
        *other_cols, "explode(array_repeat(true, int(copies)))"
    ).select(*other_cols)


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` so that edges point from followee to follower."""
    return drop_null_edges(edges).selectExpr("dst AS src", "src AS dst")


def below_cap(cap: int | None) -> Column:
    """Return a predicate that checks both ids are numerically below ``cap``; ``None`` matches every edge."""
    if cap is None:
        return lit(True)
    if not isinstance(cap, int) or not -(2**63) <= cap < 2**63:
        raise ValueError(f"the cap must be a 64-bit integer, not {cap!r}")
    return (col("src").cast("long") < cap) & (col("dst").cast("long") < cap)


def cap_edges(edges: DataFrame, cap: int | None = DEFAULT_ID_CAP) -> DataFrame:
    """Return the subgraph induced by users whose ids are below ``cap``."""
    return drop_null_edges(edges).filter(below_cap(cap))


def group_by_link(edges: DataFrame) -> GroupedData:
    """Group edges by their unordered pair, named ``user_a`` and ``user_b`` in ascending order."""
    return edges.groupBy(
        least("src", "dst").alias("user_a"), greatest("src", "dst").alias("user_b")
    )


def unordered_pairs(edges: DataFrame) -> DataFrame:
    """Return the distinct pairs as ``user_a <= user_b``, ignoring edge direction."""
    return (
        drop_null_edges(edges)
        .selectExpr("least(src, dst) AS user_a", "greatest(src, dst) AS user_b")
        .distinct()
    )


def links(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-follows."""
    return unordered_pairs(edges.filter("src <> dst"))


def directed_links(edges: DataFrame) -> DataFrame:
    """Count the ``forward`` (a to b) and ``backward`` edges of each unordered pair, with null for none.

    This determines reciprocity in a single shuffle. A self-follow counts in both directions.
    """
    return group_by_link(drop_null_edges(edges)).agg(
        expr("sum(IF(src <= dst, 1, NULL)) AS forward"),
        expr("sum(IF(src >= dst, 1, NULL)) AS backward"),
    )


def symmetrize_links(pairs: DataFrame) -> DataFrame:
    """Emit one row per link endpoint, with that endpoint as ``user_id`` and the opposite one as ``other``.

    Likewise ``forward`` and ``backward`` become ``outgoing`` and ``incoming``, and any ``x_a`` and ``x_b``
    become ``x`` and ``other_x``. The remaining columns are the same in both rows.
    """
    col_map = {("user_a", "user_b"): ("user_id", "other")}
    if "forward" in pairs.columns:
        col_map["forward", "backward"] = ("outgoing", "incoming")
    for prefix in (
        name[:-2] for name in pairs.columns if name.endswith("_a") and name != "user_a"
    ):
        col_map[f"{prefix}_a", f"{prefix}_b"] = (prefix, f"other_{prefix}")
    a_cols, b_cols, aliases = (
        ", ".join(chain(*cols))
        for cols in (col_map, map(reversed, col_map), col_map.values())
    )
    shared_cols = [name for name in pairs.columns if name not in chain(*col_map)]
    return pairs.selectExpr(
        f"stack(2, {a_cols}, {b_cols}) AS ({aliases})", *shared_cols
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Return the pairs ``user_a < user_b`` who follow each other."""
    mutual_links = directed_links(edges).filter(
        "user_a < user_b AND forward > 0 AND backward > 0"
    )
    return mutual_links.select("user_a", "user_b")


def users(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``user_id``, including those of self-follows."""
    return (
        drop_null_edges(edges)
        .selectExpr("explode(array(src, dst)) AS user_id")
        .distinct()
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Compute each user's in-degree (``followers``) and out-degree (``followees``), counting duplicate edges."""
    endpoints = drop_null_edges(edges).selectExpr(
        "posexplode(array(src, dst)) AS (is_followed, user_id)"
    )
    return endpoints.groupBy("user_id").agg(
        F.sum("is_followed").alias("followers"),
        expr("sum(1 - is_followed) AS followees"),
    )


def follow_counts(pairs: DataFrame) -> DataFrame:
    """Count distinct ``followers``, ``followees`` and mutual ``friends`` per user from ``directed_links`` output."""
    return (
        symmetrize_links(pairs.filter("user_a < user_b"))
        .groupBy("user_id")
        .agg(
            count("incoming").alias("followers"),
            count("outgoing").alias("followees"),
            expr("count(incoming, outgoing) AS friends"),
        )
    )
