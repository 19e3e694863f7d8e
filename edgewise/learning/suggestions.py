"""Follow recommendations: cheap candidate generation followed by a learned ranking model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
)

from edgewise.functions.numbers import deterministic_random
from edgewise.learning.logistic import fit_logistic_probability
from edgewise.operators.graphs import DirectedGraph
from edgewise.operators.neighbourhoods import friends_of_friends
from edgewise.plans.expansion import repeat_rows
from edgewise.plans.ordering import with_row_number, top_n_per_group
from edgewise.plans.scratch import store
from edgewise.plans.skew import HotKeys, repartition_by_size, skew_lookup_join

HOLDOUT_MODULUS = 10
MASKED_LINK_FRACTION = 0.1
CANDIDATES_PER_SUGGESTION = 2

FEATURES = (
    "log1p(followers)",
    "log1p(followees)",
    "log1p(support)",
    "int(support > 0)",
    "int(support > 1)",
    "support / followees",
    "log1p(support) * log1p(followers)",
    "int(support > 0) * log1p(followers)",
)


def training_edges(edges: DataFrame) -> DataFrame:
    """Return the training split. Edges whose ids sum to a multiple of ten are held out for testing."""
    remainders = pmod("src", lit(HOLDOUT_MODULUS)) + pmod("dst", lit(HOLDOUT_MODULUS))
    return edges.filter(remainders % HOLDOUT_MODULUS != 0)


def learned_follow_suggestions(
    edges: DataFrame, size: int = 10, seed: int = 0
) -> DataFrame:
    """Suggest up to ``size`` accounts that each follower does not follow yet, ranked by descending ``score``.

    For training, a tenth of the links is masked, candidates are generated from the rest, and a model is fitted
    to predict which candidates are masked follows. The model then ranks candidates generated from all edges.
    """
    graph = DirectedGraph.simple(edges)
    is_masked = (
        deterministic_random(seed, least("src", "dst"), greatest("src", "dst"))
        < MASKED_LINK_FRACTION
    )
    labels = graph.edges.filter(is_masked).selectExpr(
        "src AS user_id", "dst AS suggested_id", "true AS followed"
    )
    score = fit_logistic_probability(
        _generate_candidates(
            DirectedGraph(graph.edges.filter(~is_masked)),
            size * CANDIDATES_PER_SUGGESTION,
            labels,
        ),
        [expr(feature) for feature in FEATURES],
        col("followed").isNotNull(),
        fallback=expr("followers / (followers + 1)"),
    )
    candidates = _generate_candidates(
        graph, size * CANDIDATES_PER_SUGGESTION, labels.limit(0)
    )
    scored = candidates.select("user_id", "suggested_id", score.alias("score"))
    top_suggestions = top_n_per_group(
        scored, ["user_id"], [desc("score"), "suggested_id"], size
    )
    return top_suggestions.select("user_id", "place", "suggested_id", "score")


def _generate_candidates(
    graph: DirectedGraph, size: int, labels: DataFrame
) -> DataFrame:
    """Return each follower's candidates with features: top friends of friends by support, and the most followed accounts.

    Candidates in ``labels`` are marked ``followed``. A single shuffle co-locates all rows of a user, with the most
    followed accounts packed into one row until after the shuffle. The result stays partitioned by user.
    """
    users = graph.users.rows
    two_hop = store(friends_of_friends(graph, size).drop("place"))
    follower_counts = users.selectExpr("user_id AS suggested_id", "followers")
    candidates = HotKeys.of(two_hop, "suggested_id").bounded_join(
        two_hop.rows, follower_counts, "suggested_id", two_hop.count
    )
    top_accounts = users.orderBy(desc("followers"), "user_id").limit(size).collect()
    popular_ids = lit([row.user_id for row in top_accounts]).cast("array<bigint>")
    followers_by_id = map_from_arrays(
        popular_ids, lit([row.followers for row in top_accounts]).cast("array<bigint>")
    )
    for extra_rows in (
        _generate_popular_candidates(graph, popular_ids, size).withColumn(
            "support", lit(0)
        ),
        labels,
    ):
        candidates = candidates.unionByName(extra_rows, allowMissingColumns=True)
    return (
        repartition_by_size(
            candidates, two_hop.count + size * graph.users.count, "user_id"
        )
        .withColumn("followees", F.max("followees").over(Window.partitionBy("user_id")))
        .withColumn("suggested_id", explode(coalesce("stars", array("suggested_id"))))
        .groupBy("user_id", "suggested_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("followers", "followees", "support", "followed")
            )
        )
        .filter("support IS NOT NULL")
        .withColumn(
            "followers", coalesce("followers", followers_by_id[col("suggested_id")])
        )
    )


def _generate_popular_candidates(
    graph: DirectedGraph, popular_ids: Column, size: int
) -> DataFrame:
    """Return each follower's ``followees`` count and, as ``stars``, the ``popular_ids`` they could still follow.

    Users who already follow all of them also get fallback rows with a ``suggested_id`` and its ``followers``. These
    are taken from far enough down the popularity ranking to include a candidate if one exists.
    """
    followee_counts = graph.users.rows.filter("followees > 0").selectExpr(
        "user_id AS src", "followees"
    )
    edges_and_counts = graph.edges.filter(
        array_contains(popular_ids, col("dst"))
    ).unionByName(followee_counts, allowMissingColumns=True)
    per_user = repartition_by_size(edges_and_counts, graph.table.count, "src").groupBy(
        "src"
    )
    eligible_ids = array_except(
        popular_ids, array_append(collect_list("dst"), col("src"))
    )
    remaining = store(
        per_user.agg(
            eligible_ids.alias("stars"), F.max("followees").alias("followees")
        ),
        exhausted=expr("count_if(size(stars) = 0)"),
    )
    candidates = remaining.rows
    if remaining.metrics["exhausted"]:
        order = [desc("followers"), col("user_id")]
        ranking = with_row_number(graph.users, [], order, "position").selectExpr(
            "position", "user_id AS dst", "followers"
        )
        exhausted_users = remaining.rows.filter("size(stars) = 0").drop("stars")
        fallback = skew_lookup_join(
            store(
                repeat_rows(exhausted_users, col("followees") + 1 + size, "position")
            ),
            ranking,
            "position",
        )
        fallback = fallback.filter("src <> dst").join(
            graph.edges, ["src", "dst"], "anti"
        )
        fallback = top_n_per_group(fallback, ["src"], ["position"], size).select(
            "src", "dst", "followers"
        )
        candidates = candidates.unionByName(fallback, allowMissingColumns=True)
    return candidates.withColumnsRenamed({"src": "user_id", "dst": "suggested_id"})
