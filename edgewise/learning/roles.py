"""Cluster users by their follow counts into roles such as celebrity, friend or mass follower."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, log1p

from edgewise.operators.edges import directed_links, follow_counts
from edgewise.plans.scratch import store

COUNTS = ("followers", "followees", "friends")


def user_role_clusters(
    edges: DataFrame, num_roles: int = 6, seed: int = 0
) -> DataFrame:
    """Return each user's distinct follow counts and a ``role_id`` from k-means on the log-transformed counts.

    Many users have the same three counts, so the model is fitted on distinct points weighted by frequency.
    Role ids are assigned in ascending order of the centroid's follower count.
    """
    user_counts = store(follow_counts(directed_links(edges))).rows
    points = store(user_counts.groupBy(*COUNTS).count())
    features = array(*(log1p(name) for name in COUNTS))
    if points.count <= num_roles:
        centroids = [row[0] for row in points.rows.select(features).collect()] or [
            [0.0] * len(COUNTS)
        ]
    else:
        weighted_df = points.rows.select(
            array_to_vector(features).alias("features"), "count"
        )
        model = KMeans(
            k=num_roles, weightCol="count", seed=seed, maxIter=200, tol=1e-3
        ).fit(weighted_df)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    points.release()
    distances = ", ".join(
        " + ".join(
            f"power(log1p({name}) - {value!r}D, 2)"
            for name, value in zip(COUNTS, centroid)
        )
        for centroid in sorted(centroids)
    )
    role_expr = "int(array_position(distances, array_min(distances))) - 1 AS role_id"
    return user_counts.withColumn("distances", expr(f"array({distances})")).selectExpr(
        "user_id", *COUNTS, role_expr
    )
