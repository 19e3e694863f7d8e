"""Shared classifier training utilities: deterministic, size-bounded sampling and an optimizer."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.numbers import deterministic_random
from edgewise.plans.strategies import hint_build_side

ID_BYTES = 32
OVERSAMPLING_FACTOR = 4


def sample_texts(docs: DataFrame, ids: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` distinct rows of ``ids`` by hash and return them with their ``text``.

    Ids are sampled before the join, so only the sampled texts are shuffled. Ids that are null or have no text
    are dropped. If an id has several texts, the first in sort order is used.
    """
    valid_ids = ids.filter("doc_id IS NOT NULL")
    sample_key = deterministic_random(seed, *ids.columns)
    sampled_ids = (
        valid_ids.filter(sample_key * valid_ids.count() < OVERSAMPLING_FACTOR * size)
        .distinct()
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL")
    sampled_texts = texts.join(
        hint_build_side(sampled_ids, "broadcast", size * ID_BYTES), "doc_id"
    )
    repartitioned = sampled_texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    return repartitioned.groupBy(*ids.columns).agg(F.min("text").alias("text"))


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize with Adam, using a linearly decaying learning ``rate`` and ``lowest`` as the parameters' lower bound."""
    params = initial_params.astype(np.float64)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params = np.maximum(params - rate * (1 - (step - 1) / steps) * update, lowest)
    return params
