"""Logistic regression that returns the fitted model as a column expression."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, exp, expr, lit

from edgewise.functions.numbers import total
from edgewise.plans.scratch import store

COEFFICIENT_DECIMALS = 4

log = logging.getLogger(__name__)


def fit_logistic_probability(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    fallback: Column | None = None,
    prior: float = 1.0,
) -> Column:
    """Fit on ``train_df`` and return the probability of ``label`` as an expression over the same columns.

    Duplicate examples are first aggregated into one weighted row. ``prior`` is the strength of a Gaussian prior
    (L2 regularization) on the standardized coefficients, so its effect shrinks as the training set grows. If either
    class has no examples, log a warning and return ``fallback``, which defaults to the observed positive rate.
    """
    weighted_df = train_df.groupBy(
        label.cast("double").alias("label"),
        *(feature.alias(f"x{index}") for index, feature in enumerate(features)),
    ).agg(count("*").cast("double").alias("weight"))
    train_table = store(
        weighted_df, weight=total("weight"), positives=total(expr("weight * label"))
    )
    num_examples = train_table.metrics["weight"]
    num_positives = train_table.metrics["positives"]
    if not 0 < num_positives < num_examples:
        log.warning(
            "no model was fitted, as %d of %d examples are positive",
            num_positives,
            num_examples,
        )
        train_table.release()
        return (
            lit(num_positives / num_examples if num_examples else 0.0)
            if fallback is None
            else fallback
        )

    vector = array_to_vector(
        array(*(col(f"x{index}").cast("double") for index in range(len(features))))
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=prior / num_examples, maxIter=60, tol=1e-5
    )
    model = estimator.fit(
        train_table.rows.select("label", "weight", vector.alias("features"))
    )
    train_table.release()
    # Round the coefficients for reproducible scores: their last digits depend on task completion order.
    intercept, *coefficients = np.around(
        [model.intercept, *model.coefficients], COEFFICIENT_DECIMALS
    ).tolist()
    margin = sum(
        (coef * feature for coef, feature in zip(coefficients, features)),
        lit(intercept),
    )
    return 1 / (1 + exp(-margin))
