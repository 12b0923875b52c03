"""Partial dependence of the predicted efficiency on drug loading.

Each experiment is scored over a grid of API-to-lipid ratios with all other features held fixed, and
the predictions are averaged per API to give a partial dependence curve (Friedman, "Greedy Function
Approximation", 2001). The exploded rows stay within their task, since they are partially aggregated
before the shuffle.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit, posexplode, when

from lipomix.features.dataset import LABEL, LEADING_FEATURES
from lipomix.functions.predictions import with_mean_and_uncertainty
from lipomix.models.ensemble import Ensemble

# Three steps per decade over the optimiser's search range.
RATIO_STEPS = tuple(10 ** (step / 3 - 3) for step in range(10))

_RATIO_INDEX = LEADING_FEATURES.index("api_to_lipid_ratio")


def ratio_curves(
    ensemble: Ensemble, matrix: DataFrame, ratios: Sequence[float] = RATIO_STEPS
) -> DataFrame:
    """Aggregate predictions and measurements by ``api`` and ``step_no`` in the ascending ``ratios``.

    ``member_means`` holds each member's mean prediction over all rows of the API; ``mean_ee`` and
    ``uncertainty`` are their mean and spread. ``measured_ee`` is the mean label of the rows whose
    observed ratio is nearest to this step on a log scale. Rows with a null API form one group.
    """
    if not ratios or any(low >= high for low, high in pairwise([0, *ratios])):
        raise ValueError("The ratios must be positive and rising")
    observed_ratio = col("features.values")[_RATIO_INDEX]
    exploded_df = matrix.select(
        "api",
        LABEL,
        "features",
        _nearest_step(observed_ratio, ratios).alias("own_step"),
        posexplode(lit([float(ratio) for ratio in ratios])).alias(
            "step_no", "api_ratio"
        ),
    )
    values = expr(
        f"transform(features.values, (x, i) -> IF(i = {_RATIO_INDEX}, api_ratio, x))"
    )
    grid_df = exploded_df.withColumn(
        "features", col("features").withField("values", values)
    )

    member_means = [avg(col("member_preds")[i]) for i in range(len(ensemble.members))]
    curves = (
        ensemble.predict(grid_df)
        .groupBy("api", "step_no", "api_ratio")
        .agg(
            count("*").alias("n_rows"),
            array(member_means).alias("member_means"),
            expr("count_if(own_step = step_no) AS n_measured"),
            expr(f"avg({LABEL}) FILTER (WHERE own_step = step_no) AS measured_ee"),
        )
    )
    return with_mean_and_uncertainty(curves, "member_means").select(
        *curves.columns[:-2], "mean_ee", "uncertainty", *curves.columns[-2:]
    )


def _nearest_step(ratio: Column, ratios: Sequence[float]) -> Column:
    """Return the nearest log-scale step index, rounding ties down; null unless ``ratio`` > 0."""
    above_midpoint = [
        (ratio > math.sqrt(low * high)).cast("int") for low, high in pairwise(ratios)
    ]
    return when(ratio > 0, sum(above_midpoint, lit(0)))
