"""Calibrate the ensemble's uncertainty against lab results to produce prediction intervals.

The spread across members ranks predictions by uncertainty, but does not give the size of their
errors. Candidates that were later measured provide that: their errors are divided by their
uncertainty, and a quantile of these ratios scales every spread. This is split conformal prediction
with a normalised score (Lei et al., "Distribution-Free Predictive Inference for Regression", 2018).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, nullif

from lipomix.operators.quantiles import kth_smallest
from lipomix.sources.scratch import materialize

COVERAGE = 0.9

_ERROR_RATIO = "try_divide(abs(measured_ee - mean_ee), uncertainty)"


@dataclass(frozen=True)
class Calibration:
    """The interval half-width as a multiple of uncertainty; None if there were too few results."""

    n_results: int
    spread_factor: float | None

    @classmethod
    def fit(cls, predictions: DataFrame, coverage: float = COVERAGE) -> "Calibration":
        """Fit on rows with non-null ``measured_ee`` and ``mean_ee`` and positive ``uncertainty``.

        A new result from the same distribution falls within its interval with probability at least
        ``coverage``. The quantile is exact regardless of row count or ties.
        """
        if not 0 < coverage < 1:
            raise ValueError("The coverage is a share between 0 and 1")
        ratios = predictions.selectExpr(f"{_ERROR_RATIO} AS ratio").filter(
            "ratio IS NOT NULL"
        )
        n_results = (ratios := materialize(ratios)).count()
        rank = math.ceil(Fraction(str(coverage)) * (n_results + 1))
        return cls(n_results, kth_smallest(ratios, "ratio", rank))

    def with_intervals(self, predictions: DataFrame) -> DataFrame:
        """Add ``lower_ee`` and ``upper_ee``. Both are null when the uncertainty is zero."""
        half_width = self._factor() * nullif("uncertainty", lit(0.0))
        mean = col("mean_ee")
        return predictions.withColumns(
            {"lower_ee": mean - half_width, "upper_ee": mean + half_width}
        )

    def with_verdicts(self, predictions: DataFrame) -> DataFrame:
        """Add interval and calibration columns, and flag results ``outside`` their interval."""
        scored_df = predictions.withColumns(
            {
                "error_ratio": expr(_ERROR_RATIO),
                "n_calibration": lit(self.n_results).cast("long"),
                "spread_factor": self._factor(),
            }
        )
        return self.with_intervals(scored_df).selectExpr(
            "*", "error_ratio > spread_factor AS outside"
        )

    def _factor(self) -> Column:
        return lit(self.spread_factor).cast("double")


def coverage_by(calibrated_df: DataFrame, group_col: str) -> DataFrame:
    """Return per-group coverage, mean interval width, and counts below and above the intervals.

    Coverage is guaranteed only marginally, over all results. A group far below the target is one
    where the ensemble is overconfident.
    """
    return (
        calibrated_df.filter("outside IS NOT NULL")
        .groupBy(group_col)
        .agg(
            count("*").alias("n_results"),
            expr("count_if(outside AND measured_ee < mean_ee) AS n_below"),
            expr("count_if(outside AND measured_ee > mean_ee) AS n_above"),
            expr("count_if(NOT outside) / count(*) AS coverage"),
            expr("avg(upper_ee - lower_ee) AS mean_width"),
        )
    )
