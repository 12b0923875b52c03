"""Calibration of the approximation factor (slack) for approximate nearest neighbour search.

The slack is a worst-case ratio of returned to true nearest distance. The pruning bounds it divides
are loose, so most results are far more accurate, depending on the data distribution. Calibration
runs a bounded sample of queries at increasing slacks, starting with an exact search, and selects
the largest slack that meets the accuracy target with high confidence.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, xxhash64

log = logging.getLogger(__name__)

SLACK_FACTORS = (1.5, 2.0, 3.0, 4.5, 8.0)
# One-sided 99% confidence: a slack that misses the target passes in at most 1% of samples.
_Z_SCORE = 2.33


@dataclass(frozen=True)
class Accuracy:
    """At least ``share`` of the results must be within ``factor`` times the nearest distance."""

    factor: float = 1.1
    share: float = 0.95
    sample_size: int = 1000

    def __post_init__(self):
        if self.factor < 1 or not 0 < self.share <= 1 or self.sample_size < 1:
            raise ValueError(
                "An accuracy needs a factor from 1, a share up to 1, and a sample"
            )

    def trials(self, queries: DataFrame) -> DataFrame:
        """Sample the queries and return one row per query and candidate ``slack``."""
        sample = queries.orderBy(xxhash64("id"), "id").limit(self.sample_size)
        slacks = [1.0, *(slack for slack in SLACK_FACTORS if slack > self.factor)]
        return sample.withColumn("slack", explode(lit(slacks)))

    def ratings(self, results: DataFrame) -> DataFrame:
        """Count the trial results per ``slack``, in total and within the distance tolerance."""
        max_distance = self.factor * F.min("distance").over(Window.partitionBy("id"))
        flagged = results.withColumn("is_near", col("distance") <= max_distance)
        counts = count("*").alias("n_queries"), count_if("is_near").alias("n_near")
        return flagged.groupBy("slack").agg(*counts)

    def greatest_slack(self, results: DataFrame) -> float:
        """Return the largest slack that meets the target, or ``factor``, which always does."""
        best_slack = self.factor
        for slack, n_queries, n_near in sorted(self.ratings(results).collect()):
            if _wilson_lower_bound(n_near, n_queries) < self.share:
                break
            best_slack = max(best_slack, slack)
        log.info("A slack of %s achieves %s", best_slack, self)
        return best_slack


def _wilson_lower_bound(n_successes: int, n: int) -> float:
    """Return the lower bound of the Wilson score interval."""
    margin = _Z_SCORE * math.sqrt(n_successes * (n - n_successes) / n + _Z_SCORE**2 / 4)
    return (n_successes + _Z_SCORE**2 / 2 - margin) / (n + _Z_SCORE**2)
