"""Deterministic random sampling from a seed and a row key.

``rand()`` depends on how rows are partitioned, so a task retry or a repartitioned input
would change the result. These samples are hash-based: the same seed, key and salt always give
the same value, and different salts give independent values.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, floor

DEFAULT_SEED = 42


@dataclass(frozen=True)
class KeyedSampler:
    """Deterministic sampler for rows identified by the ``key`` columns."""

    seed: int
    key: tuple[str, ...]

    def ticket(self, salt: str) -> Column:
        """Return a uniform 64-bit hash, usable as a random sort key."""
        return expr(self._ticket(salt))

    def uniform(self, salt: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return expr(self._uniform(salt))

    def normal(self, salt: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = self._uniform(f"{salt} radius")
        angle = self._uniform(f"{salt} angle")
        return expr(f"sqrt(-2 * ln({radius})) * cos({math.tau!r}D * {angle})")

    def _ticket(self, salt: str) -> str:
        return f"xxhash64({self.seed:d}L, '{salt}', {', '.join(self.key)})"

    def _uniform(self, salt: str) -> str:
        return f"((shiftrightunsigned({self._ticket(salt)}, 12) + 0.5D) / {2**52}D)"


def scale_uniform(sample: Column, bounds: tuple[float, float]) -> Column:
    """Scale a sample in (0, 1) linearly to ``bounds``."""
    low, high = bounds
    return sample * (high - low) + low


def scale_log_uniform(sample: Column, bounds: tuple[float, float]) -> Column:
    """Map a uniform sample in (0, 1) to a log-uniform sample within positive ``bounds``."""
    low, high = bounds
    return exp(scale_uniform(sample, (math.log(low), math.log(high))))


def uniform_index(sample: Column, count: Column | int) -> Column:
    """Map a uniform sample in (0, 1) to a uniform integer from 0 to ``count`` - 1."""
    return floor(sample * count).cast("int")
