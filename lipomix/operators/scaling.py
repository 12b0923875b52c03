"""Feature standardisation that can be fitted on one DataFrame and applied to another."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode, zip_with


def sql_double(value: float | None) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def centre(value: str) -> Column:
    """Aggregate to the mean, without rounding error for a constant column."""
    return expr(f"IF(min({value}) < max({value}), avg({value}), min({value}))")


def spread(value: str) -> Column:
    """Aggregate to the population standard deviation, or 1 for a constant column.

    Constant columns are detected by comparing min and max, because rounding error can leave a tiny
    non-zero standard deviation that would inflate the scaled values.
    """
    return expr(f"IF(min({value}) < max({value}), stddev_pop({value}), 1D)")


def sparse_moments(value: str) -> Column:
    """Aggregate a sparse feature's stored values into ``moments``: count, mean and variance."""
    variance = f"IF(min({value}) < max({value}), var_pop({value}), 0D)"
    moments = f"count({value}) AS n, avg({value}) AS mean, {variance} AS var"
    return expr(f"struct({moments}) AS moments")


def sparse_stddev(n_rows: str) -> Column:
    """Compute ``spread`` over ``n_rows`` rows from :func:`sparse_moments`; absent values are 0."""
    between_group = f"moments.mean * moments.mean * ({n_rows} - moments.n) / {n_rows}"
    stddev = f"sqrt(moments.n / {n_rows} * (moments.var + {between_group}))"
    return expr(f"coalesce(nullif({stddev}, 0D), 1D) AS spread")


@dataclass(frozen=True)
class Standardizer:
    """Per-feature means and standard deviations; both are empty if fitted on no rows."""

    means: Sequence[float]
    spreads: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, vector: Column) -> "Standardizer":
        """Fit on an array column. Only one row per feature is collected to the driver."""
        stats = sorted(
            df.select(posexplode(vector))
            .groupBy("pos")
            .agg(centre("col"), spread("col"))
            .collect()
        )
        return cls([mean for _, mean, _ in stats], [scale for _, _, scale in stats])

    def in_deviations(self, vector: Column) -> Column:
        """Divide each feature by its standard deviation. Distances do not require centring."""
        scales = expr(f"array({', '.join(map(sql_double, self.spreads))})")
        return zip_with(vector, scales, lambda value, scale: value / scale)

    def scores(self, features: Sequence[str]) -> list[str]:
        """Return a z-score SQL expression per feature, or null literals if fitted on no rows."""
        if not self.means:
            return [sql_double(None) for _ in features]
        return [
            f"({value} - {sql_double(mean)}) / {sql_double(scale)}"
            for value, mean, scale in zip(
                features, self.means, self.spreads, strict=True
            )
        ]
