"""Quantiles and summary statistics for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    spark_partition_id,
)

from lipomix.operators.joins import join_on
from lipomix.operators.ordering import running_totals
from lipomix.sources.scratch import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Buckets for the two-stage sketch merge: a million input partitions give a fan-in of about 1,000.
MERGE_LANES = 1024
# A KLL sketch of size k has a rank error below 3 / k with 99% confidence; 8 / k is a safe bound.
_RANK_MARGIN = 8
_LARGEST_SKETCH = 65_535


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value`` per group, ignoring nulls.

    ``weight`` is each row's frequency weight. Groups with only nulls are omitted. Spark's
    ``percentile`` holds all distinct values of a group in one task's memory, so this instead counts
    the values, ranks them across tasks and interpolates between the two around each target rank.
    """
    counts = materialize(
        df.filter(col(value).isNotNull())
        .groupBy(group, value)
        .agg(expr(f"sum({weight}) AS n"))
    )
    ranked = running_totals(counts, [value], group=[group], sums={"up_to": "n"})

    def quantile_sql(name: str, prob: float) -> str:
        position = f"({prob!r}D * (up_to_total - 1))"
        lower = f"min({value}) FILTER (WHERE up_to > floor{position})"
        upper = f"min({value}) FILTER (WHERE up_to > ceil{position})"
        return f"{lower} + ({upper} - {lower}) * max({position} % 1) AS {name}"

    return ranked.groupBy(group).agg(
        *[expr(quantile_sql(*item)) for item in quantiles.items()]
    )


def kth_smallest(df: DataFrame, value: str, k: int) -> float | None:
    """Return the ``k``-th smallest non-null ``value`` (1-based, counting duplicates), or None."""
    counts = materialize(df.filter(col(value).isNotNull()).groupBy(value).count())
    ranked = running_totals(counts, [value], sums={"up_to": "count"})
    return ranked.filter(col("up_to") >= k).agg(F.min(value)).first()[0]


def describe(df: DataFrame, group: str, value: str, *extra_aggs: str) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per group.

    ``extra_aggs`` are additional SQL aggregates to compute in the same pass.
    """
    stats = df.groupBy(group).agg(
        count("*").alias("n_rows"),
        *map(expr, extra_aggs),
        count(value).alias("n_values"),
        avg(value).alias("mean_value"),
        expr(f"stddev_samp({value}) * int(min({value}) < max({value})) AS sd_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    quartiles = exact_quantiles(df, group, value, QUARTILES)
    joined = join_on(stats, quartiles, [group], "left", match_nulls=True)
    return joined.select(*stats.columns[:-1], *QUARTILES, "max_value")


def approximate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float,
    group: Sequence[str] = (),
) -> DataFrame:
    """Compute quantiles within ``rank_error`` and exact counts, min and max per group and feature.

    Each input partition builds its own KLL sketches (Karnin, Lang and Liberty, 2016). They are
    merged in two stages, so no task receives every sketch of a large group. The sketches are
    randomised, so results may vary within the bound between runs. Quantiles are null if there are
    no non-null values.
    """
    if not _RANK_MARGIN / _LARGEST_SKETCH <= rank_error <= 1:
        raise ValueError(
            f"No sketch has a rank error of {rank_error}; use exact quantiles"
        )
    sketch_size = round(_RANK_MARGIN / rank_error)

    def partial_agg_sql(name: str) -> str:
        return f"""struct(
            count({name}) AS n,
            min({name}) AS low,
            max({name}) AS high,
            kll_sketch_agg_double(double({name}), {sketch_size}) AS sketch
        ) AS {name}"""

    def final_agg_sql(name: str) -> str:
        return f"""struct(
            '{name}' AS feature,
            nvl(sum({name}.n), 0) AS n_values,
            nvl(sum(_rows - {name}.n), 0) AS n_missing,
            min({name}.low) AS min_value,
            max({name}.high) AS max_value,
            kll_merge_agg_double({name}.sketch, {sketch_size}) AS sketch
        )"""

    quantile_exprs = [
        f"IF(n_values > 0, kll_sketch_get_quantile_double(sketch, {prob!r}D), NULL) AS {name}"
        for name, prob in quantiles.items()
    ]
    return (
        df.withColumn("_lane", spark_partition_id() % MERGE_LANES)
        .groupBy(*group, "_lane")
        .agg(
            count("*").alias("_rows"),
            *[expr(partial_agg_sql(name)) for name in features],
        )
        .groupBy(*group)
        .agg(
            array([expr(final_agg_sql(name)) for name in features]).alias("_summaries")
        )
        .select(*group, inline("_summaries"))
        .selectExpr("* EXCEPT (sketch)", *quantile_exprs)
    )


def approximate_quartiles(
    df: DataFrame, group: str, value: str, rank_error: float
) -> DataFrame:
    """Compute quartiles of ``value`` within ``rank_error`` for each group with non-null values."""
    non_null = df.filter(col(value).isNotNull())
    summaries = approximate_quantiles(non_null, [value], QUARTILES, rank_error, [group])
    return summaries.select(group, "n_values", "min_value", *QUARTILES, "max_value")


def histogram(df: DataFrame, value: str, n_bins: int) -> DataFrame:
    """Count the non-null values of ``value`` in equal-width bins, including empty bins.

    The last bin includes its upper edge. If all values are equal, the range is that value +/- 0.5.
    """
    values = df.select(col(value).alias("x")).filter("x IS NOT NULL")
    low, high = values.agg(F.min("x"), F.max("x")).first()
    if low is None:
        low = 0.0
        high = 1.0
        bins = df.sparkSession.range(0)
    else:
        bins = df.sparkSession.range(n_bins, numPartitions=1)
    if low == high:
        low, high = low - 0.5, high + 0.5

    bin_expr = least(floor((col("x") - low) * n_bins / (high - low)), lit(n_bins - 1))
    bin_no = col("bin_no")
    return (
        values.select(bin_expr.alias("bin_no"), lit(1).alias("n"))
        .unionByName(bins.selectExpr("id AS bin_no", "0 AS n"))
        .groupBy(bin_no.cast("int").alias("bin_no"))
        .agg(F.sum("n").alias("n_rows"))
        .select(
            bin_no,
            (low + bin_no * (high - low) / n_bins).alias("lower_edge"),
            (low + (bin_no + 1) * (high - low) / n_bins).alias("upper_edge"),
            "n_rows",
        )
    )
