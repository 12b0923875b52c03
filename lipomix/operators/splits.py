"""Deterministic train/test splits of exact size.

Rows or groups are ranked by a seeded hash of their key, and the first ones form the test set. The
result depends only on the seed and the keys, not on the order or partitioning of the input.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lipomix.functions.draws import DEFAULT_SEED, KeyedSampler
from lipomix.operators.joins import lookup
from lipomix.operators.ordering import add_row_numbers
from lipomix.sources.scratch import materialize

TEST_FRACTION = 0.2
WITHIN_GROUP_TEST_FRACTION = 0.3
WITHIN_GROUP_MIN_ROWS = 4


def split_rows(
    df: DataFrame,
    row_id: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out a fraction of all rows. Adds ``split``, ``n_rows`` and ``n_test``."""
    n_test = _ceil_fraction_sql("place_total", test_share)
    return _assign_random_rank(df, row_id, seed).selectExpr(
        *df.columns,
        _split_column_sql(n_test),
        "place_total AS n_rows",
        f"{n_test} AS n_test",
    )


def split_groups(
    df: DataFrame,
    row_id: str,
    group: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out a fraction of whole groups. Adds ``split``, ``n_groups`` and ``n_test_groups``."""
    n_test = _ceil_fraction_sql("place_total", test_share)
    groups = _assign_random_rank(
        materialize(df.select(group).distinct()), group, seed
    ).selectExpr(
        group,
        _split_column_sql(n_test),
        "place_total AS n_groups",
        f"{n_test} AS n_test_groups",
    )
    return lookup(df, groups, group, spread_by=row_id, match_nulls=True)


def split_within_groups(
    df: DataFrame,
    row_id: str,
    group: str,
    *,
    test_share: float = WITHIN_GROUP_TEST_FRACTION,
    min_rows: int = WITHIN_GROUP_MIN_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out a fraction of each non-null group with at least ``min_rows`` rows (stratified).

    Adds ``split``, ``group_rows`` and ``group_test_rows``.
    """
    eligible = f"{group} IS NOT NULL AND place_total >= {min_rows}"
    n_test = f"IF({eligible}, {_ceil_fraction_sql('place_total', test_share)}, 0)"
    return _assign_random_rank(df, row_id, seed, group).selectExpr(
        *df.columns,
        _split_column_sql(n_test),
        "place_total AS group_rows",
        f"{n_test} AS group_test_rows",
    )


def split_counts(df: DataFrame, group: str) -> DataFrame:
    """Count training and test rows per group, largest group first."""
    return (
        df.groupBy(group)
        .agg(
            *[
                expr(f"count_if(split = '{split}') AS n_{split}")
                for split in ("train", "test")
            ]
        )
        .orderBy(expr("n_train + n_test").desc(), group)
    )


def _assign_random_rank(df: DataFrame, key: str, seed: int, *group: str) -> DataFrame:
    hashed = df.withColumn("_ticket", KeyedSampler(seed, (key,)).ticket("split"))
    return add_row_numbers(hashed, ["_ticket", key], "place", group)


def _ceil_fraction_sql(count: str, fraction: float) -> str:
    """Return SQL for ``ceil(count * fraction)`` in integer arithmetic, to avoid rounding error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {fraction}")
    numerator, denominator = (
        Fraction(fraction).limit_denominator(10_000).as_integer_ratio()
    )
    return f"(({count} * {numerator} + {denominator - 1}) DIV {denominator})"


def _split_column_sql(n_test: str) -> str:
    return f"IF(place <= {n_test}, 'test', 'train') AS split"
