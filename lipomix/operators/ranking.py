"""Top-k selection per group and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array
from pyspark.sql.internal import InternalFunction


def top_per_group(
    df: DataFrame,
    group: str,
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so even a skewed group
    shuffles at most ``k`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def first_per_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order_by``."""
    return top_per_group(df, key, order_by, 1, rank="_position").drop("_position")


def collect_top_k(column: Column, k: int, descending: bool = False) -> Column:
    """Aggregate the ``k`` smallest values (largest if ``descending``) into a sorted array.

    Keeps at most ``k`` values of state per group. Unlike a window function, it works in streaming.
    """
    top_k = InternalFunction.collect_top_k(column, k, reverse=not descending)
    return sort_array(top_k, asc=not descending)
