"""Equi-joins that broadcast only after a size check and otherwise salt hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, pmod, when, xxhash64

from lipomix.operators.sizing import (
    fits_broadcast,
    fits_broadcast_uncompressed,
    shuffle_partitions,
)
from lipomix.sources.scratch import materialize

# Salt buckets are this many times smaller than an average shuffle partition, so that a partition
# that happens to receive several buckets does not become a straggler.
SALT_BUCKETS_PER_PARTITION = 8


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on the shared column names ``keys``, keeping the left columns first and in order."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    eq_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{key} {eq_op} {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def anti_join(df: DataFrame, existing_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not among the distinct keys in ``existing_keys``.

    Uses an outer join and a filter because Spark may push an anti join below the aggregation that
    deduplicates hot keys in ``df``. Outer joins are not pushed down.
    """
    joined = join_on(df, existing_keys.selectExpr(key, "true AS _known"), [key], "left")
    return joined.filter("_known IS NULL").drop("_known")


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Left-join ``table`` to ``df``; duplicate keys in the table produce one row per match.

    Small tables are broadcast; larger ones use a salted join. ``spread_by`` is the column to salt
    on, such as an id, and should distinguish rows that share a join key.
    """
    return SizedTable.of(table).lookup(
        df, key, spread_by=spread_by, match_nulls=match_nulls
    )


@dataclass(frozen=True)
class SizedTable:
    """A lookup table whose size is checked once, for reuse under different column names."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "SizedTable":
        if not fits_broadcast(table):
            # Spark greatly overestimates aggregates and joins. Materialize to get the actual size.
            table = materialize(table)
        return cls(table, fits_broadcast_uncompressed(table))

    def named(self, *columns: str) -> "SizedTable":
        return SizedTable(self.table.toDF(*columns), self.is_small)

    def lookup(
        self, df: DataFrame, key: str, *, spread_by: str, match_nulls: bool = False
    ) -> DataFrame:
        if not self.is_small:
            return _salted_join(df, self.table, key, spread_by, match_nulls)
        return join_on(
            df, broadcast(self.table), [key], "left", match_nulls=match_nulls
        )


def _salted_join(
    df: DataFrame, table: DataFrame, key: str, spread_by: str, match_nulls: bool
) -> DataFrame:
    """Left-join with both sides salted, so that no single task processes an entire hot key.

    ``df`` is salted by ``spread_by`` and ``table`` by its row content. Each side is replicated
    across the other's salt values.
    """
    # Each side has fewer hot keys than salt buckets, which bounds the size of this broadcast.
    hot_keys = materialize(
        _find_hot_keys(df, key, "_row_ways")
        .unionByName(
            _find_hot_keys(table, key, "_table_ways"), allowMissingColumns=True
        )
        .groupBy(key)
        .agg(
            F.max("_row_ways").alias("_row_ways"),
            F.max("_table_ways").alias("_table_ways"),
        )
    )
    if not match_nulls:
        hot_keys = hot_keys.withColumn(
            "_table_ways", when(col(key).isNotNull(), col("_table_ways"))
        )

    def add_salts(
        side: DataFrame, salt: Column, prefix: str, other_prefix: str
    ) -> DataFrame:
        return (
            join_on(side, broadcast(hot_keys), [key], "left", match_nulls=True)
            .fillna(1, ["_row_ways", "_table_ways"])
            .withColumn(f"_{prefix}_salt", pmod(salt, f"_{prefix}_ways"))
            .withColumn(
                f"_{other_prefix}_salt",
                expr(f"explode(sequence(0, _{other_prefix}_ways - 1))"),
            )
        )

    hashable_cols = [
        name for name, data_type in table.dtypes if "map<" not in data_type
    ]
    salted_df = add_salts(df, xxhash64(spread_by), "row", "table")
    salted_table = add_salts(table, xxhash64(*hashable_cols), "table", "row").select(
        *table.columns, "_row_salt", "_table_salt", lit(True).alias("_found")
    )
    join_keys = [key, "_row_salt", "_table_salt"]
    return (
        join_on(salted_df, salted_table, join_keys, "left", match_nulls=match_nulls)
        # Keys salted on the table side always match, so drop replicas that hit an empty bucket.
        .filter("_table_ways = 1 OR _found").drop(
            "_row_ways", "_table_ways", "_row_salt", "_table_salt", "_found"
        )
    )


def _find_hot_keys(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the keys with more rows than fit in one salt bucket, and their bucket counts."""
    counts = df.groupBy(key).count()
    n_buckets = SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df)
    bucket_size = counts.agg(ceil(F.sum("count") / n_buckets)).scalar()
    return counts.select(
        key, ceil(col("count") / bucket_size).alias(output_col)
    ).filter(f"{output_col} > 1")
