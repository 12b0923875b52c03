"""Build contiguous, size-balanced shards using global prefix sums. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from lipomix.llm.staging import stage


def document_size_bytes() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame, n_shards: int, size: Column | None = None, order_by: str = "doc_id"
) -> DataFrame:
    """Add or overwrite ``shard`` and ``slot``, the row's zero-based position within its shard.

    Rows are sorted by ``order_by`` ascending, nulls first, and split into equal ranges of
    cumulative ``size`` (default: :func:`document_size_bytes`). Each row is assigned to the shard
    containing its midpoint, so no shard deviates from the target size by more than the largest
    row. Some shards are empty if there are too few rows.

    Ties are broken by size and then by content hash; duplicate rows each get their own slot. A
    null or negative size is treated as 0, and rows are never split, however large. Other columns
    are preserved, regardless of name, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = greatest(
        (document_size_bytes() if size is None else size).cast("long"), lit(0)
    )
    hashable_cols = [
        df[i] for i, (_, dtype) in enumerate(df.dtypes) if "map<" not in dtype
    ]
    sort_keys = (
        col(order_by).alias("key"),
        size.alias("size"),
        xxhash64(*hashable_cols).alias("content"),
    )
    # Range boundaries are resampled on every evaluation, so stage to keep partition IDs stable.
    partitioned_df = stage(
        df.select(*sort_keys, struct("*").alias("row"))
        .repartitionByRange("key", "size", "content")
        .withColumn("part", spark_partition_id())
    )

    # The totals have one row per partition, which keeps this window and the broadcast small.
    global_window = Window.partitionBy(col("part") >= 0)
    preceding_window = global_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals_df = partitioned_df.groupBy("part").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    offsets_df = totals_df.select(
        "part",
        zeroifnull(F.sum("bytes").over(preceding_window)).alias("bytes_before"),
        zeroifnull(F.sum("rows").over(preceding_window)).alias("rows_before"),
        F.sum("bytes").over(global_window).alias("total"),
    )

    over_clause = (
        "OVER (PARTITION BY part ORDER BY key, size, content ROWS UNBOUNDED PRECEDING)"
    )
    doubled_midpoint = "CAST(2 * (bytes_before + bytes_so_far) - size AS decimal(20))"
    shard_expr = f"{doubled_midpoint} * {n_shards} DIV greatest(2 * total, 1)"
    sharded_df = (
        partitioned_df.selectExpr(
            "*",
            f"sum(size) {over_clause} AS bytes_so_far",
            f"count(1) {over_clause} AS nth",
        )
        .join(broadcast(offsets_df), "part")
        .selectExpr(
            "row",
            f"int(least({shard_expr}, {n_shards - 1})) AS shard",
            "rows_before + nth AS place",
        )
    )
    # One row per shard, so this is small enough to broadcast.
    shard_starts_df = broadcast(
        sharded_df.groupBy("shard").agg(F.min("place").alias("first_place"))
    )
    row_struct = col("row").withField("shard", col("shard"))
    row_struct = row_struct.withField("slot", col("place") - col("first_place"))
    return sharded_df.join(shard_starts_df, "shard").select(inline(array(row_struct)))


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write Parquet partitioned by shard, with files in slot order. Fails if ``path`` exists."""
    sharded_df = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)
