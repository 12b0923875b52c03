"""DataFrame size estimates for broadcast and partitioning decisions."""

from pyspark.sql import DataFrame

# Below this many stored bytes per core, a scan may leave most cores idle.
_BYTES_PER_CORE = 32 << 20


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate, which assumes filters keep all rows and joins multiply."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return estimated_bytes(df) <= _broadcast_threshold(df)


def fits_broadcast_uncompressed(df: DataFrame) -> bool:
    """Like :func:`fits_broadcast`, but also count rows, as compression can hide the true size."""
    row_bytes = df._jdf.schema().defaultSize()
    return fits_broadcast(df) and df.count() * row_bytes <= _broadcast_threshold(df)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work.

    A large DataFrame already has enough input partitions and is not shuffled.
    """
    return df.repartition(_default_parallelism(df), key) if _is_small(df) else df


def task_count(*dfs: DataFrame) -> int:
    """Return a partition count for compute-heavy stages that AQE would coalesce by size."""
    cores = _default_parallelism(dfs[0])
    return cores if all(map(_is_small, dfs)) else max(cores, shuffle_partitions(dfs[0]))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _is_small(df: DataFrame) -> bool:
    return estimated_bytes(df) < _default_parallelism(df) * _BYTES_PER_CORE
