"""Shared scratch space for intermediate results that must survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lipomix.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where that is unset a local session gets a temporary folder. A cluster has no folder that
    every machine is sure to see, so there the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="lipomix-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        root = temp_dir.name
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when the enclosing scope or the application ends."""
    folder = files.TemporaryFolder(
        spark, get_checkpoint_root(spark), f"lipomix-{label}"
    )
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block on exit."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    df: DataFrame, folder: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage, allows downstream column pruning, and gives the optimizer accurate
    size statistics for join planning. If the table must outlive the current scope, pass a scratch
    ``folder`` created outside it. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'stage')}/rows"
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserves partitioning and row order within partitions."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()
