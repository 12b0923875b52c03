"""Staging tables and broadcast variables for jobs with many corpus-sized steps."""

import functools
import pickle
from collections.abc import Callable, Iterable, Mapping

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from lipomix.sources.files import TemporaryFolder
from lipomix.sources.scratch import (
    get_checkpoint_root,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from lipomix.sources.stored import StoredTable

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# For rows with large binary values. Readers may buffer a whole row group, so keep row groups small.
LARGE_ROW_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def stage(
    df: DataFrame, folder: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files, and read it back.

    Downstream steps recover from the staged table if executors are lost. Also stage an aggregate
    before joining on its grouping key; otherwise adaptive query execution cannot split the join's
    skewed partitions.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, folder, options)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def frees_stages(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to stage its result and delete its intermediate staging tables."""

    @functools.wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession, "result")
        with scratch_scope():
            return stage(operator(df, *args, **kwargs), folder)

    return wrapper


def run_staged_steps(
    docs: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run the steps in order, staging each output as the next input, and return the final result.

    A step's intermediate tables and staged input are deleted as soon as its output is written.
    """
    spark, previous_folder = docs.sparkSession, None
    for step in steps:
        folder = TemporaryFolder(spark, get_checkpoint_root(spark), "lipomix-step")
        with scratch_scope():
            docs = stage(step(docs), folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def run_resumable_steps(
    docs: DataFrame,
    steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]],
    folder: str,
) -> DataFrame:
    """Run the named steps in order, checkpoint each under ``folder``, and return the final result.

    Steps with an existing checkpoint are skipped, so an interrupted job resumes where it stopped.
    Use a new folder if the input or configuration changes. Scratch space is freed after each step.
    """
    for step_number, (name, step) in enumerate(steps, start=1):
        checkpoint = StoredTable(docs.sparkSession, f"{folder}/{step_number}-{name}")
        if not checkpoint.exists():
            with scratch_scope():
                checkpoint.replace(step(docs))
        docs = checkpoint.read()
    return docs


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
