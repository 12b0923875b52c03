"""File-based streaming sources with exactly-once micro-batch processing."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lipomix.sources import files
from lipomix.sources.columns import read_complete
from lipomix.sources.scratch import materialize, create_scratch_folder, scratch_scope
from lipomix.sources.stored import StoredTable

REPLAY_BATCHES = 3

# Transforms a micro-batch before it is written; may use operations unsupported on streams.
DataFrameTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """A landing folder for Parquet files and the checkpoint that tracks which were processed.

    Without a trigger ``interval``, such as '1 minute', a job processes available files and stops.
    """

    folder: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None

    @classmethod
    def replaying(cls, df: DataFrame, n_batches: int = REPLAY_BATCHES) -> "Feed":
        """Create a feed that replays ``df`` in shuffled micro-batches to backfill or test a job."""
        spark = df.sparkSession
        root = create_scratch_folder(spark, "feed")
        folder = f"{root}/arrivals"
        df.repartition(n_batches * max(1, df.rdd.getNumPartitions())).write.parquet(
            folder
        )
        n_files = sum(
            name.endswith(".parquet") for name in files.list_names(spark, folder)
        )
        return cls(folder, f"{root}/checkpoint", math.ceil(n_files / n_batches))

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the feed as a stream. A file missing a column fails its batch before any write."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return read_complete(spark.readStream.options(**options), self.folder, schema)

    def new_to(self, table: StoredTable, stream: DataFrame, key: str) -> DataFrame:
        """Deduplicate by ``key``, excluding keys already in ``table`` when this feed first ran."""
        initial_keys = StoredTable(table.spark, f"{self.checkpoint}/inherited")
        if table.exists() and not files.exists(
            table.spark, f"{self.checkpoint}/offsets"
        ):
            initial_keys.replace(table.read().select(key).distinct())
        deduped = deduplicate_stream(stream, key)
        return (
            deduped.join(initial_keys.read(), key, "left_anti")
            if initial_keys.exists()
            else deduped
        )

    def append_to(
        self,
        table: StoredTable,
        stream: DataFrame,
        transform: DataFrameTransform = lambda batch: batch,
    ) -> StreamingQuery:
        """Append each micro-batch to the table."""
        return self._start(
            table, stream, lambda batch, tag: table.append(transform(batch), tag)
        )

    def upsert_into(
        self,
        table: StoredTable,
        stream: DataFrame,
        key: str,
        transform: DataFrameTransform = lambda batch: batch,
    ) -> StreamingQuery:
        """Upsert each micro-batch into the table by ``key``."""

        def upsert_batch(batch: DataFrame, tag: str) -> None:
            table.upsert(materialize(transform(batch)), key, tag)

        return self._start(table, stream, upsert_batch)

    def _start(
        self,
        table: StoredTable,
        stream: DataFrame,
        write: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Write each micro-batch exactly once, using a tag that is stable across retries."""

        def write_once(batch: DataFrame, batch_id: int) -> None:
            # Batch IDs reset with a new checkpoint, so include the query ID to keep tags unique.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if table.has(tag := f"{query_id}-{batch_id}"):
                # Already written, but Spark only commits its state if the batch is evaluated.
                batch.write.format("noop").mode("append").save()
            else:
                with scratch_scope():
                    write(batch, tag)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(write_once)
            .start()
        )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each integer ``key``, no matter how late duplicates arrive.

    Each Arrow batch is deduplicated first, because Spark would otherwise shuffle every duplicate.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
