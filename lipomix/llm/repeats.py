"""Find occurrences of duplicate keys in a corpus with one key per word.

One row per occurrence would be several times the size of the corpus, so occurrences are shuffled
in compressed blocks (the ``parcel`` column), each holding one batch's records for one bucket.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from lipomix.llm.arrays import list_array, mix64, run_start_mask, split_batches
from lipomix.operators.sizing import shuffle_partitions

# Bytes of input text per batch and per bucket. These bound the memory used by a task.
BATCH_BYTES = 2 << 20
BUCKET_BYTES = 6 << 20
SMALLEST_BUCKET_BYTES = 256 << 10
# Above this many buckets, shuffle in multiple stages to avoid blocks that hold a single record.
FAN_OUT = 256

_PARCELS = "bucket long, parcel binary"
_PLACE = [("bucket", "<u4"), ("text_id", "<i8"), ("position", "<u4")]


class Occurrences(NamedTuple):
    """Key occurrences in a batch, each located by ``row`` and ``position``.

    The upper 32 bits of ``hashes`` select the bucket. Within a bucket, occurrences are compared by
    ``checks``, or by the lower 32 bits when rare false positives are acceptable.
    """

    row: np.ndarray
    position: np.ndarray
    hashes: np.ndarray
    checks: np.ndarray | None = None


def find_duplicate_spans(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], Occurrences],
    *,
    checked: bool = False
) -> DataFrame:
    """Find the positions in ``texts`` (``text_id``, ``text``) whose key also occurs elsewhere.

    Returns one row per text with duplicates: ``text_id``, ``n_repeated``, and the spans of
    consecutive duplicate positions as ``starts`` and ``stops``. There are no false negatives.
    Unless ``checked`` is set, about one in 4,000 unique keys is a false positive.

    Keys are deduplicated within each batch before the shuffle, so hot keys do not skew buckets.
    """
    n_buckets = _estimate_bucket_count(texts)
    key_shuffle = _BucketShuffle(
        n_buckets, [*_PLACE, ("key", "<u8" if checked else "<u4"), ("known", "?")]
    )
    text_shuffle = _BucketShuffle(n_buckets, _PLACE)

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            occurrences = extract_keys(batch["text"])
            records = np.zeros(len(occurrences.row), key_shuffle.record)
            records["text_id"] = batch["text_id"].to_numpy()[occurrences.row]
            records["position"] = occurrences.position
            records["key"] = keys = (
                occurrences.checks if checked else occurrences.hashes
            )
            records["bucket"] = (occurrences.hashes >> 32) * n_buckets >> 32
            is_representative, is_duplicate = _find_duplicate_keys(keys)
            local_duplicates = records[is_duplicate]
            local_duplicates["known"], local_duplicates["key"] = True, 0
            local_duplicates["bucket"] = mix64(local_duplicates["text_id"]) % n_buckets
            yield from key_shuffle.pack(
                np.concatenate([records[is_representative], local_duplicates])
            ).to_batches()

    def find_bucket_duplicates(records: np.ndarray) -> pa.Table:
        is_duplicate = records["known"].copy()
        is_duplicate[~is_duplicate] = _find_duplicate_keys(
            records["key"][~is_duplicate]
        )[1]
        positions = records[is_duplicate][list(text_shuffle.record.names)].astype(
            text_shuffle.record
        )
        positions["bucket"] = mix64(positions["text_id"]) % n_buckets
        return text_shuffle.pack(positions)

    # Sort so that a retried task produces the same batches.
    sorted_texts = texts.select("text_id", "text").sortWithinPartitions("text_id")
    duplicate_blocks = key_shuffle.unpack(
        sorted_texts.mapInArrow(pack_occurrences, _PARCELS),
        find_bucket_duplicates,
        _PARCELS,
    )
    spans_schema = (
        "text_id long, n_repeated long, starts array<long>, stops array<long>"
    )
    return text_shuffle.unpack(duplicate_blocks, _positions_to_spans, spans_schema)


def _estimate_bucket_count(texts: DataFrame) -> int:
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    min_parallelism = min(shuffle_partitions(texts), n_bytes // SMALLEST_BUCKET_BYTES)
    return max(math.ceil(n_bytes / BUCKET_BYTES), min_parallelism)


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks selecting one occurrence of each key and all occurrences of duplicate keys."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_representative = np.ones(len(keys), bool)
    is_duplicate = np.zeros(len(keys), bool)
    repeat_indices = np.flatnonzero(~is_run_start)
    is_representative[order[repeat_indices]] = False
    is_duplicate[order[repeat_indices]] = is_duplicate[order[repeat_indices - 1]] = True
    return is_representative, is_duplicate


def _positions_to_spans(places: np.ndarray) -> pa.Table:
    text_ids, text_indices = np.unique(places["text_id"], return_inverse=True)
    packed_positions = np.sort(text_indices << 32 | places["position"])
    gaps = np.flatnonzero(np.diff(packed_positions) > 1)
    starts = packed_positions[np.append(0, gaps + 1)]
    stops = packed_positions[np.append(gaps, -1)] + 1
    offsets = np.searchsorted(starts >> 32, np.arange(len(text_ids) + 1))
    return pa.table(
        {
            "text_id": text_ids,
            "n_repeated": np.add.reduceat(stops - starts, offsets[:-1]),
            "starts": list_array(starts & 0xFFFFFFFF, offsets),
            "stops": list_array(stops & 0xFFFFFFFF, offsets),
        }
    )


class _BucketShuffle:
    """Groups NumPy records by their ``bucket`` field, shuffling them as compressed blocks."""

    def __init__(self, n_buckets: int, fields: list[tuple[str, str]]):
        self.record = np.dtype(fields)
        self._strides = [1]
        while self._strides[0] * FAN_OUT < n_buckets:
            self._strides.insert(0, self._strides[0] * FAN_OUT)

    def pack(self, records: np.ndarray, stage_index: int = 0) -> pa.Table:
        target_buckets = records["bucket"] // self._strides[stage_index]
        order = np.argsort(target_buckets.astype(np.uint16), kind="stable")
        bucket_starts = np.flatnonzero(run_start_mask(target_buckets[order]))
        rows = (
            records.view(np.uint8).reshape(-1, self.record.itemsize).take(order, axis=0)
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        # Transpose so the equal high bytes of adjacent records are contiguous and compress better.
        blocks = [
            compress(chunk.T.tobytes()) for chunk in np.split(rows, bucket_starts)[1:]
        ]
        buckets = target_buckets[order[bucket_starts]].astype(np.int64)
        return pa.table({"bucket": buckets, "parcel": pa.array(blocks, pa.binary())})

    def unpack(
        self, blocks: DataFrame, reducer: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle ``blocks`` by bucket and apply ``reducer`` to all records of each bucket."""
        for stage_index, stride in enumerate(self._strides[:-1], start=1):
            salted = blocks.withColumn("lot", pmod(xxhash64("parcel"), stride))
            blocks = salted.groupBy("bucket", "lot").applyInArrow(
                self._repacker(stage_index), _PARCELS
            )
        return blocks.groupBy("bucket").applyInArrow(
            lambda rows: reducer(self._open(rows)), schema
        )

    def _repacker(self, stage_index: int) -> Callable[[pa.Table], pa.Table]:
        return lambda rows: self.pack(self._open(rows), stage_index)

    def _open(self, rows: pa.Table) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = self.record.itemsize
        buffers = [
            np.frombuffer(decompress(block), np.uint8)
            .reshape(record_size, -1)
            .T.tobytes()
            for block in sorted(rows["parcel"].to_pylist())
        ]
        return np.frombuffer(b"".join(buffers), self.record)
