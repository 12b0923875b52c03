"""Pack documents into training sequences so that related documents share a context window.

Documents are tokenised, sorted by MinHash signature to cluster those with a similar vocabulary,
and split into shards of bounded size. This is the only shuffle of the token ids. Each shard builds
a BM25 index over its documents, weighted by corpus-wide statistics. Each window starts with a seed
document and is filled with its highest-scoring unused neighbours. A document that overflows is
split, and its remainder seeds the next window, so only a shard's last window needs padding.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from lipomix.llm.arrays import (
    binary_array,
    byte_view,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from lipomix.llm.documents import sanitize_text
from lipomix.llm.staging import share, stage
from lipomix.llm.tokenizing import BatchTokenizer

WINDOW_TOKENS = 4096
SHARD_TOKENS = 1 << 21
BATCH_BYTES = 8 << 20
N_MINHASHES = 6
# Sort keys are divided into key ranges, which tasks split into shards. Range bounds come from a
# sample of keys. At 32 bytes per key, the sample and bounds take at most about 8 MB.
MAX_KEY_RANGES = 1 << 16
BUCKETS_PER_KEY_RANGE = 4
KEYS_PER_BUCKET = 16
MAX_SAMPLED_KEYS = MAX_KEY_RANGES * BUCKETS_PER_KEY_RANGE
# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    window: int = WINDOW_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, with one row per document piece.

    Each document is encoded with the ``tokenizers`` file and terminated with ``end_id``;
    ``doc_tokens`` is the resulting token count. A piece holds ``length`` tokens from position
    ``start``, stored as little-endian 32-bit ``ids``, and is placed at ``offset`` in sequence
    ``sequence_id``. Every token belongs to exactly one piece.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates
    and rows with a null ``doc_id``. Ties between neighbours are broken by ascending ``doc_id``, so
    input partitioning only affects how large groups of identical rows are distributed. A long text
    spans as many sequences as needed. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1 or shard_tokens < 1:
        raise ValueError("Windows and shards hold at least one token.")
    tokenizer = BatchTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    vocab_size = max(tokenizer.n_ids, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size)
    encoded = stage(_tokenise(docs, tokenizer, end_id, vocab_size, id_dtype))
    corpus_stats = _compute_corpus_statistics(encoded, vocab_size, id_dtype)
    shared_stats = share(docs.sparkSession, corpus_stats)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, slices in groupby(
            _split_batches_by_shard(batches, shard_tokens), lambda item: item[0]
        ):
            shard = pa.Table.from_batches([batch for _, batch in slices])
            yield from _pack_shard(
                shard_id, shard, id_dtype, shared_stats.value, window
            ).to_batches()

    return _partition_by_key_range(
        encoded, corpus_stats.n_tokens, shard_tokens
    ).mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Return each sequence's ordered ``doc_ids``, ``n_tokens`` and ``ids`` padded to ``window``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        sorted_pieces.ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        sorted_pieces.doc_id.alias("doc_ids"),
        F.sum("length").alias("n_tokens"),
        rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
    )


@dataclass(frozen=True, eq=False)
class CorpusStatistics:
    """Corpus-wide counts; ``frequencies`` holds the document frequency of each vocabulary id."""

    n_docs: int
    n_tokens: int
    frequencies: np.ndarray


class Bm25Index:
    """Inverted index over one shard, mapping each token to its documents and BM25 weights.

    A posting list that covers more than an eighth of the shard is stored as a dense row of weights,
    which is much faster to sum than individual postings.
    """

    def __init__(self, documents: list[np.ndarray], corpus_stats: CorpusStatistics):
        self._n_docs = len(documents)
        doc_offsets = lengths_to_offsets([len(ids) for ids in documents])
        tokens = np.concatenate([np.sort(ids, kind="stable") for ids in documents])
        is_run_start = run_start_mask(tokens)
        is_run_start[doc_offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        self._terms = tokens[run_starts]
        self._term_offsets = np.searchsorted(run_starts, doc_offsets)
        doc_indices = offsets_to_segment_ids(self._term_offsets)

        tf = np.diff(run_starts, append=len(tokens)).astype(np.float32)
        idf = np.log(
            (corpus_stats.n_docs + 1) / (corpus_stats.frequencies + 0.5)
        ).astype(np.float32)
        length_norm = K1 * (
            1
            - B
            + B * np.diff(doc_offsets) * (corpus_stats.n_docs / corpus_stats.n_tokens)
        )
        weights = (
            idf[self._terms] * tf / (tf + length_norm.astype(np.float32)[doc_indices])
        )

        posting_counts = np.bincount(self._terms, minlength=len(idf))
        is_dense = posting_counts > self._n_docs / 8
        self._row = np.where(is_dense, is_dense.cumsum() - 1, -1)
        self._rows = np.zeros((is_dense.sum() + 1, self._n_docs), np.float32)
        self._rows[self._row[self._terms], doc_indices] = weights
        sparse_indices = np.flatnonzero(~is_dense[self._terms])
        sparse_indices = sparse_indices[
            np.argsort(self._terms[sparse_indices], kind="stable")
        ]
        self._docs = doc_indices[sparse_indices]
        self._weights = weights[sparse_indices]
        self._offsets = lengths_to_offsets(posting_counts * ~is_dense)

    def scores(self, seed: int) -> np.ndarray:
        """Score every document, using the distinct tokens of document ``seed`` as the query."""
        terms = self._terms[self._term_offsets[seed] : self._term_offsets[seed + 1]]
        postings = concat_ranges(
            self._offsets[terms], self._offsets[terms + 1] - self._offsets[terms]
        )
        dense_rows = self._row[terms]
        sparse_scores = np.bincount(
            self._docs[postings], self._weights[postings], self._n_docs
        )
        return sparse_scores + self._rows[dense_rows[dense_rows >= 0]].sum(axis=0)


def retrieval_order(index: Bm25Index, lengths: np.ndarray, window: int) -> list[int]:
    """Return document indices in the order in which they fill consecutive windows."""
    is_unused = np.ones(len(lengths), bool)
    order = []
    n_packed_tokens = 0
    scores, scored_window = None, None
    while len(order) < len(lengths):
        if n_packed_tokens % window == 0:
            doc_index = int(is_unused.argmax())
        else:
            if scored_window != n_packed_tokens // window:
                scores = np.where(is_unused, index.scores(order[-1]), -1)
                scored_window = n_packed_tokens // window
            doc_index = int(scores.argmax())
            scores[doc_index] = -1
        is_unused[doc_index] = False
        order.append(doc_index)
        n_packed_tokens += int(lengths[doc_index])
    return order


def _tokenise(
    docs: DataFrame,
    tokenizer: BatchTokenizer,
    end_id: int,
    vocab_size: int,
    id_dtype: np.dtype,
) -> DataFrame:
    """Compute ``ids``, ``n_tokens`` and a sort ``key`` (MinHash signature plus ``doc_id`` hash)."""
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_hashes = N_MINHASHES * vocab_size
        token_hashes = (
            mix64(np.arange(n_hashes))
            .view(np.uint32)[:n_hashes]
            .reshape(-1, vocab_size)
        )
        for batch in split_batches(batches, BATCH_BYTES):
            ids, offsets = shared_tokenizer.value.encode(batch["text"])
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            offsets += np.arange(len(offsets))
            documents = np.split(ids, offsets[1:-1])
            minhashes = np.array(
                [token_hashes.take(tokens, axis=1).min(axis=1) for tokens in documents]
            )
            tiebreakers = (
                mix64(batch["doc_id"].fill_null(0).to_numpy())
                .view(np.uint32)
                .reshape(-1, 2)
            )
            keys = np.hstack([minhashes, tiebreakers])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "key": binary_array(
                        keys.ravel(), np.arange(0, keys.size + 1, keys.shape[1])
                    ),
                    "ids": binary_array(ids, offsets),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        encode_partition, "doc_id long, n_tokens long, key binary, ids binary"
    )


def _compute_corpus_statistics(
    encoded: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> CorpusStatistics:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for ids in _unpack_token_ids(batch["ids"], id_dtype):
                doc_counts[ids.astype(np.intp)] += 1
        yield pa.record_batch(
            {"id": np.flatnonzero(doc_counts), "holders": doc_counts[doc_counts > 0]}
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_doc_frequencies, "id long, holders long"
    )
    totals = (
        partial_counts.groupBy("id").agg(F.sum("holders").alias("holders")).toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["holders"].to_numpy()
    n_docs, n_tokens = encoded.agg(count("*"), zeroifnull(F.sum("n_tokens"))).first()
    return CorpusStatistics(n_docs, n_tokens, frequencies)


def _partition_by_key_range(
    encoded: DataFrame, n_tokens: int, shard_tokens: int
) -> DataFrame:
    """Partition documents by key range (the ``stretch`` column) and sort each partition by key.

    Each range targets three quarters of a shard, so that few overflow, and consists of a few
    buckets bounded by sampled keys. Duplicate rows that span several buckets are salted across them.
    """
    n_ranges = min(math.ceil(n_tokens / (0.75 * shard_tokens)), MAX_KEY_RANGES)
    n_buckets = n_ranges * BUCKETS_PER_KEY_RANGE if n_ranges > 1 else 1
    bounds, is_duplicate = _sample_bucket_bounds(encoded, n_tokens, n_buckets)
    shared_buckets = share(
        encoded.sparkSession, (bounds, is_duplicate, _assign_buckets_to_ranges(bounds))
    )

    @arrow_udf("long")
    def assign_key_range(keys: pa.Array, salts: pa.Array) -> pa.Array:
        sorted_bounds, needs_salt, bucket_to_range = shared_buckets.value
        first, last = (
            sorted_bounds.searchsorted(_to_sortable_keys(keys), side)
            for side in ("left", "right")
        )
        buckets = first + needs_salt[first] * (salts.to_numpy() % (last - first + 1))
        return pa.array(bucket_to_range[buckets])

    salt = xxhash64("_metadata.row_index", "_metadata.file_size")
    return (
        encoded.withColumn("stretch", assign_key_range("key", salt))
        .repartitionById(max(n_ranges, 1), col("stretch").cast("int"))
        .sortWithinPartitions("stretch", "key", "ids")
        .drop("key")
    )


def _sample_bucket_bounds(
    encoded: DataFrame, n_tokens: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bucket bounds and, per bucket, whether its upper bound is a duplicate key.

    Keys are sampled in proportion to their token count, so the bounds divide the tokens evenly.
    """
    if n_buckets == 1:
        return _to_sortable_keys(pa.array([], pa.binary())), np.array([False])
    sample_size = min(n_buckets * KEYS_PER_BUCKET, MAX_SAMPLED_KEYS)
    n_draws = (
        F.sum("n_tokens") * (sample_size / n_tokens)
        + pmod(xxhash64("key"), 2**40) / 2**40
    )
    weighted_keys = encoded.groupBy("key").agg(
        n_draws.alias("n_draws"), count("*").alias("n_rows")
    )
    sampled_keys = weighted_keys.selectExpr(
        "explode(array_repeat(key, int(n_draws))) AS key", "n_rows > 1"
    )
    sample = sampled_keys.toArrow().sort_by("key")
    bounds, is_duplicate = sample.take(
        np.arange(1, n_buckets) * len(sample) // n_buckets
    ).columns
    return _to_sortable_keys(bounds.combine_chunks()), np.append(
        is_duplicate.to_numpy(), False
    )


def _assign_buckets_to_ranges(bounds: np.ndarray) -> np.ndarray:
    """Group adjacent buckets into key ranges, spreading buckets of duplicates across all ranges.

    Otherwise entire shards would contain only copies of a single text.
    """
    is_duplicate = np.append(
        ~run_start_mask(bounds.astype(f"S{4 * N_MINHASHES}")), False
    )
    rank_in_group = (
        np.where(is_duplicate, is_duplicate.cumsum(), (~is_duplicate).cumsum()) - 0.5
    )
    relative_rank = rank_in_group / np.where(
        is_duplicate, is_duplicate.sum(), (~is_duplicate).sum()
    )
    return relative_rank.argsort(kind="stable").argsort() // BUCKETS_PER_KEY_RANGE


def _to_sortable_keys(keys: pa.Array) -> np.ndarray:
    return byte_view(keys)[0].view(f"S{4 * N_MINHASHES + 8}")


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (shard id, batch) pairs, splitting each sorted key range every ``shard_tokens``."""
    for range_id, slices in groupby(
        _split_batches_by_column(batches, "stretch"), lambda item: item[0]
    ):
        total_tokens = 0
        for _, batch in slices:
            *doc_starts, total_tokens = total_tokens + lengths_to_offsets(
                batch["n_tokens"].to_numpy()
            )
            shard_ids = range_id + np.array(doc_starts) // shard_tokens * MAX_KEY_RANGES
            yield from _split_batches_by_column(
                [batch.append_column("shard", pa.array(shard_ids))], "shard"
            )


def _split_batches_by_column(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        values = batch[column].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(values)), len(batch)]
        ):
            yield int(values[start]), batch[start:stop]


def _unpack_token_ids(packed: pa.Array, id_dtype: np.dtype) -> list[np.ndarray]:
    data, offsets = byte_view(packed)
    return np.split(data.view(id_dtype), offsets[1:-1] // id_dtype.itemsize)


def _pack_shard(
    shard_id: int,
    shard: pa.Table,
    id_dtype: np.dtype,
    corpus_stats: CorpusStatistics,
    window: int,
) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    documents = _unpack_token_ids(shard["ids"].combine_chunks(), id_dtype)
    lengths = np.array([len(ids) for ids in documents])
    order = np.array(
        retrieval_order(Bm25Index(documents, corpus_stats), lengths, window)
    )

    doc_starts = lengths_to_offsets(lengths[order])
    piece_bounds = np.union1d(doc_starts, np.arange(0, doc_starts[-1], window))
    doc_ranks = np.searchsorted(doc_starts, piece_bounds[:-1], side="right") - 1
    sequence_indices, offsets = np.divmod(piece_bounds[:-1], window)
    token_stream = np.concatenate(
        [documents[doc_index] for doc_index in order], dtype="<u4"
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(order[doc_ranks]),
            "start": piece_bounds[:-1] - doc_starts[doc_ranks],
            "length": np.diff(piece_bounds),
            "doc_tokens": lengths[order[doc_ranks]],
            "sequence_id": shard_id << 32 | sequence_indices,
            "offset": offsets,
            "ids": binary_array(token_stream, piece_bounds),
        }
    )
