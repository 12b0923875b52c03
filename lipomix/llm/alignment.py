"""Byte-level alignment between the tokens of two tokenizers.

This mapping is needed for cross-tokenizer distillation and embedding transfer. Each text is
tokenised in full by both tokenizers, A and B. An anchor is a shared token boundary where both start
a token with a leading space. Anchors split a text into windows of about one word. Most windows
repeat, so only the distinct pairs of id tuples in a batch are aligned.

A *link* is a pair of an A and a B token whose byte spans overlap. A *group* is a minimal run of
tokens that covers the same byte span in both. An alignment is stored as one *step* per link, which
records whose token ends there: A's, B's, or both (the end of a group).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    desc,
    explode,
    monotonically_increasing_id,
    struct,
)

from lipomix.llm.arrays import (
    binary_array,
    byte_view,
    list_view,
    lengths_to_offsets,
    slice_by_bytes,
    split_batches,
)
from lipomix.llm.documents import sanitize_text
from lipomix.llm.staging import LARGE_ROW_PARQUET_OPTIONS, share, stage
from lipomix.llm.vocabularies import Vocabulary

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3
BATCH_BYTES = 1 << 20
BATCH_LINKS = 1 << 20
# The most frequent id pairs are broadcast (16 bytes each); the rest are looked up with a join.
MAX_SHARED_PAIRS = 1 << 20

_ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long,"
    " ids_a binary, ids_b binary, steps binary"
)
_STORED = ("ids_a", "ids_b", "steps")


class Alignments(NamedTuple):
    """Concatenated ids and steps for a batch; ``offsets`` delimits the documents in ``steps``."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    steps: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(
        cls, ids_a: pa.Array, ids_b: pa.Array, steps: pa.Array
    ) -> Iterator["Alignments"]:
        """Yield size-bounded chunks of documents from the columns of :func:`align_tokens`."""
        for rows in slice_by_bytes(steps, BATCH_LINKS):
            ids = (byte_view(column[rows])[0].view("<u4") for column in (ids_a, ids_b))
            yield cls(*ids, *byte_view(steps[rows]))

    def linked_pairs(self) -> np.ndarray:
        """Pack each link into an int64: the A id in the upper 32 bits, the B id in the lower."""
        linked_a, linked_b = (
            ids.astype(np.int64).repeat(
                np.diff(np.flatnonzero(self.steps & end != 0), prepend=-1)
            )
            for ids, end in ((self.ids_a, A_ENDS), (self.ids_b, B_ENDS))
        )
        return linked_a << 32 | linked_b

    def spelled_groups(self) -> pa.Array:
        """Format each document's groups as decimal ids, e.g. ``a1,a2|b1;a3|b2,b3``."""
        closes_a, closes_b = (
            self.steps[self.steps != end] == BOTH_END for end in (B_ENDS, A_ENDS)
        )
        sizes = [
            np.diff(np.flatnonzero(closes), prepend=-1)
            for closes in (closes_a, closes_b)
        ]
        from_b = np.tile([False, True], len(sizes[0])).repeat(
            np.column_stack(sizes).ravel()
        )
        codes = np.empty(len(from_b), np.uint32)
        codes[np.flatnonzero(~from_b)] = 3 * self.ids_a + closes_a
        codes[np.flatnonzero(from_b)] = 3 * self.ids_b + 2 * closes_b.view(np.uint8)

        ids, separators = np.divmod(np.arange(codes.max(initial=0) + 1), 3)
        digits = pa.array(ids).cast(pa.string())
        separators = pa.array(list(",|;")).take(separators)
        formatted, bounds = byte_view(
            pc.binary_join_element_wise(digits, separators, "").take(codes)
        )
        n_groups = np.searchsorted(np.flatnonzero(self.steps == BOTH_END), self.offsets)
        return pc.binary_slice(
            binary_array(formatted, bounds[self.offsets + n_groups]), 0, -1
        )


def align_tokens(docs: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Tokenise each document with ``a`` and ``b`` and return a staged table of the alignments.

    ``ids_a`` and ``ids_b`` hold the little-endian 32-bit token ids of the space-prefixed text, and
    ``steps`` holds one byte per link. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are the token,
    group and link counts.

    A text has no tokens if it is null, empty, or fails to round-trip exactly through either
    tokenizer. Texts are never truncated. Each input row produces one output row, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty input produces
    empty output.
    """
    vocabularies = share(docs.sparkSession, (a, b))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            aligned = align_texts(batch["text"], *vocabularies.value)
            yield pa.record_batch({"doc_id": batch["doc_id"], **aligned})

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return stage(
        texts.mapInArrow(align_batches, _ALIGNED), options=LARGE_ROW_PARQUET_OPTIONS
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """Count the links for each (``id_a``, ``id_b``) pair across the corpus, as ``n_linked``.

    ``is_best`` flags the most frequently linked A id for each B id, including ties. These rows
    approximate a mapping from B's vocabulary to A's.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in Alignments.read(*batch.columns)
        ):
            yield pa.record_batch(
                pc.value_counts(chunk.linked_pairs()).flatten(), ["pair", "n"]
            )

    partial_counts = aligned.select(*_STORED).mapInArrow(
        count_pairs, "pair long, n long"
    )
    totals = partial_counts.groupBy("pair").agg(F.sum("n").alias("n_linked"))
    pair_counts = totals.selectExpr(
        "pair >> 32 AS id_a", "pair & 4294967295 AS id_b", "n_linked"
    )
    # Each window partition is bounded by A's vocabulary size, however frequent the B id is.
    max_count = F.max("n_linked").over(Window.partitionBy("id_b"))
    return stage(pair_counts.withColumn("is_best", col("n_linked") == max_count))


def with_link_scores(
    aligned: DataFrame, counts: DataFrame, max_shared_pairs: int = MAX_SHARED_PAIRS
) -> DataFrame:
    """Replace each document's ids and steps with link frequency scores based on ``counts``.

    ``n_best`` is the number of links that are the most frequent for their B id, and ``count_sum``
    is the sum of all link counts. Pairs missing from ``counts`` contribute to neither.
    """
    scores = counts.selectExpr("id_a << 32 | id_b AS pair", "n_linked", "is_best")
    has_rare_pairs = scores.count() > max_shared_pairs
    top_pairs = scores.orderBy(desc("n_linked"), "pair").limit(max_shared_pairs)
    lookup = (top_pairs if has_rare_pairs else scores).toArrow().sort_by("pair")
    # The last entry is a sentinel for pairs missing from the lookup table.
    lookup_bc = share(
        aligned.sparkSession, [np.append(column.to_numpy(), False) for column in lookup]
    )

    def score_chunk(chunk: Alignments) -> pa.Array:
        known_pairs, n_linked, is_best = lookup_bc.value
        pairs = chunk.linked_pairs()
        encoded = pa.array(pairs).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        idx = np.searchsorted(known_pairs[:-1], distinct)
        idx = np.where(known_pairs[idx] == distinct, idx, len(known_pairs) - 1)
        idx = idx[encoded.indices.to_numpy()]
        rare_idx = np.flatnonzero(idx == len(known_pairs) - 1)
        rare_offsets = np.searchsorted(rare_idx, chunk.offsets).astype(np.int32)
        columns = [
            np.diff(lengths_to_offsets(values[idx])[chunk.offsets])
            for values in (is_best, n_linked)
        ]
        columns.append(pa.ListArray.from_arrays(rare_offsets, pairs[rare_idx]))
        return pa.StructArray.from_arrays(columns, ["n_best", "count_sum", "rare"])

    score_col = per_document_column(
        score_chunk, "struct<n_best long, count_sum long, rare array<long>>"
    )
    other_cols = struct(*aligned.drop(*_STORED, "n_best", "count_sum").columns).alias(
        "others"
    )
    scored = aligned.select(other_cols, score_col.alias("found")).select(
        "others", "found.*"
    )
    if has_rare_pairs:
        scored = _join_rare_pair_scores(scored, scores)
    return scored.select("others.*", "n_best", "count_sum")


def per_document_column(
    function: Callable[[Alignments], pa.Array], result_type: str
) -> Column:
    """Build a column by applying ``function`` to chunks of aligned documents in an Arrow UDF."""

    @arrow_udf(result_type)
    def apply(ids_a: pa.Array, ids_b: pa.Array, steps: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(chunk) for chunk in Alignments.read(ids_a, ids_b, steps)]
        )

    return apply(*_STORED)


def align_texts(
    texts: pa.Array, a: Vocabulary, b: Vocabulary
) -> dict[str, pa.Array | np.ndarray]:
    """Compute the :func:`align_tokens` columns for a batch of texts."""
    strings = texts.to_pylist()
    ids = a.encode(strings), b.encode(strings)
    prefixed = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, b" ")
    is_valid = pc.and_(
        pc.equal(_decode_to_bytes(ids[0], a), prefixed),
        pc.equal(_decode_to_bytes(ids[1], b), prefixed),
    )
    is_valid = pc.and_(is_valid, pc.not_equal(texts, ""))
    tokens_a, tokens_b = (
        _Tokens.of(pc.if_else(is_valid, encoded, None), vocabulary)
        for encoded, vocabulary in zip(ids, (a, b), strict=True)
    )

    is_anchor = tokens_a.word_starts & tokens_b.word_starts
    windows_a = tokens_a.windows(is_anchor)
    windows_b = tokens_b.windows(is_anchor)
    # 0xFFFFFFFF is never a token id, so it safely separates the A and B ids in a key.
    keys = pc.binary_join_element_wise(
        windows_a, windows_b, b"\xff" * 4
    ).dictionary_encode()
    unique_idx = np.empty(len(keys.dictionary), np.int64)
    unique_idx[keys.indices.to_numpy()] = np.arange(len(keys))
    steps_by_key = _align_windows(
        windows_a.take(unique_idx), windows_b.take(unique_idx), a, b
    )

    steps, window_offsets = byte_view(steps_by_key.take(keys.indices))
    offsets = window_offsets[
        np.searchsorted(np.flatnonzero(is_anchor), tokens_a.starts[tokens_a.offsets])
    ]
    n_a, n_b, n_links = map(np.diff, (tokens_a.offsets, tokens_b.offsets, offsets))
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_a + n_b - n_links,
        "n_links": n_links,
        "ids_a": binary_array(tokens_a.ids, tokens_a.offsets),
        "ids_b": binary_array(tokens_b.ids, tokens_b.offsets),
        "steps": binary_array(steps, offsets),
    }


class _Tokens(NamedTuple):
    """Concatenated token ``ids`` for a batch, with per-text ``offsets`` and byte positions.

    ``starts`` holds each token's byte offset, followed by the total length. ``word_starts`` is a
    mask of the byte positions where a text starts or ends, or a token starts with a space.
    """

    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    word_starts: np.ndarray

    @classmethod
    def of(cls, encoded: pa.ListArray, vocabulary: Vocabulary) -> "_Tokens":
        ids, offsets = list_view(encoded)
        starts = _byte_offsets(ids, vocabulary)
        has_leading_space = pc.starts_with(vocabulary.token_bytes, " ").to_numpy(
            zero_copy_only=False
        )
        word_starts = np.zeros(starts[-1] + 1, bool)
        word_starts[starts[:-1]] = has_leading_space.take(ids)
        word_starts[starts[offsets]] = True
        return cls(ids, offsets, starts, word_starts)

    def windows(self, is_anchor: np.ndarray) -> pa.BinaryArray:
        return binary_array(self.ids, np.flatnonzero(is_anchor.take(self.starts)))


def _decode_to_bytes(encoded: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    ids, offsets = list_view(encoded)
    data, starts = byte_view(vocabulary.token_bytes.take(ids))
    return binary_array(data, starts[offsets])


def _byte_offsets(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    return lengths_to_offsets(
        pc.binary_length(vocabulary.token_bytes).to_numpy().take(ids)
    )


def _align_windows(
    in_a: pa.Array, in_b: pa.Array, a: Vocabulary, b: Vocabulary
) -> pa.BinaryArray:
    """Compute each window's steps by merging its A and B token end offsets in byte order."""
    (ids_a, bounds), (ids_b, _) = byte_view(in_a), byte_view(in_b)
    ends_a = _byte_offsets(ids_a.view("<u4"), a)
    ends_b = _byte_offsets(ids_b.view("<u4"), b)
    end_flags = np.zeros(ends_a[-1] + 1, np.uint8)
    end_flags[ends_a[1:]] = A_ENDS
    end_flags[ends_b[1:]] |= B_ENDS
    ends = np.flatnonzero(end_flags)
    return binary_array(
        end_flags[ends], np.searchsorted(ends, ends_a[bounds // 4], side="right")
    )


def _join_rare_pair_scores(scored: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the scores of pairs that were not broadcast. These are rare, so none is a hot key."""
    numbered = stage(scored.withColumn("row_no", monotonically_increasing_id()))
    rare_scores = (
        numbered.select("row_no", explode("rare").alias("pair"))
        .join(scores.hint("merge"), "pair")
        .groupBy("row_no")
        .agg(
            count_if("is_best").alias("more_best"),
            F.sum("n_linked").alias("more_counts"),
        )
    )
    return numbered.join(rare_scores.hint("merge"), "row_no", "left").selectExpr(
        "others",
        "n_best + zeroifnull(more_best) AS n_best",
        "count_sum + zeroifnull(more_counts) AS count_sum",
    )
