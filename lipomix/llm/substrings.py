"""Substring deduplication: remove every passage that occurs more than once in the corpus.

A long window of words can only be a duplicate if all shorter windows inside it are too. The search
starts with short windows and keeps only the passages made up of duplicates. It then doubles the
window length and searches those candidates, until it reaches the target length or none remain.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id

from lipomix.llm.arrays import (
    Words,
    binary_array,
    byte_view,
    list_view,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slice_by_bytes,
    split_batches,
    split_words,
    window_hashes,
    word_hashes,
)
from lipomix.llm.documents import get_texts_by_id, deduplicate_by_key, rewrite_texts
from lipomix.llm.repeats import BATCH_BYTES, Occurrences, find_duplicate_spans
from lipomix.llm.staging import frees_stages, stage

WINDOW_WORDS = 35
# Shorter windows repeat by chance too often to prune many candidates.
MIN_WINDOW_WORDS = 8

_PASSAGES_SCHEMA = "doc_id long, start long, stop long, text string"


def window_lengths(window: int, shortest: int = MIN_WINDOW_WORDS) -> list[int]:
    """Return ascending window lengths, halving ``window`` without going below ``shortest``."""
    if window < 1 or shortest < 1:
        raise ValueError("A window has at least one word.")
    lengths = [window]
    while shortest <= (half := (lengths[0] + 1) // 2) < lengths[0]:
        lengths.insert(0, half)
    return lengths


@frees_stages
def repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shortest: int = MIN_WINDOW_WORDS
) -> DataFrame:
    """Find maximal passages in which every sequence of ``window`` words also occurs elsewhere.

    Returns ``doc_id``, the word offsets ``start`` and ``stop``, and the passage ``text``.
    Duplicates may be in the same document, and passages may overlap. Words are compared exactly,
    ignoring the whitespace between them; full-length windows use a hash of more than 64 bits.

    Null, empty and short texts have no windows. Rows are deduplicated by ``doc_id``, keeping the
    text that sorts last, and rows with a null ID are skipped. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    passages = get_texts_by_id(docs).selectExpr("doc_id AS text_id", "*", "0L AS start")
    lengths = window_lengths(window, shortest)
    for length, next_length in zip(lengths, [*lengths[1:], window], strict=True):
        is_final = length == window
        spans_df = find_duplicate_spans(
            passages, partial(_hash_windows, length, is_final), checked=is_final
        )
        candidates_df = passages.join(stage(spans_df), "text_id").mapInArrow(
            partial(_extract_passages, length, next_length), _PASSAGES_SCHEMA
        )
        passages = stage(
            candidates_df.withColumn("text_id", monotonically_increasing_id())
        )
        if passages.isEmpty():
            break
    return passages.drop("text_id")


def remove_passages(
    docs: DataFrame, passages: DataFrame, keep_whole: str | None = None
) -> DataFrame:
    """Remove the words in ``passages``, and their trailing whitespace, from ``docs``.

    Each match of the ASCII regex ``keep_whole`` is either removed entirely or kept intact.
    Documents with no passages are unchanged, including those with a null ``doc_id``. Rows are
    deduplicated by ``doc_id``. All columns are preserved, regardless of name.
    """

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(texts, spans, keep_whole)

    return rewrite_texts(deduplicate_by_key(docs), passages, remove_spans_udf)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, keep_whole: str | None = None
) -> DataFrame:
    """Remove all occurrences of each duplicated ``window``-word span. Texts may become empty."""
    return remove_passages(docs, repeated_passages(docs, window), keep_whole)


def _hash_windows(length: int, checked: bool, texts: pa.Array) -> Occurrences:
    words = split_words(texts)
    counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
    row_ids = offsets_to_segment_ids(lengths_to_offsets(counts))
    window_starts = concat_ranges(words.offsets[:-1], counts)
    hashes = word_hashes(words)
    return Occurrences(
        row_ids,
        window_starts - words.offsets[row_ids],
        window_hashes(hashes, length)[window_starts],
        window_hashes(mix64(hashes), length)[window_starts] if checked else None,
    )


def _extract_passages(
    length: int, next_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text of each run of duplicate windows spanning at least ``next_length`` words."""
    for batch in split_batches(batches, BATCH_BYTES):
        words = split_words(batch["text"])
        starts, offsets = list_view(batch["starts"])
        stops = list_view(batch["stops"])[0] + length - 1
        length_mask = stops - starts >= next_length
        row_ids = offsets_to_segment_ids(offsets)[length_mask]
        starts = starts[length_mask]
        stops = stops[length_mask]
        byte_starts = words.starts[words.offsets[row_ids] + starts]
        byte_stops = words.stops[words.offsets[row_ids] + stops - 1]
        texts = [
            words.data[a:b].tobytes()
            for a, b in zip(byte_starts, byte_stops, strict=True)
        ]
        base_offsets = batch["start"].to_numpy()[row_ids]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_ids),
                "start": base_offsets + starts,
                "stop": base_offsets + stops,
                "text": pa.array(texts, pa.string()),
            }
        )


def _remove_spans(texts: pa.Array, spans: pa.Array, keep_whole: str | None) -> pa.Array:
    chunks = [pa.array([], pa.binary())]
    for row_slice in slice_by_bytes(texts, BATCH_BYTES):
        words, text_offsets = (
            split_words(texts[row_slice]),
            byte_view(texts[row_slice])[1],
        )
        row_ids = spans[row_slice].value_parent_indices().to_numpy()
        starts, stops = (
            words.offsets[row_ids] + f.to_numpy()
            for f in spans[row_slice].flatten().flatten()
        )
        next_word_starts = np.append(words.starts, len(words.data))[stops]
        keep_mask = np.ones(len(words.data), bool)
        for a, b in zip(
            words.starts[starts],
            np.minimum(next_word_starts, text_offsets[row_ids + 1]),
            strict=True,
        ):
            keep_mask[a:b] = False
        if keep_whole:
            for i in np.flatnonzero(
                pc.match_substring_regex(texts[row_slice], keep_whole)
            ):
                _restore_matches(
                    keep_mask, words, keep_whole, text_offsets[i], text_offsets[i + 1]
                )
        chunks.append(
            binary_array(
                words.data[keep_mask], lengths_to_offsets(keep_mask)[text_offsets]
            )
        )
    return pa.concat_arrays(chunks).cast(pa.string())


def _restore_matches(
    keep_mask: np.ndarray, words: Words, pattern: str, start: int, stop: int
) -> None:
    """Update ``keep_mask`` to keep all words of partly removed matches in bytes ``start:stop``."""
    for match in re.compile(pattern.encode()).finditer(words.data, start, stop):
        if keep_mask[slice(*match.span())].any():
            start_idx, stop_idx = words.starts.searchsorted(
                [match.start() + 1, match.end()]
            )
            next_word_start = (
                words.starts[stop_idx] if stop_idx < len(words.starts) else stop
            )
            keep_mask[
                max(words.starts[max(start_idx - 1, 0)], start) : min(
                    next_word_start, stop
                )
            ] = True
