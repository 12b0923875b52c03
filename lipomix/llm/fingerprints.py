"""Locality-sensitive fingerprints for near-duplicate detection under edit distance.

A random walk scans a text and emits the current character at each step. A random bit, drawn per
step and character and shared by all texts, determines whether it advances. After an edit, the walks
over two texts drift randomly until they realign on the same character, and match from then on. This
embeds edit distance into Hamming distance (Chakraborty, Goldenberg and Koucky, 2016).

A fingerprint samples steps from several such walks. Matching LSH bands of samples generate
candidate pairs, which are verified with the exact edit distance (Zhang and Zhang, 2017).

Realignment time is roughly quadratic in the shift, so an added header or many scattered edits keep
the walks misaligned. Additional bands therefore come from a shift-tolerant sketch: each combines a
MinHash of the n-grams in the first half of the text with one from the second half. A line shared by
unrelated texts rarely falls in both halves. Evenly spaced edits leave no long n-gram intact, but
barely shift the text. They are handled by MinHashes of very short n-grams in windows at fixed
relative positions.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from lipomix.llm.arrays import (
    byte_view,
    code_points,
    list_view,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_batches,
    sorted_distinct,
    window_hashes,
)
from lipomix.llm.components import connected_components, filter_minority_labels
from lipomix.llm.documents import get_texts_by_id, sanitize_text, with_texts
from lipomix.llm.repeats import BATCH_BYTES, Occurrences, find_duplicate_spans
from lipomix.llm.staging import frees_stages, stage
from lipomix.operators.sizing import repartition_if_small

N_WALKS = 4
SAMPLES_PER_WALK = 32
N_SAMPLES = N_WALKS * SAMPLES_PER_WALK
BAND_SAMPLES = 8
MAX_SHARE = 0.1
SKETCH_BANDS = 128
# Maps minimum text length to the sketch's n-gram size. Long n-grams distinguish unrelated texts,
# but edits to a short text may leave none of them intact.
SKETCH_GRAMS = {256: 12, 32: 6, 0: 3}
N_WINDOWS = 128
WINDOW_GRAM = 4

_BLOCK_STEPS = 128
_LONGEST_WALK = 1 << 33
_END = 0
_COUNTED_GRAM = 6
_ANCHOR_GRAM = 16
_BLOCK_COLUMNS = 1024
_NO_HASH = np.iinfo(np.uint32).max
# Long texts with 10% of their characters randomly edited share about 21 of 128 MinHashes.
_COMPARED_HASHES, _EQUAL_HASHES = 128, 7
# About 50 windows match when every tenth character is edited, versus about 5 for unrelated texts.
_EQUAL_WINDOWS = 24
# Bits kept per window and per MinHash in a compact signature, enough to make false positives rare.
_WINDOW_BITS, _HASH_BITS = 4, 6
# Window offsets within a band. All gaps are distinct, so two bands share at most one window.
_BAND_WINDOWS = (0, 19, 47, 90)
# Layout of the signature header that precedes the sketch. Each walk band packs into one integer.
_SIGNATURE_HEAD = np.dtype(
    [
        ("length", ">u4"),
        ("walks", f"<u{BAND_SAMPLES}", N_SAMPLES // BAND_SAMPLES),
        ("windows", "u1", N_WINDOWS),
    ]
)
# Multipliers from the 32-bit MurmurHash3 finalizer.
_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
_PERMUTATIONS = (
    mix64(np.arange(2 * SKETCH_BANDS)).astype(np.uint32).reshape(2, -1, 1) | 1
)


def fingerprint(text: Column | str, seed: int = 0) -> Column:
    """Compute a 128-byte fingerprint, one byte per step sampled uniformly from full-text walks.

    The result depends only on the text and the seed. Null and empty texts both produce all zeros.
    """

    @arrow_udf("binary")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _sample_walks(texts, seed)], pa.binary()
        )

    return compute_fingerprints(sanitize_text(text))


def fingerprint_similarity(column: Column, other: Column) -> Column:
    """Return the fraction of matching fingerprint samples; below 0.1 for unrelated prose."""
    positions = F.sequence(lit(1), lit(N_SAMPLES))
    matches = F.filter(
        positions, lambda i: substring(column, i, 1) == substring(other, i, 1)
    )
    return F.size(matches) / N_SAMPLES


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``.

    The result is exact. A greedy alignment accepts close duplicates and an n-gram count filter
    rejects most unrelated texts, so only the remaining pairs need dynamic programming.
    """
    if abs(len(a) - len(b)) > max_edits:
        return False
    if _aligns_greedily(a, b, max_edits):
        return True
    start = _next_mismatch(a, b, 0, 0)
    return _edit_distance_lower_bound(a, b) <= max_edits and _within_by_table(
        a[start:], b[start:], max_edits
    )


@frees_stages
def edit_components(
    docs: DataFrame,
    max_edits: int | None = None,
    max_share: float = MAX_SHARE,
    seed: int = 0,
    exact: bool = False,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, its component's smallest id.

    Two texts match if they are identical, or if they share a band and their edit distance is at
    most ``max_share`` of the longer text's length. ``max_edits`` adds an optional absolute limit.
    There are no false positives. The bands are designed for over 90% recall at the default
    ``max_share``, however the edits are distributed, and higher recall for closer pairs.

    With ``exact`` there are no false negatives. Substring lengths are chosen so that at least one
    substring survives the allowed edits, every such substring becomes a band, and all candidate
    pairs are verified. Nearly all long texts in the same language share such a substring, so this
    mode suits short texts, a small ``max_share`` or small tables.

    Members of a band are first compared with one representative, then with representatives from
    outside the band's largest component, as long as each pass halves the unresolved pairs. Only
    members still outside that component are then compared with the rest of the band. Band size is
    not capped, and all-pairs comparison within a near-duplicate cluster is avoided even if the
    first representative is unrelated to it.

    Null and empty texts are equal. Rows are deduplicated by ``doc_id``, keeping the greatest text,
    and rows with a null id are dropped. Texts are never truncated, other columns are ignored, and
    empty input produces empty output.
    """
    if not 0 <= max_share < 1:
        raise ValueError("The share of edits must lie in [0, 1).")

    @arrow_udf("binary")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_sketch(text.as_py(), max_share, seed) for text in texts], pa.binary()
        )

    @arrow_udf("binary")
    def sketch_windows(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_window_sketch(text.as_py(), seed) for text in texts], pa.binary()
        )

    texts = get_texts_by_id(docs)
    fingerprints = stage(
        texts.select(
            "doc_id",
            F.length("text").alias("length"),
            unhex(sha2("text", 256)).alias("digest"),
            fingerprint("text", seed).alias("fingerprint"),
            *(
                []
                if exact
                else [
                    sketch_texts("text").alias("sketch"),
                    sketch_windows("text").alias("windows"),
                ]
            ),
        )
    )
    canonical_ids = stage(
        fingerprints.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    distinct_docs = (texts if exact else fingerprints).join(
        canonical_ids.select("doc_id"), "doc_id"
    )
    members = (_substring_bands if exact else _sampled_bands)(distinct_docs, max_share)
    compact_signatures = (
        None if exact else stage(_build_compact_signatures(fingerprints))
    )

    def get_edit_limit(length: Column | str, other_length: Column | str) -> Column:
        relative_limit = floor(greatest(length, other_length) * max_share)
        return (
            relative_limit
            if max_edits is None
            else least(relative_limit, lit(max_edits))
        )

    length_filter = expr("abs(length - other_length)") <= get_edit_limit(
        "length", "other_length"
    )

    @arrow_udf("boolean")
    def are_near_duplicates(
        ones: pa.Array, others: pa.Array, edit_limits: pa.Array
    ) -> pa.Array:
        pairs = zip(ones, others, edit_limits.to_pylist(), strict=True)
        return pa.array(
            [within_edit_distance(a.as_py(), b.as_py(), n) for a, b, n in pairs],
            pa.bool_(),
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidates = stage(
            pairs
            if exact
            else _filter_pairs_by_hashes(
                pairs, compact_signatures, _compact_signatures_match
            )
        )
        candidates = repartition_if_small(candidates, "doc_id")
        filtered = (
            candidates
            if exact
            else _filter_by_sketch_similarity(candidates, fingerprints)
        )
        candidate_texts = stage(with_texts(_distinct_pair_doc_ids(filtered), texts))
        with_left_text = filtered.join(candidate_texts, "doc_id")
        text_pairs = with_left_text.join(
            candidate_texts.toDF("other_id", "other_text"), "other_id"
        )
        edit_limit = get_edit_limit(F.length("text"), F.length("other_text"))
        return text_pairs.filter(
            are_near_duplicates("text", "other_text", edit_limit)
        ).select("doc_id", "other_id")

    labelled = unresolved = members.withColumn("label", col("doc_id"))
    components = members.selectExpr("doc_id", "doc_id AS component_id").limit(0)
    avg_unresolved = math.inf
    for iteration in count():
        # Later passes pick representatives at random, favoring the largest unconnected cluster.
        sort_key = xxhash64("doc_id", lit(iteration)) if iteration else col("doc_id")
        candidate_pairs = _pair_with_band_representatives(
            labelled, unresolved, sort_key, length_filter
        )
        if not iteration:
            # One edge connects most near-duplicates, so other representatives are deferred.
            candidate_pairs = candidate_pairs.groupBy("doc_id").agg(
                F.min("other_id").alias("other_id")
            )
        components = connected_components(
            components.union(verify_pairs(candidate_pairs))
        )
        labelled = stage(
            members.join(components, "doc_id", "left").selectExpr(
                "band", "doc_id", "length", "coalesce(component_id, doc_id) AS label"
            )
        )
        unresolved = stage(filter_minority_labels(labelled, "band"))
        prev_avg_unresolved = avg_unresolved
        avg_unresolved = _unresolved_pairs_per_member(labelled)
        if not 1 < avg_unresolved <= prev_avg_unresolved / 2:
            break
    unresolved_pairs = (
        unresolved.join(
            labelled.toDF("band", "other_id", "other_length", "other_label"), "band"
        )
        .filter(expr("label <> other_label") & length_filter)
        .selectExpr(
            "greatest(doc_id, other_id) AS doc_id",
            "least(doc_id, other_id) AS other_id",
        )
    )
    components = connected_components(
        components.union(verify_pairs(unresolved_pairs.distinct()))
    )
    digest_components = canonical_ids.join(components, "doc_id", "left").selectExpr(
        "digest", "coalesce(component_id, doc_id) AS component_id"
    )
    return fingerprints.join(stage(digest_components), "digest").select(
        "doc_id", "fingerprint", "component_id"
    )


def _substring_bands(texts: DataFrame, max_share: float) -> DataFrame:
    """Return one row per document and candidate substring hash shared with another document."""

    @arrow_udf("array<long>")
    def compute_bands(strings: pa.Array) -> pa.Array:
        hashes = [
            _candidate_substring_hashes(text.as_py(), max_share) for text in strings
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    hashed = texts.select(
        "doc_id", F.length("text").alias("length"), compute_bands("text").alias("bands")
    )
    members = hashed.select("doc_id", "length", explode("bands").alias("band"))
    shared_bands = members.groupBy("band").count().filter("count > 1").select("band")
    return stage(members.join(stage(shared_bands), "band"))


def _candidate_substring_hashes(text: str, max_share: float) -> np.ndarray:
    """Hash all substrings of the lengths at which a near-duplicate must share at least one.

    k edits split the longer text into at most k + 1 segments, and the longest occurs in both texts.
    """
    text_lengths = np.arange(len(text), len(text) / (1 - max_share) + 1)
    n_edits = np.floor(text_lengths * max_share)
    gram_sizes = np.unique(
        np.ceil((text_lengths - n_edits) / (n_edits + 1))[n_edits > 0]
    ).astype(int)
    char_hashes = mix64(code_points(text))
    hashes = [np.unique(window_hashes(char_hashes, size)) for size in gram_sizes]
    return np.concatenate([char_hashes[:0], *hashes]).view(np.int64)


def _sampled_bands(prints: DataFrame, max_share: float) -> DataFrame:
    """Return one row per document and band shared with another document.

    Most bands are unique to one document. These are shuffled in packed batches and never exploded
    into rows, except for rare false positives, which form singleton bands and produce no pairs.
    """

    def find_band_occurrences(signatures: pa.Array) -> Occurrences:
        bands = _band_table(signatures, max_share)
        row, position = np.nonzero(bands)
        return Occurrences(row, position, mix64(bands[row, position]))

    def explode_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            (starts, offsets), (stops, _) = list_view(batch["starts"]), list_view(
                batch["stops"]
            )
            row = offsets_to_segment_ids(offsets).repeat(stops - starts)
            position = concat_ranges(starts, stops - starts)
            bands = _band_table(batch["text"], max_share)[row, position].view(np.int64)
            columns = [
                pa.array(bands),
                batch["text_id"].take(row),
                batch["length"].take(row),
            ]
            yield pa.record_batch(columns, ["band", "doc_id", "length"])

    signature = "concat(unhex(lpad(hex(length), 8, '0')), fingerprint, windows, sketch)"
    signatures = prints.selectExpr(
        "doc_id AS text_id", "length", f"{signature} AS text"
    )
    with_spans = signatures.join(
        stage(find_duplicate_spans(signatures, find_band_occurrences)).hint("merge"),
        "text_id",
    )
    return stage(
        with_spans.mapInArrow(explode_bands, "band long, doc_id long, length int")
    )


def _band_table(signatures: pa.Array, max_share: float) -> np.ndarray:
    """Return each text's walk, window and sketch band keys, with 0 for missing bands."""
    data, offsets = byte_view(signatures)
    valid_mask = np.arange(np.diff(offsets).max()) < np.diff(offsets)[:, None]
    padded = np.zeros(valid_mask.shape, np.uint8)
    padded[valid_mask] = data
    header, sketch = (
        part.copy() for part in np.hsplit(padded, [_SIGNATURE_HEAD.itemsize])
    )
    header = header.view(_SIGNATURE_HEAD)[:, 0]
    sketch = sketch.view("<u4")

    walk_bands = header["walks"] ^ _random_uint64(
        0, np.arange(N_SAMPLES // BAND_SAMPLES)
    )
    sketch_bands = sketch ^ _random_uint64(1, np.arange(sketch.shape[1]) % SKETCH_BANDS)
    sketch_bands *= valid_mask[:, _SIGNATURE_HEAD.itemsize :: sketch.itemsize]

    # Stagger the length buckets per band so that no boundary separates two texts in every band.
    band_ids = np.arange(1, N_WINDOWS + 1)
    length = np.maximum(header["length"], 1)[:, None]
    length_bucket = (2 * np.log(length) + band_ids / N_WINDOWS).astype(np.uint64)
    windows = header["windows"].take(
        (band_ids[:, None] + _BAND_WINDOWS).ravel() % N_WINDOWS, axis=1
    )
    window_bands = (windows.view("<u4") | length_bucket << 32) ^ _random_uint64(
        2, band_ids
    )
    window_bands *= length >= max(SKETCH_GRAMS) * (1 - max_share)
    return np.hstack([walk_bands, window_bands, sketch_bands])


def _filter_by_sketch_similarity(pairs: DataFrame, prints: DataFrame) -> DataFrame:
    """Drop long-text pairs caused by chance MinHash band collisions, before joining their texts.

    Pairs that share a walk band are always kept for verification.
    """
    return _filter_pairs_by_hashes(
        pairs,
        stage(with_texts(_distinct_pair_doc_ids(pairs), _build_signatures(prints))),
        _signatures_match,
    )


def _distinct_pair_doc_ids(pairs: DataFrame) -> DataFrame:
    return stage(
        pairs.selectExpr("explode(array(doc_id, other_id)) AS doc_id").distinct()
    )


def _filter_pairs_by_hashes(
    pairs: DataFrame, hashes: DataFrame, predicate: Callable
) -> DataFrame:
    """Keep pairs that include a short text or whose ``hashes`` satisfy ``predicate``."""
    hashes_match = arrow_udf(predicate, "boolean")
    return (
        pairs.join(hashes, "doc_id")
        .join(hashes.toDF("other_id", "other_is_short", "other_hashes"), "other_id")
        .filter(
            expr("is_short OR other_is_short") | hashes_match("hashes", "other_hashes")
        )
        .select("doc_id", "other_id")
    )


def _build_signatures(prints: DataFrame) -> DataFrame:
    return prints.selectExpr(
        "doc_id",
        f"length < {max(SKETCH_GRAMS)} AS is_short",
        f"concat(fingerprint, windows, rpad(sketch, {2 * _COMPARED_HASHES})) AS hashes",
    )


def _signatures_match(ones: pa.Array, others: pa.Array) -> pa.Array:
    byte_matches = (byte_view(ones)[0] == byte_view(others)[0]).reshape(len(ones), -1)
    walks, windows, hashes = np.hsplit(byte_matches, [N_SAMPLES, N_SAMPLES + N_WINDOWS])
    shares_walk_band = (
        walks.reshape(len(ones), -1, BAND_SAMPLES).all(axis=2).any(axis=1)
    )
    hashes_match = (hashes[:, ::2] & hashes[:, 1::2]).sum(axis=1) >= _EQUAL_HASHES
    return pa.array(
        shares_walk_band | hashes_match | (windows.sum(axis=1) >= _EQUAL_WINDOWS)
    )


def _build_compact_signatures(prints: DataFrame) -> DataFrame:
    """Build compact signatures to join to pairs, as chance pairs grow faster than the corpus."""
    return _build_signatures(prints).withColumn(
        "hashes", arrow_udf(_compress_signatures, "binary")("hashes")
    )


def _compress_signatures(compared: pa.Array) -> pa.Array:
    """Hash each walk band to two bytes and pack the other hashes' low bits into bit planes."""
    data = byte_view(compared)[0].reshape(len(compared), -1)
    walks, windows, hashes = np.hsplit(data, [N_SAMPLES, N_SAMPLES + N_WINDOWS])
    bands = mix64(walks.copy().view("<u8")).astype("<u2").view(np.uint8)
    planes = [windows >> bit & 1 for bit in range(_WINDOW_BITS)]
    planes += [hashes[:, ::2] >> bit & 1 for bit in range(_HASH_BITS)]
    compact_signatures = np.hstack([bands, np.packbits(np.hstack(planes), axis=1)])
    return pa.array([row.tobytes() for row in compact_signatures], pa.binary())


def _compact_signatures_match(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Compare compact signatures, accepting every pair that :func:`_signatures_match` accepts.

    Equal hashes remain equal after compression, so this adds no false negatives.
    """
    diff_bits = (byte_view(ones)[0] ^ byte_view(others)[0]).reshape(len(ones), -1)
    sizes = 2 * N_SAMPLES // BAND_SAMPLES, _WINDOW_BITS * N_WINDOWS // 8
    bands, windows, hashes = np.hsplit(diff_bits, np.cumsum(sizes))

    def count_matches(planes: np.ndarray, n_bits: int) -> np.ndarray:
        mismatches = np.bitwise_or.reduce(planes.reshape(len(ones), n_bits, -1), axis=1)
        return np.bitwise_count(~mismatches).sum(axis=1)

    shares_walk_band = (bands[:, ::2] | bands[:, 1::2] == 0).any(axis=1)
    hashes_match = count_matches(hashes, _HASH_BITS) >= _EQUAL_HASHES
    windows_match = count_matches(windows, _WINDOW_BITS) >= _EQUAL_WINDOWS
    return pa.array(shares_walk_band | hashes_match | windows_match)


def _window_sketch(text: str, seed: int) -> bytes:
    """Compute a one-byte MinHash per window.

    Longer texts use wider windows to tolerate drift from accumulated insertions and deletions.
    """
    grams = _ngram_hashes(text.ljust(32), WINDOW_GRAM, seed)
    width = max(math.isqrt(2 * len(grams)), 16)
    starts = np.arange(N_WINDOWS) * (len(grams) - width) // (N_WINDOWS - 1)
    permuted = _PERMUTATIONS[0] * sliding_window_view(grams, width)[starts]
    return permuted.min(axis=1).astype(np.uint8).tobytes()


def _sketch(text: str, max_share: float, seed: int) -> bytes:
    """Compute bands of two 16-bit MinHashes.

    Covers the n-gram sizes used for this text's length and for any shorter near-duplicate.
    """
    min_match_length = len(text) - int(max_share * len(text))
    bands = b""
    for length_threshold, gram_size in SKETCH_GRAMS.items():
        if len(text) >= max(length_threshold, gram_size + 1):
            grams = _ngram_hashes(text, gram_size, seed)
            halves = grams[: len(grams) // 2], grams[len(grams) // 2 :]
            bands += (
                np.array([*map(_min_hashes, halves, _PERMUTATIONS)])
                .T.astype("<u2")
                .tobytes()
            )
        if min_match_length >= length_threshold:
            break
    return bands


def _min_hashes(grams: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Compute one MinHash per band in a single pass, regardless of the number of bands.

    N-grams are hashed into one bin per band, and each bin keeps its minimum. Only empty bins fall
    back to scanning all n-grams (Dahlgaard, Knudsen and Thorup, 2017).
    """
    permuted = grams * permutations[0]
    min_hashes = np.full(SKETCH_BANDS, _NO_HASH, np.uint32)
    np.minimum.at(min_hashes, permuted // (_NO_HASH // SKETCH_BANDS + 1), permuted)
    if (empty := min_hashes == _NO_HASH).any():
        min_hashes[empty] = (permutations[empty] * sorted_distinct(grams)).min(axis=1)
    return min_hashes


def _ngram_hashes(text: str, length: int, seed: int = 0) -> np.ndarray:
    """Return a 32-bit hash of each character n-gram of size ``length``."""
    hashes = code_points(text) + np.uint32(seed & _NO_HASH)
    gram_size = 1
    while gram_size < length:
        step = min(gram_size, length - gram_size)
        hashes = hashes[:-step] * _MULTIPLIERS[0] + hashes[step:]
        hashes *= _MULTIPLIERS[1]
        hashes ^= hashes >> 15
        gram_size += step
    return hashes


def _pair_with_band_representatives(
    labelled: DataFrame, eligible: DataFrame, sort_key: Column, length_filter: Column
) -> DataFrame:
    """Pair band members with the band's ``eligible`` document that has the smallest ``sort_key``.

    Only pairs that span different components and pass ``length_filter`` are returned.
    """
    representative = F.min(
        struct(sort_key.alias("ticket"), "doc_id", "length", "label")
    ).alias("leader")
    return (
        labelled.join(stage(eligible.groupBy("band").agg(representative)), "band")
        .withColumn("other_length", col("leader.length"))
        .filter(expr("label <> leader.label") & length_filter)
        .selectExpr("doc_id", "leader.doc_id AS other_id")
        .distinct()
    )


def _unresolved_pairs_per_member(labelled: DataFrame) -> float:
    """Return the number of within-band pairs not yet known to be connected, averaged per member."""
    component_sizes = labelled.groupBy("band", "label").agg(
        F.count("*").cast("double").alias("n")
    )
    band_stats = component_sizes.groupBy("band").agg(
        expr("(sum(n) * sum(n) - sum(n * n)) / 2 AS pairs"), F.sum("n").alias("members")
    )
    return band_stats.agg(F.sum("pairs") / F.sum("members")).first()[0] or 0.0


def _edit_distance_lower_bound(a: str, b: str) -> int:
    """Compute a lower bound from n-gram counts: an edit changes only the n-grams overlapping it."""
    n_bins = 4 << max(len(a), len(b)).bit_length()
    grams = (_ngram_hashes(text, _COUNTED_GRAM).astype(np.int64) for text in (a, b))
    counts_a, counts_b = (
        np.bincount(hashes & n_bins - 1, minlength=n_bins) for hashes in grams
    )
    unmatched = (
        max(len(a), len(b))
        - _COUNTED_GRAM
        + 1
        - int(np.minimum(counts_a, counts_b).sum())
    )
    return max(0, math.ceil(unmatched / _COUNTED_GRAM))


def _aligns_greedily(a: str, b: str, max_edits: int) -> bool:
    """Return whether replacing from each mismatch to the next anchor stays within ``max_edits``."""
    pos = shift = 0
    while max_edits >= 0:
        pos, skipped = _next_mismatch(a, b, pos, shift), 0
        if max(len(a), len(b) - shift) - pos <= max_edits:
            return True
        bounds = pos + shift, pos + shift + max_edits + _ANCHOR_GRAM
        while (
            anchor_pos := b.find(
                a[pos + skipped : pos + skipped + _ANCHOR_GRAM], *bounds
            )
        ) < 0:
            skipped = min(skipped + skipped // 2 + 1, len(a) - pos)
        if pos + skipped == len(a):
            return False
        max_edits -= max(skipped, anchor_pos - pos - shift)
        pos, shift = pos + skipped, anchor_pos - pos - skipped
    return False


def _within_by_table(a: str, b: str, max_edits: int) -> bool:
    """Check the edit distance with banded, bit-parallel dynamic programming (Myers, 1999).

    Each table column is stored as two bit vectors marking its positive and negative vertical
    deltas. They cover only the rows from ``top`` to ``bottom``, near the diagonal. Exits early once
    the distance on the final cell's diagonal exceeds ``max_edits``.
    """
    points = code_points(a)
    max_shift = (max_edits + abs(len(a) - len(b))) // 2
    n_columns = min(_BLOCK_COLUMNS, max_edits + 64)
    top = bottom = top_distance = v_pos = v_neg = 0
    for start in range(0, len(b), n_columns):
        block = b[start : start + n_columns]
        n_dropped = max(0, start - max_shift) - top
        drop_mask = (1 << n_dropped) - 1
        top_distance += (
            (v_pos & drop_mask).bit_count()
            - (v_neg & drop_mask).bit_count()
            + len(block)
        )
        top += n_dropped
        n_kept = bottom - top
        bottom = min(len(a), start + len(block) + max_shift)
        row_mask = (1 << bottom - top) - 1
        v_pos = v_pos >> n_dropped | row_mask >> n_kept << n_kept
        v_neg = v_neg >> n_dropped
        char_masks = _char_position_bitmasks("".join({*block}), points[top:bottom])
        for character in block:
            match_or_neg = char_masks[character] | v_neg
            diag_zero = (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
            h_pos = (v_neg | (row_mask ^ (diag_zero | v_pos))) << 1 | 1
            h_neg = (v_pos & diag_zero) << 1
            v_pos = (h_neg | (row_mask ^ (h_pos | diag_zero))) & row_mask
            v_neg = h_pos & diag_zero & row_mask
        if (row := start + len(block) + len(a) - len(b)) >= top:
            prefix_mask = (1 << row - top) - 1
            if (
                top_distance
                + (v_pos & prefix_mask).bit_count()
                - (v_neg & prefix_mask).bit_count()
                > max_edits
            ):
                return False
    return True


def _char_position_bitmasks(characters: str, points: np.ndarray) -> dict[str, int]:
    """Map each character to a bitmask of its positions in ``points``."""
    masks = np.packbits(
        code_points(characters)[:, None] == points, axis=1, bitorder="little"
    )
    return {
        c: int.from_bytes(mask, "little")
        for c, mask in zip(characters, masks, strict=True)
    }


def _next_mismatch(a: str, b: str, pos: int, shift: int) -> int:
    step, stop = 1, min(len(a), len(b) - shift)
    while step:
        if pos + step <= stop and b.startswith(a[pos : pos + step], pos + shift):
            pos, step = pos + step, 2 * step
        else:
            step //= 2
    return pos


def _sample_walks(texts: pa.Array, seed: int) -> np.ndarray:
    """Walk all texts in lockstep, keeping each sample's last scheduled step within the text."""
    encoded = [_encode_symbols(text.as_py()) for text in texts]
    position = np.tile(
        lengths_to_offsets([len(sequence) for sequence in encoded])[:-1], (N_WALKS, 1)
    )
    symbols = np.frombuffer(b"".join(encoded), np.uint8)
    active_texts = np.arange(len(texts))
    samples = np.zeros((N_SAMPLES, len(texts)), np.uint8)
    walk_bit = np.arange(N_WALKS, dtype=np.uint8)[:, None]
    schedule = _sampled_steps(seed)
    for block in count():
        if not len(active_texts):
            return samples.T
        emitted = np.empty((_BLOCK_STEPS, *position.shape), np.uint8)
        for step_symbols, advance_bits in zip(
            emitted, _walk_advance_bits(seed, block), strict=True
        ):
            symbols.take(position, out=step_symbols, mode="clip")
            position += advance_bits.take(step_symbols, mode="clip") >> walk_bit & 1
        for sample, step, mask in schedule.get(block, ()):
            sampled = emitted[step, sample // SAMPLES_PER_WALK]
            samples[sample, active_texts[sampled != _END]] = (
                sampled[sampled != _END] ^ mask
            )
        unfinished = (emitted[-1] != _END).any(axis=0)
        active_texts = active_texts[unfinished]
        position = position.compress(unfinished, axis=1)


def _encode_symbols(text: str) -> bytes:
    """Encode each character as a non-zero byte and append a sentinel that walks never move past."""
    return (code_points(text) % 255 + 1).astype(np.uint8).tobytes() + bytes([_END])


def _walk_advance_bits(seed: int, block: int) -> np.ndarray:
    """Return the bits that determine whether each walk advances, per block step and symbol."""
    n_draws = _BLOCK_STEPS * 256 // 8
    draws = _random_uint64(2 * seed, np.arange(block * n_draws, (block + 1) * n_draws))
    advance_bits = draws.astype("<u8").view(np.uint8).reshape(_BLOCK_STEPS, 256)
    advance_bits[:, _END] = 0
    return advance_bits


def _sampled_steps(seed: int) -> dict[int, list[tuple[int, int, int]]]:
    """Return the replacement steps for size-one reservoir sampling, grouped by block.

    The last replacement before a walk ends is uniformly distributed over the walk, and is the same
    for walks of similar length. A per-step mask keeps samples from different steps from matching.
    """
    schedule = defaultdict(list)
    draws = (
        _random_uint64(2 * seed + 1, np.arange(N_SAMPLES * 64))
        .reshape(N_SAMPLES, 64)
        .tolist()
    )
    for sample, sample_draws in enumerate(draws):
        step = 0
        for draw in sample_draws:
            schedule[step // _BLOCK_STEPS].append(
                (sample, step % _BLOCK_STEPS, draw & 0xFF)
            )
            step = ((step + 1) << 56) // ((draw >> 8) + 1)
            if step > _LONGEST_WALK:
                break
    return schedule


def _random_uint64(stream: int, counters: np.ndarray) -> np.ndarray:
    return mix64(mix64(counters) ^ mix64(np.array([stream])))
