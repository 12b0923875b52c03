import random
import zlib
from collections import Counter
from itertools import combinations, product
from statistics import fmean
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lipomix.llm import fingerprints, queries
from lipomix.llm.fingerprints import (
    N_SAMPLES,
    SAMPLES_PER_WALK,
    fingerprint,
    fingerprint_similarity,
)
from lipomix.sources.tables import create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    find_connected_components,
)
from tests.support import collect_by_key, read_table, rows, stop


def add_random_typos(text: str, n_edits: int, seed: int) -> str:
    """Corrupt test text with ``n_edits`` random character substitutions, insertions or deletions."""
    rng, characters = random.Random(seed), list(text)
    for _ in range(n_edits):
        position = rng.randrange(len(characters))
        characters[position : position + 1] = rng.choice(
            [["#"], ["#", characters[position]], []]
        )
    return "".join(characters)


def apply_evenly_spaced_edits(text: str, templates: list[str]) -> str:
    """Corrupt test text by formatting every tenth character with a randomly chosen template."""
    rng = random.Random(text)
    return "".join(
        rng.choice(templates).format(c) if i % 10 == 5 else c
        for i, c in enumerate(text)
    )


def edit_distance(a: str, b: str) -> int:
    b_chars = np.array(list(b), str)
    offsets = np.arange(len(b) + 1)
    row = offsets
    for i, character in enumerate(a, start=1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (b_chars != character)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def reference_fingerprint(text: str) -> bytes:
    symbols = fingerprints._encode_symbols(text)
    schedule = fingerprints._sampled_steps(0)
    samples = bytearray(N_SAMPLES)
    for walk in range(fingerprints.N_WALKS):
        position = block = 0
        while symbols[position]:
            emitted = []
            for advance_bits in fingerprints._walk_advance_bits(0, block).tolist():
                emitted.append(symbols[position])
                position += advance_bits[symbols[position]] >> walk & 1
            for sample, step, mask in schedule.get(block, ()):
                if sample // SAMPLES_PER_WALK == walk and emitted[step]:
                    samples[sample] = emitted[step] ^ mask
            block += 1
    return bytes(samples)


def test_batched_fingerprints_match_per_text_reference(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4], generate_text(150, 0)]
    actual = rows(
        make_documents_df(spark, texts).select(
            "text", fingerprint("text").alias("print")
        )
    )
    assert len(actual) == len(texts)
    assert all(
        row["print"] == reference_fingerprint(row["text"] or "") for row in actual
    )


def test_similarity_decreases_with_edits_and_covers_whole_text(spark):
    texts = [generate_text(500, seed) for seed in range(20)]
    long_text = generate_text(20_000, 0)
    pairs = [
        (str(n), t, add_random_typos(t, n, i))
        for n in (0, 2, 40)
        for i, t in enumerate(texts)
    ]
    pairs += [("unrelated", a, b) for a, b in zip(texts, texts[1:], strict=False)]
    pairs.append(
        (
            "new ending",
            long_text,
            long_text[: len(long_text) * 3 // 4] + generate_text(5000, 1),
        )
    )
    pairs_df = create_local_table(
        spark, pairs, "kind string, a string, b string"
    ).select("kind", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    scores = rows(
        pairs_df.select(
            "kind", fingerprint_similarity(col("a"), col("b")).alias("near")
        )
    )
    mean = {
        kind: fmean(r["near"] for r in scores if r["kind"] == kind)
        for kind, _, _ in pairs
    }
    assert (
        1 == mean["0"] > mean["2"] > 0.9 > mean["40"] > 0.3 > 0.15 > mean["unrelated"]
    )
    assert 0.6 < mean["new ending"] < 0.9


@settings(max_examples=500, deadline=None)
@given(st.text("ab🧪", max_size=12), st.text("ab🧪", max_size=12))
def test_bounded_edit_distance_matches_full_dp_table(a, b):
    actual = [
        fingerprints.within_edit_distance(a, b, max_edits) for max_edits in range(14)
    ]
    assert actual == [edit_distance(a, b) <= max_edits for max_edits in range(14)]


def test_edits_are_counted_across_entire_long_text():
    text = generate_text(100_000, 0)
    edited = f"#{text[:400_000]}{text[400_001:-1]}#"
    assert [fingerprints.within_edit_distance(text, edited, n) for n in (2, 3)] == [
        False,
        True,
    ]


def test_large_distances_are_exact(monkeypatch):
    monkeypatch.setattr(fingerprints, "_BLOCK_COLUMNS", 37)
    for seed in range(30):
        text = generate_text(10 + 4 * seed, seed)
        header = generate_text(seed % 7, 99)
        n_truncated = seed % 3 * 20
        edited = (
            header
            + add_random_typos(text, 5 * seed + 1, seed)[: len(text) - n_truncated]
        )
        distance = int(edit_distance(text, edited))
        for a, b in ((text, edited), (edited, text)):
            assert fingerprints.within_edit_distance(a, b, distance)
            assert not fingerprints.within_edit_distance(a, b, distance - 1)


def test_false_anchors_in_repetitive_texts_do_not_affect_result(monkeypatch):
    monkeypatch.setattr(fingerprints, "_ANCHOR_GRAM", 2)
    monkeypatch.setattr(fingerprints, "_BLOCK_COLUMNS", 5)
    rng = random.Random(0)
    for seed in range(300):
        text = "".join(rng.choices("abc"[: 1 + seed % 3], k=rng.randint(30, 120)))
        edited = "ab" * (seed % 4) + add_random_typos(text, seed % 11, seed)[seed % 7 :]
        distance = int(edit_distance(text, edited))
        for a, b in ((text, edited), (edited, text)):
            assert fingerprints.within_edit_distance(a, b, distance)
            assert not fingerprints.within_edit_distance(a, b, distance - 1)


def test_near_duplicate_skips_dp_table(monkeypatch):
    monkeypatch.setattr(fingerprints, "_within_by_table", stop)
    text = generate_text(5000, 0)
    edited = generate_text(20, 1) + add_random_typos(text, 200, 0)
    assert fingerprints.within_edit_distance(text, edited, len(text) // 10)


@pytest.mark.parametrize("n_grams", [3, 60, 300, 9000])
def test_minhash_match_rate_estimates_jaccard_similarity(n_grams):
    rng = np.random.default_rng(0)
    permutations = fingerprints._PERMUTATIONS[0]
    match_rates = []
    for _ in range(100):
        grams = rng.integers(2**32, size=n_grams, dtype=np.uint32)
        gram_sets = grams[: 2 * n_grams // 3], grams[n_grams // 3 :]
        left, right = (
            fingerprints._min_hashes(gram_set, permutations) for gram_set in gram_sets
        )
        match_rates.append(np.mean(left == right))
    assert fmean(match_rates) == pytest.approx(1 / 3, abs=0.02)


def test_edit_threshold_scales_with_text_length(spark):
    long_text = generate_text(3000, 0)
    short_text = generate_text(1000, 1)[:7200]
    texts = [
        long_text,
        f"{long_text}\n{generate_text(40, 2)}",
        long_text[:-500] + "#" * 500,
    ]
    texts += [short_text, short_text + "?" * 800, short_text + "!" * 801]
    actual = collect_by_key(
        fingerprints.edit_components(make_documents_df(spark, texts)), "doc_id"
    )
    assert [actual[i]["component_id"] for i in range(len(texts))] == [0, 0, 0, 3, 3, 5]


def test_near_duplicate_recall_is_at_least_90_percent_at_default_threshold(spark):
    # Synthetic data: random strings, each paired with a copy that has 10% of its characters edited.
    edit_fns = {
        "typos": lambda text, n: add_random_typos(text, n, zlib.crc32(text.encode())),
        "header": lambda text, n: generate_text(n, 0)[:n] + text,
        "cut": lambda text, n: text[:n] + text[2 * n :],
        "evenly replaced": lambda text, _: apply_evenly_spaced_edits(text, ["#"]),
        "evenly mixed": lambda text, _: apply_evenly_spaced_edits(
            text, ["#", "#{}", ""]
        ),
    }
    rng = random.Random(0)
    cases = [*product(edit_fns, (20, 100, 270, 1500), range(50))]
    texts = []
    for kind, length, _ in cases:
        text = "".join(rng.choices(ascii_lowercase, k=length))
        texts += [text, edit_fns[kind](text, length // 10)]
    actual = collect_by_key(
        fingerprints.edit_components(make_documents_df(spark, texts)), "doc_id"
    )
    assert all(
        row["component_id"] // 2 == doc_id // 2 for doc_id, row in actual.items()
    )
    missed = [
        case[:2]
        for i, case in enumerate(cases)
        if actual[2 * i + 1]["component_id"] != 2 * i
    ]
    assert max(Counter(missed).values(), default=0) <= 5


def test_components_match_brute_force_edit_distance(spark, without_broadcasts):
    bases = [generate_text(150, seed) for seed in range(4)]
    over_threshold_text = bases[0][:-12] + "?" * 12
    texts = [
        *bases,
        *(add_random_typos(base, 3, i) for base in bases for i in range(3)),
    ]
    texts += [
        over_threshold_text,
        add_random_typos(over_threshold_text, 1, 0),
        bases[1],
        None,
        "",
        "cat",
        "cot",
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    )
    actual = collect_by_key(
        fingerprints.edit_components(docs_df, max_edits=6), "doc_id"
    )

    coalesced_texts = [text or "" for text in texts]
    edges = [
        (i, j)
        for i, a in enumerate(coalesced_texts)
        for j, b in enumerate(coalesced_texts[:i])
        if a == b
        or a
        and b
        and edit_distance(a, b) <= min(6, 0.1 * max(len(a), len(b)))
    ]
    expected = find_connected_components(range(len(texts)), edges)
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected


def test_exact_mode_finds_all_edges_at_edit_ratio_too_high_for_sketches(spark):
    rng, texts = random.Random(0), ["", "a", "abc", "abd"]
    for length in [*range(4, 40), 300, 400]:
        text = "".join(rng.choices("abcdefgh", k=length))
        evenly_edited = "".join("#" if i % 4 == 3 else c for i, c in enumerate(text))
        texts += [
            text,
            evenly_edited,
            add_random_typos(text, length // 4 + length % 2, length),
        ]
    docs_df = make_documents_df(spark, texts)
    actual = collect_by_key(
        fingerprints.edit_components(docs_df, max_share=0.25, exact=True), "doc_id"
    )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
        if a and edit_distance(a, b) <= max(len(a), len(b)) // 4
    ]
    expected = find_connected_components(range(len(texts)), edges)
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected


def test_non_matching_first_leader_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch
):
    base, n_copies = generate_text(1500, 0), 200
    texts = [base + "?" * 12, *(f"{base}{number:012d}" for number in range(n_copies))]
    original_stage = fingerprints.stage
    pair_counts = []

    def spy_stage(df):
        staged_df = original_stage(df)
        if "other_id" in df.columns:
            pair_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(fingerprints, "stage", spy_stage)
    actual = collect_by_key(
        fingerprints.edit_components(make_documents_df(spark, texts), max_edits=6),
        "doc_id",
    )
    assert [actual[i]["component_id"] for i in range(len(texts))] == [0] + [
        1
    ] * n_copies
    assert sum(pair_counts) < 5 * n_copies


def test_singleton_bands_are_not_emitted_as_rows(spark, monkeypatch):
    rng = random.Random(0)
    original_sampled_bands = fingerprints._sampled_bands
    band_rows = []
    texts = ["".join(rng.choices(ascii_lowercase, k=270 + n)) for n in range(300)]
    texts += [texts[0][:-1] + "#", texts[299][:-1] + "#"]

    def spy_sampled_bands(*args):
        bands_df = original_sampled_bands(*args)
        band_rows.extend(rows(bands_df))
        return bands_df

    monkeypatch.setattr(fingerprints, "_sampled_bands", spy_sampled_bands)
    fingerprints.edit_components(make_documents_df(spark, texts))
    band_counts = Counter(row["doc_id"] for row in band_rows)
    assert all(band_counts.pop(doc_id) > 200 for doc_id in (0, 299, 300, 301))
    assert band_counts.total() < 30
    assert all(row["length"] == len(texts[row["doc_id"]]) for row in band_rows)


def test_empty_input_returns_no_components(spark):
    assert rows(fingerprints.edit_components(make_documents_df(spark, []))) == []


def test_query_assigns_same_fingerprint_and_component_to_exact_duplicates(
    spark, sample_dir
):
    actual = collect_by_key(queries.edit_distance_groups(spark, sample_dir), "doc_id")
    seen = {}
    for doc in read_table(sample_dir, "documents"):
        assignment = (
            actual[doc["doc_id"]]["fingerprint"],
            actual[doc["doc_id"]]["component_id"],
        )
        assert seen.setdefault(doc["text"], assignment) == assignment


def test_compact_signatures_are_small_and_prune_only_non_matching_pairs():
    rng = np.random.default_rng(0)
    left, right = rng.integers(0, 256, (2, 4000, 512), np.uint8)
    right[:300, 40:48] = left[:300, 40:48]
    right[300:600, 128:152] = left[300:600, 128:152]
    right[600:900, 498:] = left[600:900, 498:]
    signatures = [
        pa.array([row.tobytes() for row in side], pa.binary()) for side in (left, right)
    ]
    compact_signatures = [
        fingerprints._compress_signatures(side) for side in signatures
    ]
    full_matches = np.array(fingerprints._signatures_match(*signatures))
    compact_matches = np.array(
        fingerprints._compact_signatures_match(*compact_signatures)
    )
    assert (
        full_matches[:900].all()
        and compact_matches[full_matches].all()
        and compact_matches[900:].mean() < 0.02
    )
    assert len(compact_signatures[0][0].as_py()) == 192
