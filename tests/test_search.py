"""Tests for sampling candidates and search trials, and for scoring candidate novelty."""

import json
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from lipomix.catalogue.space import fit_lipid_space
from lipomix.features.apis import get_most_studied_api
from lipomix.functions.recipes import OTHER_PRIORITY, ROLE_PRIORITY
from lipomix.plans import search, search_sql
from tests.odd_tables import EDGE_CASE_TABLES, make_candidate, make_formulation
from tests.support import (
    assert_same_rows,
    collect_by_key,
    configured,
    read_table,
    rows,
    run_sql,
    stop,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def stock(sample_dir):
    experiments = [
        row
        for row in read_table(sample_dir, "formulations")
        if row["ee_mean"] is not None
    ]
    return {row[f"lipid_{slot}"] for row in experiments for slot in "123"} - {
        None,
        "CHEMS",
        "DPPG",
    }


@pytest.fixture(scope="module")
def space(sample_tables):
    return fit_lipid_space(sample_tables.lipid_catalogue)


@pytest.fixture(scope="module")
def target(sample_tables):
    return get_most_studied_api(sample_tables.experiments, sample_tables.api_catalogue)


def get_lipid_weights(row):
    return [
        (row[f"lipid_{slot}"], row[f"w_{slot}"])
        for slot in "123"
        if row[f"lipid_{slot}"]
    ]


def assert_valid_mixtures(mixtures, available_lipids, min_ratio, max_ratio):
    for row in mixtures:
        names, weights = zip(*get_lipid_weights(row), strict=True)
        priorities = [ROLE_PRIORITY.get(name, OTHER_PRIORITY) for name in names]
        assert (
            len(available_lipids.intersection(names)) == len(names) == row["n_lipids"]
        )
        assert priorities == sorted(priorities)
        assert min(weights) > 0
        assert sum(weights) == pytest.approx(1, abs=2e-3)
        assert min_ratio <= row["api_ratio"] <= max_ratio


def assert_frequencies(values, probabilities):
    counts = Counter(values)
    for value, probability in probabilities.items():
        standard_error = np.sqrt(
            max(probability, 1e-4) * (1 - probability) / len(values)
        )
        assert (
            abs(counts[value] / len(values) - probability) <= 5 * standard_error
        ), value


def assert_uniform(values, low, high):
    bin_indices = [int(10 * (value - low) / (high - low)) for value in values]
    assert_frequencies(bin_indices, dict.fromkeys(range(10), 0.1))


def estimate_nearest_probabilities(space, available_lipids, sampler):
    score_rows = rows(space.scores)
    names = np.array([row["lipid_name"] for row in score_rows])
    scores = np.array([[row[axis] for axis in space.axes] for row in score_rows])
    is_available = np.isin(names, list(available_lipids))
    points = sampler(np.random.default_rng(0), scores, (100_000, 3))
    distances = np.linalg.norm(points[:, None] - scores[is_available], axis=2)
    counts = Counter(names[is_available][distances.argmin(axis=1)])
    return {name: counts[name] / len(points) for name in available_lipids}


@pytest.mark.parametrize("mode", ["random", "pca"])
def test_candidates_match_expected_distributions(spark, sample_dir, stock, space, mode):
    generate = getattr(search, f"generate_candidates_{mode}")
    candidates_by_key = collect_by_key(
        generate(spark, sample_dir), "api", "candidate_no"
    )
    target_apis = {row["api_name"] for row in read_table(sample_dir, "run_records")} - {
        None
    }
    assert set(candidates_by_key) == {
        (api, candidate_no) for api in target_apis for candidate_no in range(1, 5001)
    }

    candidates = list(candidates_by_key.values())
    assert_valid_mixtures(candidates, stock, 0.05, 0.20)
    assert_frequencies(
        [row["n_lipids"] for row in candidates], dict.fromkeys([1, 2, 3], 1 / 3)
    )
    assert_uniform([row["api_ratio"] for row in candidates], 0.05, 0.20)
    assert_uniform([row["w_1"] for row in candidates if row["n_lipids"] == 2], 0, 1)
    assert_uniform(
        [(1 - row["w_3"]) ** 2 for row in candidates if row["n_lipids"] == 3], 0, 1
    )
    if mode == "random":
        names = [name for row in candidates for name, _ in get_lipid_weights(row)]
        assert_frequencies(names, dict.fromkeys(stock, 1 / len(stock)))
    else:
        probabilities = estimate_nearest_probabilities(
            space,
            stock,
            lambda rng, scores, size: rng.normal(0, scores.std(0, ddof=1), size),
        )
        assert_frequencies(
            [row["lipid_1"] for row in candidates if row["n_lipids"] == 1],
            probabilities,
        )


def test_trials_match_expected_distributions(spark, sample_dir, stock, space):
    trials = list(
        collect_by_key(
            search.generate_search_trials(spark, sample_dir), "api", "trial_no"
        ).values()
    )
    accepted = [row for row in trials if not row["rejected"]]
    assert {row["trial_no"] for row in trials} == set(range(500))
    assert {(r["lipid_1"], r["api_ratio"]) for r in trials if r["rejected"]} == {
        (None, None)
    }
    assert_valid_mixtures(accepted, stock, 0.001, 1)
    assert_uniform([np.log10(row["api_ratio"]) for row in accepted], -3, 0)
    assert_uniform([row["w_1"] for row in accepted if row["n_lipids"] == 2], 0.05, 0.95)
    probabilities = estimate_nearest_probabilities(
        space,
        stock,
        lambda rng, scores, size: rng.uniform(scores.min(0), scores.max(0), size),
    )
    assert_frequencies(
        [row["lipid_1"] for row in trials if row["n_lipids"] == 1], probabilities
    )


def test_sampling_is_independent_of_input_row_order(spark, odd_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path, **{name: data[::-1] for name, data in EDGE_CASE_TABLES.items()}
    )
    for generate in (search.generate_candidates_random, search.generate_candidates_pca):
        assert_same_rows(
            rows(generate(spark, reversed_dir)), rows(generate(spark, odd_dir))
        )


def test_sampling_requires_enough_usable_lipids(spark, tmp_path, empty_dir):
    formulations = [
        make_formulation(1, [("DPPC", 1.0), ("DOTAP", 1.0), ("CHEMS", 1.0)])
    ]
    data_dir = write_tables(
        tmp_path, **EDGE_CASE_TABLES | {"formulations": formulations}
    )
    for generate in (search.generate_candidates_random, search.generate_candidates_pca):
        with pytest.raises(ValueError, match="needs 3 usable lipids"):
            generate(spark, data_dir)
    with pytest.raises(ValueError, match="needs 1 usable"):
        search.generate_search_trials(spark, empty_dir)


def test_novelty_equals_unscaled_distance_for_single_experiment(spark, tmp_path):
    candidates = [
        make_candidate(i, 1, [("DPPC", 1.0)], None, ratio=r)
        for i, r in [(1, 0.0), (2, 10.0)]
    ]
    experiments = [make_formulation(7, [("DPPC", 1.0)], api_qty=1.0)]
    data_dir = write_tables(
        tmp_path, candidate_pool=candidates, formulations=experiments
    )
    result = collect_by_key(
        search.approx_candidate_novelty(spark, data_dir), "candidate_id"
    )
    assert [tuple(result[i].values()) for i in (1, 2)] == [(1, 7, 1), (2, 7, 9)]


def test_approximate_novelty_is_within_ten_percent_for_most_candidates(
    spark, sample_dir
):
    exact = collect_by_key(search.candidate_novelty(spark, sample_dir), "candidate_id")
    approximate = collect_by_key(
        search.approx_candidate_novelty(spark, sample_dir), "candidate_id"
    )
    assert approximate.keys() == exact.keys()
    exact_novelty, approx_novelty = (
        np.array([result[i]["novelty"] for i in exact])
        for result in (exact, approximate)
    )
    assert (approx_novelty >= exact_novelty - 1e-9).all()
    assert (approx_novelty > exact_novelty + 1e-9).any()
    assert np.mean(approx_novelty <= 1.1 * exact_novelty + 1e-9) >= 0.95


def test_novelty_is_exact_with_high_cardinality_lipids(spark, tmp_path):
    rng = np.random.default_rng(0)

    def generate_mixtures(count):
        for _ in range(count):
            names = {f"lipid {rng.integers(limit)}" for limit in (3, 40, 600)}
            yield [(name, float(rng.uniform(-0.05, 1))) for name in sorted(names)]

    data_dir = write_tables(
        tmp_path,
        formulations=[
            make_formulation(i, recipe)
            for i, recipe in enumerate(generate_mixtures(900))
        ],
        candidate_pool=[
            make_candidate(i, 1, recipe, None)
            for i, recipe in enumerate(generate_mixtures(150))
        ],
    )
    expected = run_sql(search_sql.CANDIDATE_NOVELTY, data_dir)
    assert_same_rows(rows(search.candidate_novelty(spark, data_dir)), expected)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        persisted_index_rows = rows(search.candidate_novelty(spark, data_dir))
    assert_same_rows(persisted_index_rows, expected)
