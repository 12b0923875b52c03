"""Tests for histogram-based boosting with feature bundling, using synthetic data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from lipomix.models import binned_boosting
from lipomix.models.bins import MAX_CODES, N_BINS, Block, Splits
from lipomix.models.matrix import NULL_FEATURE
from lipomix.sources.scratch import checkpoint_dataframe
from lipomix.sources.tables import create_local_table
from tests.support import stop


@pytest.fixture(scope="module")
def training(spark):
    """Training data with low- and high-cardinality, constant, sparse and nullable features."""
    rng = np.random.default_rng(0)
    features = rng.integers(0, [3, 20, 30, 1, 9, 25], (3000, 6)).astype(float)
    features[:, 4] *= rng.uniform(size=3000) < 0.2
    labels = (
        features[:, 0] * features[:, 1]
        + 9 * np.sin(features[:, 2] / 4)
        + features[:, 4] ** 2
    )
    features[rng.uniform(size=3000) < 0.1, 1] = NULL_FEATURE
    records = list(
        zip((labels + rng.normal(size=3000)).tolist(), features.tolist(), strict=True)
    )
    df = create_local_table(spark, records, "ee_mean double, vector array<double>")
    return checkpoint_dataframe(
        df.withColumn("vector", array_to_vector("vector")).repartition(6)
    )


def predictions(model, df):
    return [
        row.prediction for row in model.transform(df).select("prediction").collect()
    ]


def test_batched_histograms_match_per_node_histograms():
    rng = np.random.default_rng(2)
    bins = rng.integers(0, N_BINS, (9, 4000)).astype(np.uint8)
    block = Block.of(0, bins, rng.normal(size=4000))
    splits = Splits(rng.integers(0, 9, 512), rng.integers(12, 20, 512))
    node_ids = range(512, 1024, 2)
    expected = [
        block.histograms(splits, [node], 0.7, 0, 2.0**-20)[0] for node in node_ids
    ]
    assert np.array_equal(
        block.histograms(splits, [*node_ids], 0.7, 0, 2.0**-20), expected
    )


@pytest.mark.parametrize("n_levels", range(7))
def test_node_assignment_matches_reference_tree_traversal(n_levels):
    rng = np.random.default_rng(n_levels)
    bins = rng.integers(0, N_BINS, (9, 2000)).astype(np.uint8)
    n_internal = 2**n_levels
    splits = Splits(
        rng.integers(0, 9, n_internal), rng.integers(8, N_BINS + 1, n_internal)
    )
    nodes = np.ones(2000, int)
    for _ in range(n_levels):
        nodes = 2 * nodes + (
            bins[splits.features[nodes], range(2000)] > splits.last_left[nodes]
        )
    actual = Block.of(0, bins, np.zeros(2000)).reached(
        splits, np.arange(2 * n_internal)
    )
    assert actual.tolist() == nodes.tolist()


def test_feature_bundling_preserves_bin_counts_and_label_sums():
    rng = np.random.default_rng(1)
    category_ids = rng.integers(0, 40, 9000)
    correlated_bins = rng.integers(0, N_BINS, (20, 40))[:, category_ids]
    independent_bins = rng.integers(0, N_BINS, (5, 9000))
    bins = np.vstack([correlated_bins, independent_bins]).astype(np.uint8)
    labels = rng.integers(-50, 50, 9000) / 4
    block = Block.of(0, bins, labels)
    assert len(block.codes) <= 5 and block.codes.max() < MAX_CODES

    root_split = Splits(np.array([0, 22]), np.array([N_BINS, 11]))
    (histograms,), right_mask = (
        block.histograms(root_split, [3], 1.0, 0, 2.0**-20),
        bins[22] > 11,
    )
    for histogram, feature_bins in zip(histograms, bins[:, right_mask], strict=True):
        assert (
            histogram.real.tolist()
            == np.bincount(feature_bins, minlength=N_BINS).tolist()
        )
        assert (
            histogram.imag.tolist()
            == np.bincount(feature_bins, labels[right_mask], N_BINS).tolist()
        )


def test_sparse_features_pack_into_few_bundles():
    rng = np.random.default_rng(0)
    independent_bins = rng.integers(0, N_BINS, (2, 20_000))
    sparse_bins = rng.integers(1, N_BINS, (30, 20_000)) * (
        rng.uniform(size=(30, 20_000)) < 0.01
    )
    correlated_bins = rng.integers(0, N_BINS, (10, 37))[:, rng.integers(0, 37, 20_000)]
    bins = np.vstack([independent_bins, sparse_bins, correlated_bins]).astype(np.uint8)
    assert len(Block.of(0, bins, np.zeros(20_000)).codes) <= 5


def test_bin_thresholds_are_equal_frequency_and_handle_skew():
    uniform_thresholds = binned_boosting._compute_bin_thresholds(np.arange(3200.0))
    assert uniform_thresholds.tolist() == (np.arange(1, N_BINS) * 100 - 0.5).tolist()
    sparse_thresholds = binned_boosting._compute_bin_thresholds(
        np.append(np.zeros(9000), np.arange(1.0, 1001))
    )
    assert len(set(sparse_thresholds)) == N_BINS - 1 and sparse_thresholds[0] == 0.5
    assert sparse_thresholds[-1] > 500
