"""Model tests for held-out accuracy, data leakage and invariance, and round trips."""

from dataclasses import replace

import numpy as np
import pytest

from lipomix.features.dataset import LabTables
from lipomix.models import matrix as matrices
from lipomix.models.matrix import unpack_features
from lipomix.plans.models import group_kfold
from tests.support import (
    collect_by_key,
    rows,
    stop,
)


def test_sparse_and_dense_vectors_are_equivalent(spark, odd_dir, monkeypatch):
    matrix = matrices.build_split_matrix(LabTables.load(spark, odd_dir))[0].orderBy(
        "id", "api_row_id"
    )
    dense_rows = unpack_features(matrix).collect()
    monkeypatch.setattr(matrices, "MAX_DENSE_AXES", 0)
    for dense_row, sparse_row in zip(
        dense_rows, unpack_features(matrix).collect(), strict=True
    ):
        assert dense_row.vector.values.tolist() == sparse_row.vector.toArray().tolist()
        assert 0 not in sparse_row.vector.values
