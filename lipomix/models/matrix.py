"""Build the Spark ML feature matrix and split it into training and test sets."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, lit, transform, when

from lipomix.features.dataset import (
    LABEL,
    LEADING_FEATURES,
    FeatureLayout,
    LabTables,
    features_hash,
    build_training_dataset,
)
from lipomix.features.mixture import dense_fractions
from lipomix.functions.draws import DEFAULT_SEED
from lipomix.functions.vectors import sparse_vector
from lipomix.operators import splits
from lipomix.operators.metrics import mean_absolute_error, r_squared
from lipomix.session import run_concurrently
from lipomix.sources.reuse import compute_content_hash
from lipomix.sources.scratch import checkpoint_dataframe, materialize
from lipomix.sources.tables import create_local_table

SPLIT_MODES = ("within_api", "api", "random")

# Spark ML trees do not accept nulls. A sentinel below all real values lets them split nulls off.
NULL_FEATURE = -1e15

# Tree fitting runs many short stages, so each task needs enough rows to amortize its startup cost,
# but few enough to keep their binned features in memory.
FEATURE_VALUES_PER_TASK = 10_000_000
# Up to this many lipids, a zero-filled dense vector is cheaper to build than a sparse vector.
MAX_DENSE_AXES = 256


def unpack_features(rows: DataFrame) -> DataFrame:
    """Replace the packed ``features`` column with a Spark ML ``vector`` column."""
    use_dense = col("features.n_axes") <= MAX_DENSE_AXES
    vector = when(use_dense, _dense_vector()).otherwise(_sparse_vector())
    return rows.withColumn("vector", vector).drop("features")


def _dense_vector() -> Column:
    def slice_values(start: int, length: int | str) -> Column:
        values = f"slice(features.values, {start}, {length})"
        return expr(f"transform({values}, value -> nvl(value, {NULL_FEATURE!r}D))")

    lipid_fractions = dense_fractions(
        "features.n_axes", "nvl(features.shares, array())"
    )
    trailing = slice_values(len(LEADING_FEATURES) + 1, "size(features.values)")
    return array_to_vector(
        concat(slice_values(1, len(LEADING_FEATURES)), lipid_fractions, trailing)
    )


def _sparse_vector() -> Column:
    n = len(LEADING_FEATURES)
    fractions = "nvl(features.shares, array())"
    value_entries = f"""transform(features.values, (value, i) -> struct(
        IF(i < {n}, i, i + features.n_axes) AS axis, nvl(value, {NULL_FEATURE!r}D) AS value
    ))"""
    lipid_entries = (
        f"transform({fractions}, s -> struct(s.axis + {n} AS axis, s.value AS value))"
    )
    entries = expr(
        f"sort_array(filter(concat({value_entries}, {lipid_entries}), entry -> entry.value <> 0))"
    )
    size = expr("size(features.values) + features.n_axes")
    return transform(array(entries), lambda x: sparse_vector(size, x.axis, x.value))[0]


def validate_split_mode(mode: str) -> None:
    if mode not in SPLIT_MODES:
        raise ValueError(f"Unknown split mode {mode!r}; choose from {SPLIT_MODES}")


def split_experiments(
    experiments: DataFrame, mode: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column, holding out rows within each API, whole APIs, or random rows."""
    validate_split_mode(mode)
    if mode == "random":
        return splits.split_rows(experiments, "id", seed=seed)
    split_fn = splits.split_groups if mode == "api" else splits.split_within_groups
    return split_fn(experiments, "id", "api", seed=seed)


def build_matrix(
    tables: LabTables, split_fn: Callable[[DataFrame], DataFrame], split_col: str
) -> tuple[DataFrame, FeatureLayout]:
    """Return the matrix (keys, label, ``split_col`` and ``features``) and its feature layout.

    ``split_fn`` adds ``split_col`` to the experiments. It runs before the catalogue join, so all
    rows of an experiment are assigned to the same split.
    """
    layout, split_df = run_concurrently(
        tables.spark,
        lambda: FeatureLayout.fit(tables),
        lambda: split_fn(tables.experiments),
    )
    dataset = build_training_dataset(
        tables.with_formulations(split_df), layout, split_col
    )
    matrix = dataset.select(
        "id", "api_row_id", "api", LABEL, split_col, layout.packed()
    )
    return materialize(matrix), layout


def build_split_matrix(
    tables: LabTables, mode: str = "within_api", seed: int = DEFAULT_SEED
) -> tuple[DataFrame, FeatureLayout]:
    validate_split_mode(mode)
    return build_matrix(
        tables, lambda rows: split_experiments(rows, mode, seed), "split"
    )


def training_digest(matrix: DataFrame) -> str:
    """Return a content hash of the training rows of a split matrix. Test rows do not affect it."""
    train_df = matrix.filter("split = 'train'")
    return compute_content_hash(
        train_df.select("id", "api_row_id", "api", LABEL, features_hash())
    )


def prepare_training_rows(matrix: DataFrame, *carried: str) -> DataFrame:
    """Return checkpointed labels and vectors with deterministic partitioning and row order.

    Spark ML samples rows by position. Fixing the positions makes a fit independent of the input's
    storage layout and the cluster size, and lets a retried task draw the same sample.
    """
    n_values = matrix.selectExpr(
        "sum(size(features.values) + features.n_axes)"
    ).first()[0]
    if not n_values:
        raise ValueError("There are no labelled experiments to learn from")
    n_tasks = math.ceil(n_values / FEATURE_VALUES_PER_TASK)
    partitioned_df = matrix.repartition(n_tasks, "id").sortWithinPartitions(
        "id", "api_row_id"
    )
    return checkpoint_dataframe(
        unpack_features(partitioned_df).select(LABEL, "vector", *carried)
    )


def named_importances(
    layout: FeatureLayout, importances: Sequence[SparseVector]
) -> DataFrame:
    """Return each ``feature`` with an ``importances`` array holding one value per model.

    Features with the same name are summed, e.g. a lipid called '1' and a slot's fraction.
    """
    used_indices = sorted(
        {int(idx) for vector in importances for idx in vector.indices}
    )
    rows = [
        (idx, [float(vector[idx]) for vector in importances]) for idx in used_indices
    ]
    importances_df = create_local_table(
        layout.vocabulary.sparkSession, rows, "feature_no int, share array<double>"
    )
    totals = [
        expr(f"nvl(sum(share[{model}]), 0D)") for model in range(len(importances))
    ]
    joined_df = layout.feature_names().join(importances_df, "feature_no", "left")
    return joined_df.groupBy("feature").agg(array(totals).alias("importances"))


def compute_test_metrics(
    predictions: DataFrame, prediction_col: str
) -> tuple[float | None, float | None]:
    """Return the mean absolute error and R-squared on the test split."""
    metrics = mean_absolute_error(LABEL, prediction_col), r_squared(
        LABEL, prediction_col
    )
    return tuple(predictions.filter("split = 'test'").agg(*metrics).first())


def double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
