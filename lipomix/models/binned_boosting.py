"""Histogram-based gradient-boosted trees for large datasets, trained on cached binned blocks.

Spark ML scans every feature of every row for each level of each tree. Here each level is one job
over blocks that store a few feature bundle codes per row. Only the smaller child of a split is
aggregated; its sibling is derived by histogram subtraction. Models trained on the same rows share
the blocks and are batched into one job. The driver collects only the histograms and the sample used
for bin thresholds. Parameters follow ``GBTRegressor``, and the result is a ``GBTRegressionModel``.
"""

import json
import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, unwrap_udt, when

from lipomix.models.bins import (
    N_BINS,
    Block,
    Splits,
    bin_features,
    iter_residual_blocks,
)
from lipomix.session import map_concurrently
from lipomix.sources.scratch import (
    get_checkpoint_root,
    create_scratch_folder,
    scratch_scope,
)
from lipomix.sources.tables import create_local_table

# Spark ML is just as fast with fewer partitions or trees. Deeper trees make histograms too large.
MIN_PARTITIONS, MIN_TREES, MAX_DEPTH = 3, 10, 10
# As in Spark ML, bin thresholds come from a sample of about this size. Training uses all rows.
THRESHOLD_ROWS, THRESHOLD_SEED = 10_000, 0
# Starting a Python task costs as much as aggregating several blocks for one model.
BLOCKS_PER_TASK = (10, 32)
# Cached residuals are updated every few trees; in between, each pass applies the pending trees.
# Deep trees count as several.
TREES_PER_UPDATE = 3
LEVELS_PER_TREE = 3
TREES_PER_CHECKPOINT = 75
# Limit each pass to the nodes needed for one maximum-depth level. Remaining models are deferred.
NODES_PER_PASS = 2 ** (MAX_DEPTH - 2)
# If a pass returns more node histograms than this across all tasks, merge them on executors first.
MAX_DRIVER_NODES = 2048

_REGRESSION_PACKAGE = "org.apache.spark.ml.regression"
_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


# Trees in the format that blocks apply: (splits, value per node).
BoostingSteps = Sequence[tuple[Splits, np.ndarray]]
# (estimator, quantization step, holdout fold excluded from training).
BoostingPlan = tuple[GBTRegressor, float, int | None]


class _Tree:
    """A regression tree grown level by level from the histograms of its ``wanted`` nodes.

    ``totals`` holds each node's row count and residual sum, encoded as in :meth:`Block.histograms`.
    """

    def __init__(
        self,
        estimator: GBTRegressor,
        tree_id: int,
        quant_step: float,
        holdout_fold: int | None,
    ):
        n_internal = 2 ** estimator.getMaxDepth()
        self.seed = (estimator.getSeed() + tree_id) % 2**64
        self.splits = Splits(np.zeros(n_internal, int), np.full(n_internal, N_BINS))
        self.totals = np.zeros(2 * n_internal, complex)
        self.wanted = [1]
        self._learner, self._rng = estimator, np.random.default_rng(self.seed)
        self._first = 1
        self._parents = {}
        self._counting = (quant_step, holdout_fold)
        self._rate = 2 * estimator.getStepSize() if tree_id else 1.0

    @property
    def is_grown(self) -> bool:
        return self._first == len(self.splits.features)

    @property
    def step(self) -> tuple[Splits, np.ndarray]:
        """The splits and the per-node values to subtract from the residuals."""
        return self.splits, self._rate * self.means

    @property
    def means(self) -> np.ndarray:
        return self.totals.imag / np.maximum(self.totals.real, 1)

    @property
    def question(self) -> tuple[Splits, list[int], float, int, float, int | None]:
        """The :meth:`Block.histograms` arguments for the next level."""
        splits = Splits(
            self.splits.features[: self._first], self.splits.last_left[: self._first]
        )
        return (
            splits,
            self.wanted,
            self._learner.getSubsamplingRate(),
            self.seed,
            *self._counting,
        )

    def add_level(self, histograms: Sequence[np.ndarray]) -> None:
        first, totals, by_node = (
            self._first,
            self.totals,
            dict(zip(self.wanted, histograms, strict=True)),
        )
        if first == 1:
            totals[1] = by_node[1][0].sum()
        else:
            by_node |= {
                node ^ 1: self._parents[node // 2] - by_node[node]
                for node in self.wanted
            }
        totals[2 * first : 4 * first : 2], parents = totals[first : 2 * first], {}
        for node, histogram in sorted(by_node.items()):
            if best_split := _find_best_split(histogram, self._learner, self._rng):
                self.splits.features[node], self.splits.last_left[node], left = (
                    best_split
                )
                totals[2 * node : 2 * node + 2] = left, totals[node] - left
                parents[node] = histogram
        self.wanted = [
            2 * n + int(totals[2 * n + 1].real < totals[2 * n].real) for n in parents
        ]
        self._first, self._parents = 2 * first, (
            parents if 4 * first < len(totals) else {}
        )


def should_use_binning(df: DataFrame, estimator: GBTRegressor) -> bool:
    """Return whether :func:`fit_binned` applies and is faster for ``prepare_training_rows`` output."""
    if (
        estimator.getMaxIter() < MIN_TREES
        or not 0 < estimator.getMaxDepth() <= MAX_DEPTH
    ):
        return False
    return is_large_and_dense(df, estimator.getFeaturesCol())


def is_large_and_dense(df: DataFrame, features_col: str) -> bool:
    if df.rdd.getNumPartitions() < MIN_PARTITIONS:
        return False
    first_row = df.select(features_col).first()
    return first_row is not None and isinstance(first_row[0], DenseVector)


def build_binned_blocks(
    df: DataFrame,
    label_col: str,
    features_col: str,
    n_rows: int,
    n_models: int,
    *extra_cols: str,
) -> tuple[list[np.ndarray], RDD]:
    """Return per-feature bin thresholds and the cached blocks, which the caller must unpersist."""
    values = unwrap_udt(features_col).getField("values").alias("values")
    df = df.select(col(label_col).cast("double").alias("label"), values, *extra_cols)
    sample = df.select("values").sample(
        min(THRESHOLD_ROWS / n_rows, 1.0), THRESHOLD_SEED
    )
    thresholds = [
        *map(
            _compute_bin_thresholds,
            _to_matrix(sample.toArrow()["values"].combine_chunks()).T,
        )
    ]
    return thresholds, _build_blocks(df, thresholds, n_models)


def quantization_step(n_rows: int, max_abs: float) -> float:
    """Return a power of two whose multiples up to ``max_abs`` sum exactly over all rows."""
    return 2.0 ** (math.frexp(n_rows * max_abs)[1] - 50)


def fit_binned(
    df: DataFrame,
    estimators: Sequence[GBTRegressor],
    holdout_folds: Sequence[int] | None = None,
) -> list[GBTRegressionModel]:
    """Fit squared-error trees on dense vectors for ``estimators`` that differ only in their seeds.

    Each partition of ``df`` becomes one block. Models trained together do not affect each other.
    ``holdout_folds`` gives, for each estimator, the ``fold`` whose labels are excluded from training.
    """
    spark, estimator = df.sparkSession, estimators[0]
    get_checkpoint_root(spark)
    label_col = estimator.getLabelCol()
    features_col = estimator.getFeaturesCol()
    folds, extra_cols = (
        (holdout_folds, ["fold"]) if holdout_folds else ([None] * len(estimators), [])
    )
    n_rows, quant_steps = compute_quantization_steps(df, label_col, folds)
    thresholds, blocks = build_binned_blocks(
        df, label_col, features_col, n_rows, len(estimators), *extra_cols
    )
    trees = grow_trees(blocks, list(zip(estimators, quant_steps, folds, strict=True)))
    by_model = zip(estimators, trees, strict=True)
    return map_concurrently(
        spark, lambda model: _to_spark_model(spark, *model, thresholds), by_model
    )


def compute_quantization_steps(
    df: DataFrame, label_col: str, holdout_folds: Sequence[int | None]
) -> tuple[int, list[float]]:
    """Return the row count and, per holdout fold, the training labels' :func:`quantization_step`."""
    train_filters = [
        lit(True) if fold is None else col("fold") != fold for fold in holdout_folds
    ]
    max_exprs = [F.max(when(is_train, F.abs(label_col))) for is_train in train_filters]
    n_rows, *max_abs_labels = df.agg(F.count("*"), *max_exprs).first()
    return n_rows, [quantization_step(n_rows, max_abs) for max_abs in max_abs_labels]


def grow_trees(blocks: RDD, plans: Sequence[BoostingPlan]) -> list[list[_Tree]]:
    """Grow the trees for every plan, one level per pass. Plans may use different hyperparameters.

    The cached ``blocks`` hold residuals for each plan and are unpersisted by this function.
    """
    trees, pending, cached_rdds = [[] for _ in plans], [[] for _ in plans], [blocks]
    active = {
        model: _Tree(estimator, 0, *args)
        for model, (estimator, *args) in enumerate(plans)
    }
    n_updates = 0
    try:
        while active:
            n_levels = sum(len(pending[m]) * plans[m][0].getMaxDepth() for m in active)
            if n_levels > (TREES_PER_UPDATE - 1) * LEVELS_PER_TREE * len(active):
                cached_rdds.append(_update_residuals(cached_rdds[-1], pending))
                pending, n_updates = [[] for _ in plans], n_updates + 1
                if n_updates * TREES_PER_UPDATE % TREES_PER_CHECKPOINT == 0:
                    cached_rdds[-1].checkpoint()
            requests = {
                model: active[model].question for model in _schedule_next_models(active)
            }
            results = _compute_histograms(cached_rdds[-1], pending, requests)
            for model, histograms in zip(requests, results, strict=True):
                (tree := active[model]).add_level(histograms)
                if tree.is_grown:
                    trees[model].append(active.pop(model))
                    pending[model] = [*pending[model], tree.step]
                    estimator, *args = plans[model]
                    if len(trees[model]) < estimator.getMaxIter():
                        active[model] = _Tree(estimator, len(trees[model]), *args)
            while len(cached_rdds) > 1 and any(map(len, results)):
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _schedule_next_models(active: Mapping[int, _Tree]) -> list[int]:
    """Select the models for the next pass, longest-waiting first, up to the node limit."""
    scheduled, n_nodes = [], 0
    for model, tree in active.items():
        if not scheduled or n_nodes + len(tree.wanted) <= NODES_PER_PASS:
            scheduled.append(model)
            n_nodes += len(tree.wanted)
    return scheduled


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _compute_bin_thresholds(sample: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, using equal-frequency bins if there are too many."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= N_BINS:
        return midpoints
    cum_counts = counts.cumsum()[:-1] + counts[1:] / 2
    indices = [-1]
    for idx in cum_counts.searchsorted(
        np.arange(1, N_BINS) * len(sample) / N_BINS, "right"
    ):
        indices.append(max(idx, indices[-1] + 1))
    return midpoints[[idx for idx in indices[1:] if idx < len(midpoints)]]


def _build_blocks(
    df: DataFrame, thresholds: Sequence[np.ndarray], n_models: int
) -> RDD:
    """Build a cached RDD of (block fields, residuals per model) pairs."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bins, labels, folds = [], [], []
        for batch in filter(len, batches):
            values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            bins.append(bin_features(values, thresholds))
            labels.append(batch["label"].to_numpy())
            partition_id = batch["number"][0].as_py()
            if "fold" in batch.column_names:
                folds.append(batch["fold"].to_numpy().astype(np.uint8))
        if bins:
            block = Block.of(partition_id, np.hstack(bins), np.concatenate(labels))
            block = replace(block, folds=np.concatenate(folds) if folds else None)
            yield pa.record_batch({"block": [pickle.dumps(vars(block))]})

    def deserialize_block(row: Row) -> tuple[dict, list[np.ndarray]]:
        fields = pickle.loads(row.block)
        return fields, [fields.pop("residuals")] * n_models

    serialized = (
        df.withColumn("number", spark_partition_id())
        .mapInArrow(serialize_partition, "block binary")
        .rdd
    )
    n_blocks, (min_blocks, max_blocks) = serialized.getNumPartitions(), BLOCKS_PER_TASK
    n_cores = min(
        serialized.context.defaultParallelism,
        math.ceil(n_blocks * n_models / min_blocks),
    )
    n_tasks = n_cores * math.ceil(n_blocks / (n_cores * max_blocks))
    return (
        serialized.coalesce(n_tasks)
        .map(deserialize_block)
        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
    )


def _update_residuals(blocks: RDD, pending: Sequence[BoostingSteps]) -> RDD:
    def update_block(record: tuple) -> tuple:
        return record[0], [
            block.residuals for block in iter_residual_blocks(*record, pending)
        ]

    return blocks.map(update_block).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _compute_histograms(
    blocks: RDD, pending: Sequence[BoostingSteps], requests: Mapping[int, tuple]
) -> list[Sequence[np.ndarray]]:
    """Compute the requested node histograms for each model in a single Spark job."""
    node_counts = [len(nodes) for _, nodes, *_ in requests.values()]
    if not any(node_counts):
        return [[] for _ in requests]
    batch = [
        (m, pending[m], requests[m])
        for m, n in zip(requests, node_counts, strict=True)
        if n
    ]

    def aggregate_block(record: tuple) -> np.ndarray:
        fields, residuals = record
        return np.concatenate(
            [
                Block(**fields, residuals=residuals[model])
                .after(trees)
                .histograms(*request)
                for model, trees, request in batch
            ]
        )

    histograms = blocks.map(aggregate_block)
    use_tree_reduce = (
        sum(node_counts) * histograms.getNumPartitions() > MAX_DRIVER_NODES
    )
    merged = (
        histograms.treeReduce(np.add) if use_tree_reduce else histograms.reduce(np.add)
    )
    return np.split(merged, np.cumsum(node_counts)[:-1])


def _find_best_split(
    histogram: np.ndarray, estimator: GBTRegressor, rng: np.random.Generator
) -> tuple[int, int, complex] | None:
    """Return the best (feature, last left bin, left totals) in a random feature subset, if any."""
    n_sampled = math.ceil(float(estimator.getFeatureSubsetStrategy()) * len(histogram))
    features = np.sort(rng.permutation(len(histogram))[:n_sampled])
    left = histogram[features].cumsum(axis=1)
    right = left[:, -1:] - left
    is_valid = np.minimum(left.real, right.real) >= estimator.getMinInstancesPerNode()
    gains = np.where(is_valid, _gain(left, right), 0)
    idx, last_bin = np.unravel_index(gains.argmax(), gains.shape)
    return (features[idx], last_bin, left[idx, last_bin]) if gains.max() > 0 else None


def _gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the variance reduction of a split."""
    n_left = np.maximum(left.real, 1)
    n_right = np.maximum(right.real, 1)
    mean_diff = left.imag / n_left - right.imag / n_right
    return n_left * n_right * np.square(mean_diff / (n_left + n_right))


def _to_spark_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: Sequence[_Tree],
    thresholds: Sequence[np.ndarray],
) -> GBTRegressionModel:
    """Save the trees in Spark ML's model format and load them, the only way to import trees."""
    # Spark fits all trees but the first to twice the residual, and weights them by the step size.
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialize_nodes(tree, thresholds, 2.0 if tree_id else 1.0)
    ]
    tree_metadata = {
        "class": f"{_REGRESSION_PACKAGE}.DecisionTreeRegressionModel",
        "sparkVersion": spark.version,
    }
    tree_metadata |= {
        "timestamp": 0,
        "uid": estimator.uid,
        "paramMap": {},
        "defaultParamMap": {},
    }
    weights = [1.0, *[estimator.getStepSize()] * (len(trees) - 1)]
    tree_rows = [
        (tree_id, json.dumps(tree_metadata), weight)
        for tree_id, weight in enumerate(weights)
    ]
    model_metadata = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    with scratch_scope():
        folder = create_scratch_folder(spark, "trees")
        model_metadata["class"] = f"{_REGRESSION_PACKAGE}.GBTRegressionModel"
        DefaultParamsWriter.saveMetadata(estimator, folder, spark, model_metadata)
        create_local_table(spark, nodes, _NODES_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/data"
        )
        trees_df = create_local_table(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        trees_df.coalesce(1).write.parquet(f"{folder}/treesMetadata")
        return GBTRegressionModel.load(folder)


def _serialize_nodes(
    tree: _Tree,
    thresholds: Sequence[np.ndarray],
    scale: float,
    node: int = 1,
    first_id: int = 0,
) -> list[tuple]:
    """Serialize a subtree as Spark ML node rows. Impurities are NaN, as only gains are computed."""
    count = float(tree.totals[node].real)
    total = scale * float(tree.totals[node].imag)
    node_fields = (
        first_id,
        total / max(count, 1),
        math.nan,
        [count, total, math.nan],
        int(count),
    )
    if node >= len(tree.splits.features) or tree.splits.last_left[node] == N_BINS:
        return [(*node_fields, -1.0, -1, -1, (-1, [], -1))]
    left = _serialize_nodes(tree, thresholds, scale, 2 * node, first_id + 1)
    right = _serialize_nodes(
        tree, thresholds, scale, 2 * node + 1, first_id + 1 + len(left)
    )
    feature = int(tree.splits.features[node])
    split = feature, [float(thresholds[feature][tree.splits.last_left[node]])], -1
    gain = scale**2 * float(_gain(*tree.totals[2 * node : 2 * node + 2]))
    return [(*node_fields, gain, left[0][0], right[0][0], split), *left, *right]
