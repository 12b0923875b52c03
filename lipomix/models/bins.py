"""Blocks of binned training rows and the histograms used to choose tree splits.

Many features are derived from the same few names, and most lipid fractions are 0. Features with few
distinct bin combinations are therefore bundled, and each row stores one code per bundle. Histograms
are aggregated per code and then expanded to the individual features, which is lossless.

These functions run on the executors during boosting.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark import cloudpickle

# Serialize this module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32
MAX_CODES = 1024
# Number of rows used to pick a candidate bundle for a feature. The fit is verified on all rows.
# With too few rows per code, a sparse feature appears to fit any bundle and is assigned poorly.
_PROBE_ROWS = 8 * MAX_CODES
# The splits of this many levels are evaluated at once, using a one-byte bitmask per row.
_TOP_LEVELS = 3
# Adding a row to a feature's bin costs about as much as expanding the sums of this many codes.
_ROW_COST = 2


@dataclass(frozen=True)
class Splits:
    """The splits of a tree's top levels. Node 1 is the root; node n has children 2n and 2n + 1.

    A row goes to the right child if its bin for the node's feature is above ``last_left``. An
    unsplit node sends all its rows to the left child.
    """

    features: np.ndarray
    last_left: np.ndarray


@dataclass(frozen=True)
class Block:
    """Binned rows, stored per bundle as row ``codes``, ``features`` and each code's ``bins``.

    ``cells`` lists the observed (feature, bin) pairs. ``members`` lists the codes in each cell,
    numbered consecutively across bundles, and ``starts`` holds each cell's offset into it.
    For cross-validation, ``folds`` holds the fold of each row.
    """

    number: int
    codes: np.ndarray
    features: Sequence[list[int]]
    bins: Sequence[np.ndarray]
    cells: np.ndarray
    starts: np.ndarray
    members: np.ndarray
    residuals: np.ndarray
    folds: np.ndarray | None = None

    @classmethod
    def of(cls, partition_id: int, binned: np.ndarray, labels: np.ndarray) -> "Block":
        """Build a block from bin indices of shape (n_features, n_rows)."""
        codes, features, bins = [], [], []

        def estimate_code_growth(bundle: int, column: np.ndarray) -> float:
            probe_codes = codes[bundle][:_PROBE_ROWS]
            joint = np.sort(probe_codes * N_BINS + column[:_PROBE_ROWS])
            n_distinct = 1 + np.count_nonzero(joint[1:] != joint[:-1])
            growth = n_distinct / np.count_nonzero(np.bincount(probe_codes))
            return growth if growth * len(bins[bundle]) <= MAX_CODES else np.inf

        for feature, column in enumerate(binned):
            bundle = min(
                range(len(codes)),
                key=lambda i: estimate_code_growth(i, column),
                default=None,
            )
            if bundle is not None:
                joint = codes[bundle] * N_BINS + column
                observed = np.bincount(joint) > 0
            if bundle is None or np.count_nonzero(observed) > MAX_CODES:
                bundle, joint, observed = len(codes), column, np.bincount(column) > 0
                codes.append(None)
                features.append([])
                bins.append(np.empty((1, 0), np.uint8))
            old_code, feature_bin = np.divmod(np.flatnonzero(observed), N_BINS)
            codes[bundle] = (np.cumsum(observed) - 1).astype(np.uint16)[joint]
            features[bundle].append(feature)
            bins[bundle] = np.column_stack(
                [bins[bundle][old_code], feature_bin.astype(np.uint8)]
            )

        cells = np.concatenate(
            [(b + np.array(f) * N_BINS).ravel() for f, b in zip(features, bins)]
        )
        members = np.arange(sum(map(len, bins))).repeat(
            [b.shape[1] for b in bins for _ in b]
        )
        order = cells.argsort(kind="stable")
        members = members[order].astype(np.min_scalar_type(members[-1]))
        cell_index = *np.unique(cells[order], return_index=True), members
        return cls(partition_id, np.stack(codes), features, bins, *cell_index, labels)

    def after(self, trees: Sequence[tuple[Splits, np.ndarray]]) -> "Block":
        """Return a copy with each (splits, node values) tree subtracted from the residuals."""
        residuals = self.residuals
        for splits, values in trees:
            residuals = residuals - self.reached(splits, values)
        return replace(self, residuals=residuals)

    def reached(self, splits: Splits, values: np.ndarray) -> np.ndarray:
        """Route each row through ``splits`` and return the value of its leaf node."""
        n_levels = len(splits.features).bit_length() - 1
        n_rows = self.codes.shape[1]
        n_top = min(n_levels, _TOP_LEVELS)
        bundles = np.zeros(len(splits.features), np.intp)
        goes_right = np.zeros((len(bundles), MAX_CODES), np.uint8)
        bundle_by_feature = {
            f: bundle for bundle, features in enumerate(self.features) for f in features
        }
        for node in np.flatnonzero(splits.last_left < N_BINS):
            bundle = bundles[node] = bundle_by_feature[splits.features[node]]
            bins = self.bins[bundle][
                :, self.features[bundle].index(splits.features[node])
            ]
            goes_right[node, : len(bins)] = bins > splits.last_left[node]

        branch_masks = np.zeros(n_rows, np.uint8)
        top_nodes = np.arange(1, 2**n_top, dtype=np.uint8)
        for bundle in set(bundles[top_nodes]):
            bundle_nodes = top_nodes[bundles[top_nodes] == bundle]
            bits = np.bitwise_or.reduce(
                goes_right[bundle_nodes] << bundle_nodes[:, None]
            )
            branch_masks |= bits.take(self.codes[bundle], mode="wrap")
        nodes = np.ones(256, np.intp)
        for _ in range(n_top):
            nodes = 2 * nodes + (np.arange(256) >> nodes & 1)
        if n_levels == n_top:
            return values[nodes].take(branch_masks, mode="wrap")

        nodes = nodes.take(branch_masks)
        offsets = bundles * n_rows
        rows = np.arange(n_rows)
        for _ in range(n_levels - n_top):
            codes = self.codes.take(offsets.take(nodes) + rows)
            nodes = 2 * nodes + goes_right.take(nodes * MAX_CODES + codes)
        return values.take(nodes)

    def histograms(
        self,
        splits: Splits,
        nodes: Sequence[int],
        subsampling_rate: float,
        seed: int,
        quant_step: float,
        holdout_fold: int | None = None,
    ) -> np.ndarray:
        """Compute histograms by node, feature and bin over a seeded subsample of the rows.

        The real part holds row counts and the imaginary part holds residual sums. Residuals are
        rounded to multiples of ``quant_step``, so the result is independent of summation order.
        Rows in ``holdout_fold`` are excluded.
        """
        n_rows = len(self.residuals)
        draws = (
            np.random.PCG64([seed, self.number])
            .random_raw(n_rows // 4 + 1)
            .view(np.uint16)
        )
        row_mask = draws[:n_rows] < round(subsampling_rate * 2**16)
        if holdout_fold is not None:
            row_mask &= self.folds != holdout_fold
        if len(splits.features) > 1:
            index_by_node = np.full(2 * len(splits.features), -1, np.int16)
            index_by_node[nodes] = np.arange(len(nodes))
            node_indices = self.reached(splits, index_by_node)
            row_mask &= node_indices >= 0
        rows = np.flatnonzero(row_mask)
        weights = np.ones(len(rows), complex)
        weights.imag = np.rint(self.residuals.take(rows) / quant_step) * quant_step

        n_features = sum(map(len, self.features))
        if (
            len(nodes) > 1
            and len(nodes) * len(self.members) > _ROW_COST * len(rows) * n_features
        ):
            return self._row_by_row(rows, weights, node_indices.take(rows), len(nodes))

        n_codes, code_offset = sum(map(len, self.bins)), 0
        offsets = (
            node_indices.take(rows) * np.intp(n_codes) if len(nodes) > 1 else np.intp(0)
        )
        by_code = np.zeros(len(nodes) * n_codes, complex)
        for codes, bins in zip(self.codes, self.bins, strict=True):
            np.add.at(
                by_code[code_offset:], offsets + codes.take(rows, mode="wrap"), weights
            )
            code_offset += len(bins)

        totals = np.zeros((len(nodes), n_features * N_BINS), complex)
        for total, sums in zip(totals, by_code.reshape(len(nodes), -1), strict=True):
            total[self.cells] = np.add.reduceat(
                sums.take(self.members, mode="wrap"), self.starts
            )
        return totals.reshape(len(nodes), -1, N_BINS)

    def _row_by_row(
        self,
        rows: np.ndarray,
        weights: np.ndarray,
        node_indices: np.ndarray,
        n_nodes: int,
    ) -> np.ndarray:
        """Compute histograms without per-code aggregation, for nodes with fewer rows than codes."""
        totals = np.zeros((sum(map(len, self.features)), n_nodes * N_BINS), complex)
        offsets = node_indices * np.intp(N_BINS)
        for codes, features, bins in zip(
            self.codes, self.features, self.bins, strict=True
        ):
            row_bins = bins.take(codes.take(rows), axis=0)
            for feature, column in zip(features, row_bins.T, strict=True):
                np.add.at(totals[feature], offsets + column, weights)
        return totals.reshape(len(totals), n_nodes, N_BINS).swapaxes(0, 1)


def iter_residual_blocks(
    fields: dict, residuals: Sequence[np.ndarray], trees: Sequence[Sequence]
) -> Iterator[Block]:
    """Yield one block per model, with its ``residuals`` minus the predictions of its ``trees``."""
    for model_residuals, model_trees in zip(residuals, trees, strict=True):
        yield Block(**fields, residuals=model_residuals).after(model_trees)


def bin_features(values: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Return each value's bin index (the number of thresholds it exceeds), one row per feature."""
    pairs = zip(thresholds, np.ascontiguousarray(values.T), strict=True)
    return np.stack(
        [edges.searchsorted(column).astype(np.uint8) for edges, column in pairs]
    )
