"""Distance computations between a batch of rows and a bounded set of anchors, such as one cell's.

These functions operate on Arrow tables inside the tasks of the nearest-neighbour search.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distance matrix entries per block, sized to fit in the CPU cache.
_BLOCK_ENTRIES = 1 << 18
# Maximum number of matrix entries when densifying sparse coordinates.
_DENSE_ENTRIES = 1 << 22
# Relative rounding tolerance for distances computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-12
# Maximum points per leaf when a task splits a cell. Each leaf has its own bounding box.
_LEAF_SIZE = 512

# Sparse axes are bucketed modulo this value, which limits the size of a cell's bounding box.
SPARSE_LIMITS = 64


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors: dense coordinates, plus sparse axes and values padded with -1 and 0."""

    dense: np.ndarray
    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Vectors":
        dense = np.asarray(pc.list_flatten(pc.struct_field(column, "dense")))
        sparse = pc.struct_field(column, "sparse")
        lengths = np.asarray(pc.list_value_length(sparse))
        mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
        axes = np.full(mask.shape, -1)
        values = np.zeros(mask.shape)
        axes[mask] = pc.struct_field(pc.list_flatten(sparse), "axis")
        values[mask] = pc.struct_field(pc.list_flatten(sparse), "value")
        return cls(
            dense.reshape(len(column), len(dense) // max(len(column), 1)), axes, values
        )

    def __len__(self) -> int:
        return len(self.dense)

    def __getitem__(self, rows: slice | np.ndarray) -> "Vectors":
        return Vectors(self.dense[rows], self.axes[rows], self.values[rows])

    def written_out(
        self, origin: np.ndarray, axes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix of the dense coordinates and given sparse axes, and the squared norms."""
        dense = self.dense - origin
        sparse = np.zeros((len(self), len(axes)))
        mask = np.isin(self.axes, axes)
        sparse[np.nonzero(mask)[0], np.searchsorted(axes, self.axes[mask])] = (
            self.values[mask]
        )
        sq_norms = np.square(dense).sum(axis=1) + np.square(self.values).sum(axis=1)
        return np.hstack([dense, sparse]), sq_norms[:, None]

    def distance_to(self, other: "Vectors") -> np.ndarray:
        """Compute row-wise distances from differences, so results do not depend on the batch."""
        same_axis = self.axes[:, :, None] == other.axes[:, None, :]
        sparse_diffs = self.values - (same_axis * other.values[:, None, :]).sum(axis=2)
        diffs = np.hstack(
            [
                self.dense - other.dense,
                sparse_diffs,
                other.values * ~same_axis.any(axis=1),
            ]
        )
        return np.sqrt(np.square(diffs).cumsum(axis=1)[:, -1])


@dataclass(frozen=True)
class Boxes:
    """Per-cell bounding boxes: the range of each dense coordinate, then of each sparse bucket."""

    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray, n_dense: int) -> "Boxes":
        cell = np.repeat(np.arange(len(column)), pc.list_value_length(column))
        dim, low, high = (
            np.asarray(field) for field in pc.list_flatten(column).flatten()
        )
        lows, highs = np.zeros((2, len(column), n_dense + SPARSE_LIMITS))
        lows[cell, dim] = np.where(dim < n_dense, low, np.minimum(low, 0))
        highs[cell, dim] = np.where(dim < n_dense, high, np.maximum(high, 0))
        return cls(lows, highs)

    def distance(self, vectors: Vectors, cells: np.ndarray) -> np.ndarray:
        """Return the distance from each vector to the bounding box of its entry in ``cells``."""
        n_dense = vectors.dense.shape[1]
        dense_dims = np.broadcast_to(np.arange(n_dense), vectors.dense.shape)
        indices = cells[:, None], np.hstack(
            [dense_dims, n_dense + vectors.axes % SPARSE_LIMITS]
        )
        values = np.hstack([vectors.dense, vectors.values])
        return np.linalg.norm(
            values - values.clip(self.lows[indices], self.highs[indices]), axis=1
        )


def find_nearest(
    vectors: Vectors, anchors: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each vector's ``k`` nearest anchors with distinct labels.

    A matrix product selects the candidates within rounding error of the minimum. Exact distances
    are computed only for those, and ties are broken by the smaller label.
    """
    labels = pc.rank(anchors["label"], tiebreaker="dense").to_numpy()
    return _brute_force_knn(
        vectors, Vectors.of(anchors["vector"]), labels, min(k, int(labels.max()))
    )


def find_nearest_within(
    vectors: Vectors, anchors: pa.Table, k: int, search_radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`find_nearest`, but may return infinity if no anchor is within ``search_radius``.

    For a single neighbour, each vector searches its nearest leaf of anchors first, then prunes
    the leaves whose bounding box is farther away than the current best match.
    """
    if k > 1 or len(anchors) <= _LEAF_SIZE:
        return find_nearest(vectors, anchors, k)
    points = Vectors.of(anchors["vector"])
    labels = pc.rank(anchors["label"], tiebreaker="dense").to_numpy()
    axes, counts = np.unique(points.axes[points.axes >= 0], return_counts=True)
    top_axes = np.sort(axes[np.argsort(-counts)[:SPARSE_LIMITS]])
    origin = np.zeros(1)
    query_mat, point_mat = (
        v.written_out(origin, top_axes)[0] for v in (vectors, points)
    )
    leaves = list(_split_into_leaves(point_mat, np.arange(len(points))))
    diffs = (
        query_mat - query_mat.clip(point_mat[leaf].min(0), point_mat[leaf].max(0))
        for leaf in leaves
    )
    bounds = np.sqrt([np.einsum("ij,ij->i", diff, diff) for diff in diffs]) * (
        1 - _ROUNDING_TOLERANCE
    )

    indices = np.zeros(len(vectors), np.int64)
    distances = np.full(len(vectors), np.inf)
    is_nearest_leaf = bounds.argmin(axis=0) == np.arange(len(leaves))[:, None]
    for pass_mask in (is_nearest_leaf, ~is_nearest_leaf):
        for leaf, bound, eligible in zip(leaves, bounds, pass_mask, strict=True):
            active = np.flatnonzero(
                eligible & (bound <= np.minimum(search_radius, distances))
            )
            if len(active):
                local_idx, exact = _brute_force_knn(
                    vectors[active], points[leaf], labels[leaf], 1
                )
                nearest = leaf[local_idx[:, 0]]
                exact = exact[:, 0]
                best = distances[active]
                wins_tie = (exact == best) & (labels[nearest] < labels[indices[active]])
                better = (exact < best) | wins_tie
                indices[active[better]], distances[active[better]] = (
                    nearest[better],
                    exact[better],
                )
    return indices[:, None], distances[:, None]


def _split_into_leaves(matrix: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively split rows into leaves near the mean of their highest-variance coordinate."""
    if len(rows) <= _LEAF_SIZE:
        yield rows
    else:
        values = matrix[rows, matrix[rows].var(axis=0).argmax()]
        split_idx = np.clip(
            np.sum(values <= values.mean()), len(rows) // 8, 7 * len(rows) // 8
        )
        for part in np.split(rows[values.argpartition(split_idx)], [split_idx]):
            yield from _split_into_leaves(matrix, part)


def _brute_force_knn(
    vectors: Vectors, points: Vectors, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.empty((len(vectors), k), dtype=np.int64)
    distances = np.empty((len(vectors), k))
    for block, sq_dists, error in _squared_distances(vectors, points):
        for rank in range(k):
            candidates = np.flatnonzero(
                sq_dists <= sq_dists.min(axis=1, keepdims=True) + error
            )
            row, anchor = np.divmod(candidates, len(points))
            exact = vectors[block][row].distance_to(points[anchor])
            order = np.lexsort((labels[anchor], exact, row))
            best = order[np.unique(row, return_index=True)[1]]
            indices[block, rank], distances[block, rank] = anchor[best], exact[best]
            if rank + 1 < k:
                sq_dists[labels == labels[anchor[best], None]] = np.inf
    return indices, distances


def neighbour_lists(vectors: pa.Array, anchors: pa.Table, k: int) -> pa.Array:
    """Return each vector's nearest anchors as a list of ``struct<distance, label>``."""
    indices, distances = find_nearest(Vectors.of(vectors), anchors, k)
    labels = anchors["label"].combine_chunks().take(indices.ravel())
    entries = pa.StructArray.from_arrays(
        [distances.ravel(), labels], ["distance", "label"]
    )
    return _to_list_array(entries, np.full(len(vectors), indices.shape[1]))


def nested_neighbour_lists(
    vector_lists: pa.Array, anchors: pa.Table, k: int
) -> pa.Array:
    """Apply :func:`neighbour_lists` to rows that each contain a list of vectors."""
    neighbours = neighbour_lists(vector_lists.flatten(), anchors, k)
    return _to_list_array(
        neighbours, vector_lists.value_lengths().fill_null(0).to_numpy()
    )


def place_points(points: pa.Table, pivots: pa.Table) -> pa.Table:
    """Assign each point to its nearest pivot's cell and record the distance as ``offset``."""
    indices, distances = find_nearest(Vectors.of(points["vector"]), pivots, 1)
    cells = pivots["label"].take(indices[:, 0])
    return _select_with_columns(
        points, ["label", "vector"], cell=cells, offset=distances[:, 0]
    )


def choose_cells(queries: pa.Table, pivots: pa.Table) -> pa.Table:
    """List the candidate cells for each query, split into ``leaves`` and ``inner`` cells.

    Candidates are the home cell (that of the nearest pivot) and any cell that may contain a point
    within the search radius. That radius is ``reach`` or, if ``slack`` is set, the distance to the
    nearest pivot divided by ``slack``. Cells are pruned by their radius, their bounding box, and
    the bisecting hyperplane between their pivot and the query's nearest pivot.
    """
    vectors = Vectors.of(queries["vector"])
    centres = Vectors.of(pivots["vector"])
    radii = pivots["radius"].to_numpy()
    boxes = Boxes.of(pivots["box"], centres.dense.shape[1])
    nearest, pivot_dists = find_nearest(vectors, pivots, 1)
    home_cells = nearest[:, 0]
    slack, search_radius = (
        queries[name].to_numpy()[:, None] for name in ("slack", "reach")
    )
    search_radius = np.where(np.isnan(slack), search_radius, pivot_dists / slack)
    unique_home_cells, home_idx = np.unique(home_cells, return_inverse=True)
    pivot_blocks = _squared_distances(centres[unique_home_cells], centres)
    separations = np.vstack(
        [np.sqrt(sq_dists + error) for _, sq_dists, error in pivot_blocks]
    )

    is_candidate = np.zeros((len(vectors), len(centres)), dtype=bool)
    for block, sq_dists, error in _squared_distances(vectors, centres):
        home_sq_dists = np.take_along_axis(sq_dists, home_cells[block, None], axis=1)
        within_radius = sq_dists - error <= np.square(radii + search_radius[block])
        near_plane = (
            sq_dists - home_sq_dists - 2 * error
            <= 2 * separations[home_idx[block]] * search_radius[block]
        )
        row, cell = np.nonzero(within_radius & near_plane & (search_radius[block] >= 0))
        row += block.start
        is_candidate[row, cell] = boxes.distance(vectors[row], cell) <= search_radius[
            row, 0
        ] * (1 + _ROUNDING_TOLERANCE)
    is_candidate[np.arange(len(vectors)), home_cells] = True

    def to_cell_lists(mask: np.ndarray) -> pa.Array:
        cells = pivots["label"].combine_chunks().take(np.nonzero(mask)[1])
        return _to_list_array(cells, mask.sum(axis=1))

    is_leaf = pivots["is_leaf"].to_numpy()
    query_cols = ["id", "vector", "slack", "reach"]
    return _select_with_columns(
        queries,
        query_cols,
        leaves=to_cell_lists(is_candidate & is_leaf),
        inner=to_cell_lists(is_candidate & ~is_leaf),
    )


def measure_reach(
    queries: pa.Table, points: pa.Table, k: int, unlimited: float
) -> pa.Table:
    """Set ``reach`` to each query's k-th distance in this cell, an upper bound on the true one."""
    max_radius = np.full(len(queries), unlimited)
    _, distances = find_nearest_within(
        Vectors.of(queries["vector"]), points, k, max_radius
    )
    search_radius = (
        np.minimum(distances[:, -1], max_radius)
        if distances.shape[1] == k
        else max_radius
    )
    return _select_with_columns(queries, ["id", "vector", "slack"], reach=search_radius)


def find_hits(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` nearest points within each query's search radius (``reach``)."""
    search_radius = queries["reach"].to_numpy()
    indices, distances = find_nearest_within(
        Vectors.of(queries["vector"]), points, k, search_radius
    )
    is_hit = distances <= search_radius[:, None]
    ids = queries["id"].take(np.nonzero(is_hit)[0])
    labels = points["label"].take(indices[is_hit])
    return pa.table({"id": ids, "distance": distances[is_hit], "label": labels})


def scan_nearest_points(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, unlimited: float
) -> Iterator[pa.RecordBatch]:
    """Yield each query's nearest point per batch, unless an earlier batch had a closer one."""
    vectors = Vectors.of(queries["vector"])
    search_radius = np.full(len(queries), unlimited)
    for points in map(pa.table, filter(len, batches)):
        indices, distances = find_nearest_within(vectors, points, 1, search_radius)
        hit_idx = np.flatnonzero(distances[:, 0] <= search_radius)
        search_radius[hit_idx] = distances[hit_idx, 0]
        ids = queries["id"].take(hit_idx)
        labels = points["label"].take(indices[hit_idx, 0])
        yield from pa.table(
            {"id": ids, "distance": search_radius[hit_idx], "label": labels}
        ).to_batches()


def _squared_distances(
    vectors: Vectors, points: Vectors, offset: int = 0
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield slices of ``vectors`` with their squared distances to all points and an error bound.

    The matrix product includes only the sparse axes used by both sides. If there are still too
    many, the vectors are halved recursively, since each half uses fewer axes.
    """
    shared_axes = np.intersect1d(vectors.axes[vectors.axes >= 0], points.axes)
    if (
        len(vectors) > 1
        and len(shared_axes) * max(len(vectors), len(points)) > _DENSE_ENTRIES
    ):
        mid = len(vectors) // 2
        yield from _squared_distances(vectors[:mid], points, offset)
        yield from _squared_distances(vectors[mid:], points, offset + mid)
    elif len(vectors):
        centroid = points.dense.mean(axis=0)
        (query_mat, query_sq_norms), (point_mat, point_sq_norms) = (
            v.written_out(centroid, shared_axes) for v in (vectors, points)
        )
        left = np.hstack([query_mat, query_sq_norms, np.ones_like(query_sq_norms)])
        right = np.hstack(
            [-2 * point_mat, np.ones_like(point_sq_norms), point_sq_norms]
        ).T
        error = _ROUNDING_TOLERANCE * (query_sq_norms + point_sq_norms.max())
        step = max(32, _BLOCK_ENTRIES // len(points))
        for start in range(0, len(vectors), step):
            end = min(start + step, len(vectors))
            yield slice(offset + start, offset + end), left[start:end] @ right, error[
                start:end
            ]


def _to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _select_with_columns(
    table: pa.Table, selected_cols: list[str], **new_cols
) -> pa.Table:
    return pa.table({name: table[name] for name in selected_cols} | new_cols)
