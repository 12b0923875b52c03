"""A cover tree for assigning a block of integer points to their nearest codebook centroids.

A node's children cover its points with balls of the next smaller scale, and their centres lie more
than that scale apart (Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor", 2006).
Points are ordered so that every subtree is a contiguous range. With prefix sums over that order,
summing a subtree assigned to one centroid takes one subtraction, regardless of its size (Lang and
Schubert, "Accelerating k-Means Clustering with Cover Trees", 2023).
"""

from typing import NamedTuple

import numpy as np

from lipomix.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

LEAF_POINTS = 8
# Safety margin for square root rounding error when assigning a whole subtree to one centroid.
_MARGIN = 1 + 1e-9


class Assignment(NamedTuple):
    """Contiguous ranges that partition a tree's points, and the centroid index of each range."""

    starts: np.ndarray
    sizes: np.ndarray
    entries: np.ndarray


class CoverTree(NamedTuple):
    """Array-backed cover tree where node ``i`` holds ``sizes[i]`` points starting at ``starts[i]``.

    A node's first point is its centre. ``order`` maps positions to input rows, and ``sums`` holds
    the exclusive prefix sums of the points. ``reaches`` holds each node's squared radius (centre to
    farthest point). Node 0 is the root, and the children of node ``i`` are
    ``range(first_child[i], first_child[i + 1])``.
    """

    order: np.ndarray
    sums: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    reaches: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        """Build the tree level by level until every leaf is small or has only identical points."""
        order, levels = np.arange(len(points)), []
        starts = np.array([0])
        sizes = np.array([len(points)])
        while len(starts):
            positions = concat_ranges(starts, sizes)
            node_ids = np.repeat(np.arange(len(starts)), sizes)
            sq_distances = _squared_norms(
                points[order[positions]] - points[order[starts]][node_ids]
            )
            sq_radii = np.maximum.reduceat(sq_distances, lengths_to_offsets(sizes)[:-1])
            should_split = ((sizes > LEAF_POINTS) & (sq_radii > 0))[node_ids]
            positions = positions[should_split]
            node_ids = node_ids[should_split]
            centres = _assign_centres(
                points[order[positions]], node_ids, _next_scale(sq_radii)[node_ids]
            )
            child_order = np.argsort(centres, kind="stable")
            order[positions] = order[positions[child_order]]
            child_starts = np.flatnonzero(run_start_mask(centres[child_order]))
            n_children = np.bincount(node_ids[child_starts], minlength=len(starts))
            levels.append((starts, sizes, sq_radii, n_children))
            starts = positions[child_starts]
            sizes = np.diff(child_starts, append=len(positions))
        starts, sizes, sq_radii, n_children = map(
            np.concatenate, zip(*levels, strict=True)
        )
        sums = np.cumsum(np.vstack([np.zeros_like(points[0]), points[order]]), axis=0)
        return cls(
            order, sums, starts, sizes, sq_radii, 1 + lengths_to_offsets(n_children)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        lengths, values = np.split(np.frombuffer(data, "<i8"), [len(cls._fields)])
        order, sums, *node_arrays = np.split(values, lengths.cumsum()[:-1])
        return cls(order, sums.reshape(len(order) + 1, -1), *node_arrays)

    def to_bytes(self) -> bytes:
        lengths = [field.size for field in self]
        return np.concatenate([lengths, *self], axis=None, dtype="<i8").tobytes()

    def assign(self, codebook: np.ndarray) -> Assignment:
        """Assign each point to its nearest centroid, breaking ties by lowest index.

        By the triangle inequality, all points in a node share its centre's nearest centroid if the
        second nearest is farther from the centre by more than the node's diameter. Otherwise the
        search descends to the children. Points are compared individually only in ambiguous leaves.
        """
        # Deduplicate centroids: a duplicate is never selected but makes nearby nodes look ambiguous.
        unique_idx = np.sort(np.unique(codebook, axis=0, return_index=True)[1])
        centroids = codebook[unique_idx]
        nodes = np.array([0])
        assignments = []
        while len(nodes):
            starts = self.starts[nodes]
            sizes = self.sizes[nodes]
            sq_radii = self.reaches[nodes]
            sq_distances = _squared_distances(self._points(starts), centroids)
            bound = (
                np.sqrt(sq_distances.min(axis=1)) + 2 * np.sqrt(sq_radii)
            ) ** 2 * _MARGIN
            can_prune = (sq_radii == 0) | (
                (sq_distances <= bound[:, None]).sum(axis=1) == 1
            )
            assignments.append(
                (
                    starts[can_prune],
                    sizes[can_prune],
                    sq_distances[can_prune].argmin(axis=1),
                )
            )

            n_children = self.first_child[nodes + 1] - self.first_child[nodes]
            leaf_positions = concat_ranges(
                starts, sizes * (~can_prune & (n_children == 0))
            )
            nearest = _squared_distances(
                self._points(leaf_positions), centroids
            ).argmin(axis=1)
            assignments.append((leaf_positions, np.ones_like(leaf_positions), nearest))
            nodes = concat_ranges(self.first_child[nodes], n_children * ~can_prune)
        starts, sizes, nearest = map(np.concatenate, zip(*assignments, strict=True))
        return Assignment(starts, sizes, unique_idx[nearest])

    def totals(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points assigned to each centroid."""
        starts, sizes, labels = self.assign(codebook)
        label_order = np.argsort(labels)
        starts = starts[label_order]
        sizes = sizes[label_order]
        labels = labels[label_order]
        run_starts = np.flatnonzero(run_start_mask(labels))
        counts = np.zeros(len(codebook), np.int64)
        sums = np.zeros_like(codebook)
        counts[labels[run_starts]] = np.add.reduceat(sizes, run_starts)
        range_sums = self.sums[starts + sizes] - self.sums[starts]
        sums[labels[run_starts]] = np.add.reduceat(range_sums, run_starts)
        return counts, sums

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid's index and squared distance for each input row."""
        starts, sizes, labels = self.assign(codebook)
        positions = concat_ranges(starts, sizes)
        labels = np.repeat(labels, sizes)
        row_order = np.argsort(self.order[positions])
        return (
            labels[row_order],
            _squared_norms(self._points(positions) - codebook[labels])[row_order],
        )

    def _points(self, positions: np.ndarray) -> np.ndarray:
        return self.sums[positions + 1] - self.sums[positions]


def _next_scale(sq_radii: np.ndarray) -> np.ndarray:
    """Return the largest power of two below each squared radius (radius steps of sqrt(2))."""
    _, n_bits = np.frexp(sq_radii - 1)
    return np.minimum(np.ldexp(0.5, n_bits).astype(np.int64), sq_radii - 1)


def _assign_centres(
    points: np.ndarray, node_ids: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Assign centres greedily: a node's first uncovered point covers those within ``scale``."""
    centres = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    while len(uncovered):
        is_first = run_start_mask(node_ids[uncovered])
        centres[uncovered] = candidates = uncovered[is_first][is_first.cumsum() - 1]
        uncovered = uncovered[
            _squared_norms(points[uncovered] - points[candidates]) > scale[uncovered]
        ]
    return centres


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        _squared_norms(points)[:, None]
        - 2 * (points @ centroids.T)
        + _squared_norms(centroids)
    )
