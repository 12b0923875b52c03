import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lipomix.llm import queries
from lipomix.llm.cover_tree import CoverTree
from lipomix.llm.quantization import ProductQuantizer, compress
from lipomix.sources.tables import create_local_table
from tests.support import assert_same_rows, collect_by_key, read_table, rows


def table(spark, records, n_partitions: int = 3):
    conflicting_columns = (
        "code string, error string, row string, rows string, trees string"
    )
    schema = f"vec_id long, embedding array<double>, label int, {conflicting_columns}"
    df = create_local_table(spark, [(*record, *"abcde") for record in records], schema)
    return df.repartition(n_partitions)


def reference_kmeans(records) -> list[dict]:
    """Compute the expected query rows with brute-force k-means on Python integers."""
    valid_rows = [
        (vec_id, [math.floor(4096 * x) for x in vector], label)
        for vec_id, vector, label in records
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    sub_dim, matches_by_subspace, codebook_values = len(valid_rows[0][1]) // 8, [], []

    def find_nearest_centroid(subvector, centroids):
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, c)), i)
            for i, c in enumerate(centroids)
        )

    for start in range(0, 8 * sub_dim, sub_dim):
        subvectors = [vector[start : start + sub_dim] for _, vector, _ in valid_rows]
        centroids = subvectors[:16]
        for _ in range(6):
            assignments = [
                find_nearest_centroid(subvector, centroids)[1]
                for subvector in subvectors
            ]
            for i in set(assignments):
                members = [
                    subvector
                    for subvector, centroid in zip(subvectors, assignments)
                    if centroid == i
                ]
                centroids[i] = [sum(column) // len(members) for column in zip(*members)]
        matches_by_subspace.append(
            [find_nearest_centroid(subvector, centroids) for subvector in subvectors]
        )
        codebook_values += [x for centroid in centroids for x in centroid]

    errors = [
        sum(error for error, _ in matches) for matches in zip(*matches_by_subspace)
    ]
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    return [
        {
            "vec_id": vec_id,
            "code": bytes(centroid for _, centroid in matches).hex(),
            "error": error,
            "label_error": error_by_label[label],
            "codebooks_sha256": hashlib.sha256(
                ",".join(map(str, codebook_values)).encode()
            ).hexdigest(),
        }
        for (vec_id, _, label), matches, error in zip(
            valid_rows, zip(*matches_by_subspace), errors
        )
    ]


def generate_clustered_points(
    n_points: int, dim: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    centres = rng.integers(-4000, 4000, (16, dim))
    return (
        centres[np.arange(n_points) % 16] + rng.integers(-40, 40, (n_points, dim)),
        centres,
    )


@settings(max_examples=200, deadline=None)
@given(
    data=st.data(), reach=st.sampled_from([1, 3, 1000, 2**27]), width=st.integers(1, 4)
)
def test_cover_tree_assignments_match_brute_force(data, reach, width):
    def draw_points(max_points: int) -> np.ndarray:
        shape = st.tuples(st.integers(1, max_points), st.just(width))
        return data.draw(arrays(np.int64, shape, elements=st.integers(-reach, reach)))

    points = draw_points(120)
    codebook = draw_points(6)
    tree = CoverTree.from_bytes(CoverTree.build(points).to_bytes())
    distances = ((points[:, None] - codebook) ** 2).sum(axis=2)
    assignments, errors = tree.nearest(codebook)
    assert assignments.tolist() == distances.argmin(axis=1).tolist()
    assert errors.tolist() == distances.min(axis=1).tolist()
    for centroid, (count, total) in enumerate(zip(*tree.totals(codebook), strict=True)):
        members = points[assignments == centroid]
        assert (count, total.tolist()) == (len(members), members.sum(axis=0).tolist())


def test_child_nodes_partition_parent_and_satisfy_separation_invariant():
    points, _ = generate_clustered_points(2000, 4)
    tree = CoverTree.build(points)
    for node in np.flatnonzero(np.diff(tree.first_child)):
        children = slice(tree.first_child[node], tree.first_child[node + 1])
        stops = tree.starts[node] + tree.sizes[children].cumsum()
        assert tree.starts[children].tolist() == [tree.starts[node], *stops[:-1]]
        assert stops[-1] == tree.starts[node] + tree.sizes[node]
        centres = points[tree.order[tree.starts[children]]]
        distances = ((centres[:, None] - centres) ** 2).sum(axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        assert tree.reaches[children].max() < min(distances.min(), tree.reaches[node])


def test_assigns_clusters_and_duplicates_as_whole_subtrees():
    points, centres = generate_clustered_points(8000, 8)
    assert len(CoverTree.build(points).assign(np.vstack([centres, centres])).sizes) < 50
    assert CoverTree.build(points[[0] * 5000]).assign(centres).sizes.tolist() == [5000]


def test_embedding_codes_query_matches_reference_kmeans(spark, sample_dir):
    records = [tuple(row.values()) for row in read_table(sample_dir, "embeddings")]
    assert_same_rows(
        rows(queries.embedding_codes(spark, sample_dir)), reference_kmeans(records)
    )


@pytest.mark.parametrize("n_rows", [5, 300])
def test_handles_nulls_ties_duplicates_and_small_inputs(
    spark, tmp_path, without_broadcasts, n_rows
):
    coarse_vectors = (
        np.random.default_rng(1).integers(-2, 2, (n_rows, 16)) / 4096 - 1e-6
    )
    records = [
        (n_rows - i, row, i % 3 or None)
        for i, row in enumerate(coarse_vectors.tolist())
    ]
    records += [records[-1], records[-1], (None, [0.5] * 16, 1), (-1, None, 1)]
    records += [
        (-2, [0.1] * 15 + [invalid], 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    table(spark, records).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_same_rows(
        rows(queries.embedding_codes(spark, str(tmp_path))), reference_kmeans(records)
    )


def test_saved_codebooks_reconstruct_unseen_vectors_with_low_error(spark, tmp_path):
    vectors = generate_clustered_points(400, 12)[0] / 4096
    embeddings_df = table(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    )
    compress(embeddings_df.filter("vec_id < 200"), n_parts=3)[0].save(
        spark, str(tmp_path)
    )
    quantizer = ProductQuantizer.load(spark, str(tmp_path))
    encoded_df = quantizer.encode(embeddings_df.filter("vec_id >= 200"))
    actual = rows(encoded_df.withColumn("decoded", quantizer.decode()))
    assert len(actual) == 200
    for row in actual:
        residual = 4096 * (vectors[row["vec_id"]] - row["decoded"])
        assert row["error"] == residual @ residual and abs(residual).max() < 100
    with pytest.raises(ValueError, match="length"):
        quantizer.encode(table(spark, [(1, [0.0] * 13, 0)]))


def test_short_vectors_are_zero_padded(spark):
    quantizer, codes_df = compress(
        table(spark, [(1, [], 0), (2, [1.0, 2.0, 3.0], 0)]), 2, scale=1
    )
    assert quantizer.codebooks.tolist() == [[[0, 0], [1, 2]], [[0, 0], [3, 0]]]
    assert list(collect_by_key(codes_df.orderBy("vec_id"), "code", "error")) == [
        (b"\0\0", 0),
        (b"\1\1", 0),
    ]


def test_compress_returns_empty_without_valid_vectors_and_rejects_overflow(spark):
    assert rows(compress(table(spark, []))[1]) == []
    assert rows(compress(table(spark, [(1, None, 0)]))[1]) == []
    with pytest.raises(ValueError, match="too large"):
        compress(table(spark, [(1, [-1e300] * 8, 0)]))
