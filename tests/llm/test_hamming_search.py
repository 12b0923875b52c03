import math
from dataclasses import replace

import numpy as np
import pytest

from lipomix.llm import hamming_search, queries
from lipomix.llm.hamming_search import HammingIndex, SubstringTables
from lipomix.sources.tables import create_local_table
from tests.support import read_table, rows


def make_embeddings_df(spark, pairs):
    records = [(vec_id, vector, "extra", "extra") for vec_id, vector in pairs]
    schema = "vec_id long, embedding array<float>, code string, rank string"
    return create_local_table(spark, records, schema)


def collect_ranked_results(results_df) -> dict[int, list[dict]]:
    results = {}
    for row in sorted(rows(results_df), key=lambda row: row["rank"]):
        results.setdefault(row["query_id"], []).append(row)
        assert row["rank"] == len(results[row["query_id"]])
    return results


def compute_recall_at_k(
    results: dict[int, list[dict]], vectors: dict[int, np.ndarray], k: int
) -> float:
    hits = 0
    for query_id, neighbours in results.items():
        scores = {
            i: float(v @ vectors[query_id]) for i, v in vectors.items() if i != query_id
        }
        assert [row["score"] for row in neighbours] == pytest.approx(
            [scores[r["vec_id"]] for r in neighbours]
        )
        assert len(neighbours) == k and neighbours == sorted(
            neighbours, key=lambda r: (-r["score"], r["vec_id"])
        )
        true_top_k = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        hits += len({row["vec_id"] for row in neighbours} & set(true_top_k))
    return hits / (k * len(results))


@pytest.mark.parametrize("n_codes", [1, 50, 5000])
def test_probing_finds_every_code_within_the_radius(n_codes):
    rng = np.random.default_rng(n_codes)
    bit_flips = rng.random((n_codes, 64)) < rng.random((n_codes, 1))
    query = 0xF00DFACE12345678
    codes = np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ query
    tables = SubstringTables(codes)
    for radius in range(65):
        expected = np.flatnonzero(bit_flips.sum(axis=1) <= radius)
        assert tables.within(query, radius).tolist() == expected.tolist()


def test_finds_clustered_vectors_with_varying_norms_across_shards(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "SHARD_NUMBERS", 30_000)
    monkeypatch.setattr(hamming_search, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 80))
    points = centres[rng.integers(30, size=1500)] + rng.normal(size=(1500, 80)) / 3
    points = (points * rng.uniform(0.7, 1.3, (1500, 1))).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, enumerate(points.tolist()))
    index = HammingIndex.build(embeddings_df, k=10)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    results = collect_ranked_results(index.search(queries_df, k=10))
    assert len(results) == 75 and index.radius < 25
    recall = compute_recall_at_k(results, dict(enumerate(points.astype(float))), 10)
    assert recall >= 0.9 and index.recall(queries_df, k=10) == pytest.approx(recall)


def test_queries_probe_only_cells_containing_candidates(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "SHARD_NUMBERS", 64 * 100)
    monkeypatch.setattr(hamming_search, "PARTITION_CODES", 700)
    rng = np.random.default_rng(0)
    probes_per_query = []
    for n_rows in (2000, 8000):
        centres = rng.normal(size=(n_rows // 50, 64))
        points = centres.repeat(50, axis=0) + rng.normal(size=(n_rows, 64)) / 6
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        embeddings_df = make_embeddings_df(spark, enumerate(points.tolist()))
        index, queries_df = HammingIndex.build(
            embeddings_df, k=10
        ), embeddings_df.filter("vec_id % 20 = 0")
        probes = rows(
            index._visits(
                index.rows.filter("vec_id % 20 = 0").drop("cell"), index.radius
            )
        )
        probes_per_query.append(len(probes) * 20 / n_rows)

    assert (
        probes_per_query[1] < 2 * probes_per_query[0] < 10
        and index.cell_gaps.shape[1] > 70
    )
    indexed_rows = rows(index.rows.drop("embedding"))
    assert sorted((probe["vec_id"], probe["cell"]) for probe in probes) == sorted(
        {
            (query["vec_id"], row["cell"])
            for query in (row for row in indexed_rows if row["vec_id"] % 20 == 0)
            for row in indexed_rows
            if ((query["code"] ^ row["code"]) % 2**64).bit_count() <= index.radius
        }
    )
    unpruned_index = replace(index, cell_gaps=np.zeros_like(index.cell_gaps))
    assert collect_ranked_results(
        index.search(queries_df, 10)
    ) == collect_ranked_results(unpruned_index.search(queries_df, 10))


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (2, [-1.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors, start=10), *valid_rows, (None, [9.0, 9.0])]
    )
    results = collect_ranked_results(
        HammingIndex.build(embeddings_df).search(embeddings_df)
    )
    assert set(results) == {0, 1, 2, 3}
    assert [(row["vec_id"], row["score"]) for row in results[0]] == [
        (1, 2.0),
        (3, 2.0),
        (2, -1.0),
    ]


@pytest.mark.parametrize("pairs", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, pairs):
    embeddings_df = make_embeddings_df(spark, pairs)
    assert rows(HammingIndex.build(embeddings_df).search(embeddings_df)) == []


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, sample_dir):
    vectors = {
        r["vec_id"]: np.array(r["embedding"])
        for r in read_table(sample_dir, "embeddings")
    }
    results = collect_ranked_results(queries.nearest_embeddings(spark, sample_dir))
    assert set(results) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert compute_recall_at_k(results, vectors, 20) >= 0.9
