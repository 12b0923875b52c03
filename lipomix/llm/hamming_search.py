"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Iterative quantisation (ITQ) learns a rotation that minimises the error of encoding a vector by the
signs of its coordinates (Gong and Lazebnik, 2011), which gives a 64-bit code. The index is sharded,
and each shard splits its codes into substrings with one lookup table per substring. A code within a
Hamming radius of the query is within a fraction of that radius in at least one substring, so
probing the tables finds all such codes (Norouzi, Punjani and Fleet, 2012). The candidates are then
reranked by exact inner product.

Vectors with similar codes are assigned to the same cell. To route a query to cells, it first probes
tables of all distinct codes, which are partitioned by substring value. This step shuffles only ids
and codes; query vectors are then sent only to the cells with a match. If a sample shows that
queries need most cells anyway, they are replicated to all cells. Both strategies return the same
rows.

Vectors that are null, zero or contain a null or non-finite value are dropped, as are rows with a
null id. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
Other columns are ignored, and searching an empty table returns no rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from lipomix.llm.arrays import (
    list_view,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)
from lipomix.llm.documents import deduplicate_by_key
from lipomix.llm.staging import stage

CODE_BITS = 64
# Maximum sample sizes for fitting the rotation and the radius. All rows are still indexed.
ROTATION_SAMPLE = 4096
RADIUS_SAMPLE = 256
TARGET_RECALL = 0.97
# Upper bounds on the average amount of data per task. These do not affect the result.
SHARD_NUMBERS = 1 << 22
PARTITION_CODES = 1 << 20
BLOCK_QUERIES = 4096

# Relative tolerance when shortlisting the top candidates with a matrix product.
_ROUNDING = 1e-12
_ROTATION_PASSES = 30
_SMALLEST_SHARD = 1024


@dataclass(frozen=True, eq=False)
class Quantizer:
    """Encodes vectors as binary codes; a larger inner product gives more matching bits.

    Indexed vectors are divided by the maximum norm, ``longest``, and lifted onto the unit sphere
    with an extra coordinate, which is 0 for queries. This reduces maximum inner product search to
    nearest neighbour search by angle.
    """

    longest: float
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float) -> "Quantizer":
        points = _lift_to_unit_sphere(sample / max_norm)
        centre = points.mean(axis=0)
        axes = np.linalg.svd(points - centre, full_matrices=False).Vh[:CODE_BITS].T
        reduced = (points - centre) @ axes
        rotation = _nearest_rotation(
            np.random.default_rng(0).normal(size=(len(axes.T), CODE_BITS))
        )
        for _ in range(_ROTATION_PASSES):
            rotation = _nearest_rotation(reduced.T @ np.sign(reduced @ rotation))
        return cls(max_norm, centre, axes @ rotation)

    @property
    def dimension(self) -> int:
        return len(self.centre) - 1

    def codes(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        scale = (
            np.linalg.norm(vectors, axis=1, keepdims=True)
            if as_queries
            else self.longest
        )
        points = _lift_to_unit_sphere(vectors / np.maximum(scale, np.finfo(float).tiny))
        return (
            np.packbits((points - self.centre) @ self.projection > 0, axis=1)
            .view("<i8")
            .ravel()
        )


@dataclass(frozen=True, eq=False)
class HammingIndex:
    """An index of all valid ``rows``, with their code and cell, and the Hamming search ``radius``.

    ``cell_gaps`` holds the distance from each sampled query to each cell's nearest sampled code.
    """

    rows: DataFrame
    n_rows: int
    quantizer: Quantizer
    radius: int
    cell_gaps: np.ndarray

    @classmethod
    def build(
        cls, embeddings: DataFrame, k: int = 20, target_recall: float = TARGET_RECALL
    ) -> "HammingIndex":
        """Build an index from the ``vec_id`` and ``embedding`` columns.

        The radius is the smallest that reaches ``target_recall`` on a sample of rows, whose true
        ``k`` nearest neighbours are found by exhaustive search. Less clustered vectors need a
        larger radius.
        """
        vectors = _clean_embeddings(embeddings)
        norm = expr("sqrt(aggregate(embedding, 0D, (total, x) -> total + x * x))")
        n_rows, dimension, max_norm = vectors.agg(
            count("*"), F.max(size("embedding")), F.max(norm)
        ).first()
        if not n_rows:
            quantizer = Quantizer.fit(np.ones((1, 1)), 1.0)
            empty_df = _with_codes(vectors, quantizer, False).withColumn("cell", lit(0))
            return cls(empty_df, 0, quantizer, CODE_BITS, np.zeros((1, 1)))

        sample_table = _sample(vectors, n_rows, ROTATION_SAMPLE).toArrow()
        sample = _to_padded_matrix(sample_table["embedding"], dimension)
        quantizer = Quantizer.fit(sample, max_norm or 1.0)
        codes = quantizer.codes(sample, False)
        query_codes = quantizer.codes(sample[:RADIUS_SAMPLE], True)
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        min_cells_for_memory = math.ceil(n_rows * dimension / SHARD_NUMBERS)
        n_cells = max(min_cells_for_memory, min(parallelism, n_rows // _SMALLEST_SHARD))
        pivots = np.array(list(dict.fromkeys(codes))[:n_cells])
        distances = _hamming_distances(query_codes, codes)
        cells = _cells(codes, pivots)
        cell_distances = np.column_stack(
            [distances[:, cells == n].min(axis=1) for n in range(len(pivots))]
        )

        @arrow_udf("long")
        def assign_cells(batch_codes: pa.Array) -> pa.Array:
            return pa.array(_cells(batch_codes.to_numpy(), pivots))

        rows = stage(
            _with_codes(vectors, quantizer, False).withColumn(
                "cell", assign_cells("code")
            )
        )
        index = cls(rows, n_rows, quantizer, CODE_BITS, cell_distances)
        sample_queries = stage(
            _with_codes(_sample(vectors, n_rows, RADIUS_SAMPLE), quantizer, True)
        )
        ground_truth = index._nearest_within(sample_queries, k, CODE_BITS)
        required_radius = expr(
            f"percentile_disc({target_recall}) WITHIN GROUP (ORDER BY distance)"
        )
        radius = ground_truth.agg(coalesce(required_radius, lit(CODE_BITS))).first()[0]
        return replace(index, radius=int(radius))

    def search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The row with the query's own id is excluded. Ties go to the smaller id. Queries with fewer
        than ``k`` candidates are retried with a growing radius, up to one that covers all rows.
        """
        pending = stage(_with_codes(_clean_embeddings(queries), self.quantizer, True))
        radius = self.radius
        radius_step = 4
        results = None
        while True:
            matches = stage(self._nearest_within(pending, k, radius).drop("distance"))
            if radius < CODE_BITS:
                completed_ids = matches.filter(col("rank") == k).select("query_id")
                matches = matches.join(completed_ids, "query_id", "left_semi")
                pending = stage(
                    pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
                )
            results = matches if results is None else results.union(matches)
            if radius >= CODE_BITS or pending.isEmpty():
                return results
            radius = min(radius + radius_step, CODE_BITS)
            radius_step = 4 * radius_step

    def recall(self, queries: DataFrame, k: int = 20) -> float:
        """Return the fraction of the true ``k`` nearest neighbours that :meth:`search` finds."""
        ground_truth = replace(self, radius=CODE_BITS).search(queries, k)
        missed = ground_truth.join(
            self.search(queries, k), ["query_id", "vec_id"], "left_anti"
        )
        return 1 - missed.count() / max(ground_truth.count(), 1)

    def _nearest_within(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Search the shards of each query's candidate cells and merge the per-shard top ``k``."""
        dimension = self.quantizer.dimension
        hits = _cogroup_shards_with_queries(
            self.rows,
            self._visits(queries, radius),
            max(SHARD_NUMBERS // dimension, 1),
            lambda shard, block: _search_shard(shard, block, dimension, k, radius),
            "query_id long, vec_id long, score double, distance long",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        return hits.select("query_id", rank, "vec_id", "score", "distance").filter(
            f"rank <= {k}"
        )

    def _visits(self, queries: DataFrame, radius: int) -> DataFrame:
        """Return one row per query and ``cell`` that may hold a code within ``radius`` of it."""
        if np.mean(self.cell_gaps <= radius) > 0.5:
            all_cells = sequence(lit(0).cast("long"), lit(self.cell_gaps.shape[1] - 1))
            return queries.withColumn("cell", explode(all_cells))
        codes = stage(self.rows.select("code", col("cell").alias("home")).distinct())
        return queries.join(
            stage(_find_matching_cells(codes, queries, radius)), "vec_id"
        )


class Substring(NamedTuple):
    """A ``width``-bit slice of a code starting at bit ``low``; ``number`` is its index."""

    low: int
    width: int
    number: int
    n_substrings: int

    @classmethod
    def all_for(cls, n_codes: int) -> list["Substring"]:
        n = math.ceil(CODE_BITS / min(max(n_codes.bit_length(), 4), 16))
        bounds = pairwise(CODE_BITS * i // n for i in range(n + 1))
        return [
            cls(low, high - low, number, n) for number, (low, high) in enumerate(bounds)
        ]

    def reach(self, radius: int) -> int:
        """Return this substring's probe radius, so that no code within ``radius`` is missed.

        With m substrings and radius = m * r + a, such a code is within r in one of the first a + 1
        or within r - 1 in another; otherwise it would differ in at least radius + 1 bits.
        """
        return (radius - self.number) // self.n_substrings


class SubstringTables:
    """Lookup tables of codes, one per substring. Substrings default to about log2(n) bits."""

    def __init__(self, codes: np.ndarray, substrings: list[Substring] | None = None):
        self._codes, self._tables = codes, []
        for substring in substrings or Substring.all_for(len(codes)):
            values = np.arange(1 << substring.width)
            keys = (codes >> substring.low).view(np.int64) & values[-1]
            offsets = lengths_to_offsets(np.bincount(keys, minlength=len(values)))
            flip_masks = values[np.argsort(np.bitwise_count(values), kind="stable")]
            self._tables.append((substring, np.argsort(keys), offsets, flip_masks))

    def within(self, code: int, radius: int) -> np.ndarray:
        """Return the sorted indices of the codes within Hamming distance ``radius`` of ``code``.

        The result is complete if tables were built for all substrings.
        """
        matches = [np.zeros(0, np.int64)]
        for substring, postings, offsets, flip_masks in self._tables:
            n_masks = sum(
                math.comb(substring.width, n)
                for n in range(substring.reach(radius) + 1)
            )
            keys = flip_masks[:n_masks] ^ (code >> substring.low & len(flip_masks) - 1)
            indices = postings[
                concat_ranges(offsets[keys], offsets[keys + 1] - offsets[keys])
            ]
            matches.append(
                indices[np.bitwise_count(self._codes[indices] ^ code) <= radius]
            )
        return sorted_distinct(np.concatenate(matches))


def _find_matching_cells(
    codes: DataFrame, queries: DataFrame, radius: int
) -> DataFrame:
    """Pair each query's ``vec_id`` with every ``cell`` that has a code within ``radius`` of it.

    Each substring's table is partitioned by its lowest bits. A query is routed to the partitions
    whose bits differ from its own by at most the substring's probe radius.
    """
    n_codes = codes.count()
    substrings = Substring.all_for(n_codes)
    n_bits = min(((n_codes - 1) // PARTITION_CODES).bit_length(), substrings[0].width)

    def assign_partitions(
        df: DataFrame, probe_radius: Callable[[Substring], int]
    ) -> DataFrame:
        n_flipped = np.bitwise_count(flip_masks := np.arange(2**n_bits))
        steps = [
            (sub.number << n_bits) + flip_masks[n_flipped <= probe_radius(sub)]
            for sub in substrings
        ]
        step = explode(
            from_json(lit(str(np.concatenate(steps).tolist())), "array<long>")
        )
        low = get(lit([sub.low for sub in substrings]), expr(f"int(step >> {n_bits})"))
        exploded = df.withColumn("step", step).withColumn("low", low)
        return exploded.selectExpr(
            *df.columns, f"((code >> low) & {flip_masks[-1]}) ^ step AS cell"
        )

    def probe_partition(partition: pa.Table, block: pa.Table) -> pa.Table:
        code_cells = partition["home"].to_numpy()
        matches = []
        for partition_id in block["cell"].unique().to_pylist():
            table_args = partition["code"].to_numpy().view(np.uint64), [
                substrings[partition_id >> n_bits]
            ]
            table, query_codes = (
                SubstringTables(*table_args),
                block["code"].to_numpy().view(np.uint64).tolist(),
            )
            matches = [
                np.unique(code_cells[table.within(code, radius)])
                for code in query_codes
            ]
        return pa.table(
            {
                "vec_id": block["vec_id"],
                "homes": pa.array(matches, pa.list_(pa.int64())),
            }
        )

    entries = assign_partitions(codes, lambda _: 0)
    probes = assign_partitions(
        queries.select("vec_id", "code"), lambda substring: substring.reach(radius)
    )
    matches = _cogroup_shards_with_queries(
        entries,
        probes,
        PARTITION_CODES,
        probe_partition,
        "vec_id long, homes array<long>",
    )
    return matches.select("vec_id", explode("homes").alias("cell")).distinct()


def _cogroup_shards_with_queries(
    index_rows: DataFrame,
    queries: DataFrame,
    rows_per_shard: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every pair of index shard and query block within each ``cell``."""

    def count_splits(df: DataFrame, alias: str, rows_per_split: int) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / rows_per_split).alias(alias))

    shard_counts = count_splits(index_rows, "shards", rows_per_shard)
    grid = stage(
        shard_counts.join(count_splits(queries, "blocks", BLOCK_QUERIES), "cell")
    )

    def group_by_tile(df: DataFrame, hash_col: str, replicate_col: str):
        tiles = df.join(grid, "cell").selectExpr(
            *df.columns,
            f"pmod(xxhash64({df.columns[0]}), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0L, {replicate_col}s - 1)) AS {replicate_col}",
        )
        # Re-alias the columns so that Spark treats the two sides' attributes as distinct.
        return tiles.toDF(*tiles.columns).groupBy("cell", "shard", "block")

    cogrouped = group_by_tile(index_rows, "shard", "block").cogroup(
        group_by_tile(queries, "block", "shard")
    )
    return cogrouped.applyInArrow(func, schema)


def _search_shard(
    shard: pa.Table, block: pa.Table, dimension: int, k: int, radius: int
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    codes = shard["code"].to_numpy().view(np.uint64)
    vectors = _to_padded_matrix(shard["embedding"], dimension)
    tables = SubstringTables(codes)
    query_ids = block["vec_id"].to_numpy()
    query_codes = block["code"].to_numpy().view(np.uint64)
    tolerance = _ROUNDING * np.linalg.norm(vectors, axis=1).max(initial=0)
    query_indices, match_indices, scores = [], [], []
    for query_idx, query in enumerate(_to_padded_matrix(block["embedding"], dimension)):
        candidates = tables.within(int(query_codes[query_idx]), radius)
        candidates = candidates[ids[candidates] != query_ids[query_idx]]
        if len(candidates) > k:
            approx_scores = vectors.take(candidates, axis=0) @ query
            candidates = candidates[
                approx_scores
                >= np.partition(approx_scores, -k)[-k]
                - tolerance * np.linalg.norm(query)
            ]
        # Unlike the matrix product, this gives equal vectors exactly equal scores.
        exact_scores = (vectors[candidates] * query).sum(axis=1)
        top_k = np.argsort(-exact_scores, kind="stable")[:k]
        query_indices += [query_idx] * len(top_k)
        match_indices += candidates[top_k].tolist()
        scores += exact_scores[top_k].tolist()
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "vec_id": ids[match_indices],
            "score": pa.array(scores, pa.float64()),
            "distance": np.bitwise_count(
                codes[match_indices] ^ query_codes[query_indices]
            ).astype(np.int64),
        }
    )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> abs(x) < double('infinity'))"
    )
    return deduplicate_by_key(vectors, "vec_id", "embedding")


def _sample(vectors: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Sample by id hash. The scan emits about ``2 * sample_size`` rows for any partition count."""
    hash_bucket = pmod(xxhash64("vec_id"), n_rows)
    return (
        vectors.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "vec_id")
        .limit(sample_size)
    )


def _with_codes(
    vectors: DataFrame, quantizer: Quantizer, as_queries: bool
) -> DataFrame:
    @arrow_udf("long")
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            quantizer.codes(
                _to_padded_matrix(embeddings, quantizer.dimension), as_queries
            )
        )

    return vectors.withColumn("code", encode("embedding"))


def _hamming_distances(codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count((codes[:, None] ^ other_codes).view(np.uint64))


def _cells(codes: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of each code's nearest pivot."""
    blocks = np.array_split(codes, len(codes) // 256 + 1)
    return np.concatenate(
        [_hamming_distances(block, pivots).argmin(axis=1) for block in blocks]
    )


def _to_padded_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Return one row per vector, zero-padded or truncated to ``dimension``.

    Truncation is safe because the extra coordinates would only be multiplied by zeros.
    """
    values, offsets = list_view(embeddings)
    lengths = np.minimum(np.diff(offsets), dimension)
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def _lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    residual = np.maximum(1 - np.square(points).sum(axis=1), 0)
    return np.column_stack([points, np.sqrt(residual)])


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
