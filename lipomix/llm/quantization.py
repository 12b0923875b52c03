"""Product quantisation: encode each embedding as one byte per subvector.

Vectors are scaled to integers and split into subvectors ("parts"). One codebook per subspace is
trained on all rows with Lloyd's algorithm. Integer sums are exact in any order, so the result is
independent of partitioning and task retries. Each block of rows is indexed once with cover trees.
Each iteration reads the trees and shuffles only per-centroid sums, so vectors are never shuffled.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, isnotnull, struct, when
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from lipomix.llm.arrays import binary_array, byte_view, list_array, list_view
from lipomix.llm.cover_tree import CoverTree
from lipomix.llm.staging import LARGE_ROW_PARQUET_OPTIONS, stage
from lipomix.sources import files

N_PARTS = 8
N_ENTRIES = 16
N_ROUNDS = 6
SCALE = 4096
# Number of vector components per block. Each block is indexed by its own set of cover trees.
BLOCK_VALUES = 1 << 19

_FINITE_EMBEDDING_PREDICATE = (
    "forall(embedding, x -> (abs(x) < double('Infinity')) IS TRUE)"
)
_CODEBOOKS_FILE = "codebooks.json"


@dataclass(frozen=True, eq=False)
class ProductQuantizer:
    """Product quantiser whose ``codebooks[part, entry]`` is a centroid in units of 1 / ``scale``."""

    codebooks: np.ndarray
    scale: int = SCALE

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ProductQuantizer":
        payload = json.loads(files.read_text(spark, f"{folder}/{_CODEBOOKS_FILE}"))
        return cls(
            np.array(payload["components"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        components = self.codebooks.ravel().tolist()
        payload = {
            "scale": self.scale,
            "shape": self.codebooks.shape,
            "components": components,
        }
        files.write_text(spark, f"{folder}/{_CODEBOOKS_FILE}", json.dumps(payload))

    def encode(self, embeddings: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
        """Encode new vectors, with the same output schema and rules as :func:`compress`."""
        n_parts, n_centroids, subvector_dim = self.codebooks.shape
        valid_embeddings = embeddings.filter(_FINITE_EMBEDDING_PREDICATE)
        if (
            not n_centroids
            or _subvector_dimension(valid_embeddings, n_parts, self.scale)
            > subvector_dim
        ):
            raise ValueError(
                "The codebooks were not learned from vectors of this length."
            )
        return self._codes(
            _build_cover_tree_index(
                valid_embeddings, carried, n_parts, subvector_dim, self.scale
            )
        )

    def decode(self, code: Column | str = "code") -> Column:
        """Reconstruct a vector from its code, padded to whole subvectors. Null codes return null."""
        centroids = self.codebooks / self.scale
        n_parts, _, subvector_dim = centroids.shape

        @arrow_udf("array<double>")
        def reconstruct_vectors(codes: pa.Array) -> pa.Array:
            centroid_ids, offsets = byte_view(codes.fill_null(b""))
            subvectors = centroids[np.arange(len(centroid_ids)) % n_parts, centroid_ids]
            return list_array(subvectors.ravel(), offsets * subvector_dim)

        return when(isnotnull(code), reconstruct_vectors(code))

    def _improved(self, blocks: DataFrame) -> "ProductQuantizer":
        """Run one Lloyd iteration, moving each non-empty cluster's centroid to its floored mean."""
        codebooks = self.codebooks.copy()
        n_parts, n_centroids, subvector_dim = codebooks.shape

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((n_parts, n_centroids, 1 + subvector_dim), np.int64)
            for trees in (trees for batch in batches for trees in batch["trees"]):
                for part, tree in enumerate(_deserialize_trees(trees)):
                    totals[part] += np.column_stack(tree.totals(codebooks[part]))
            yield pa.record_batch(
                {"place": np.arange(totals.size), "total": totals.ravel()}
            )

        aggregated = blocks.select("trees").mapInArrow(
            compute_partial_sums, "place long, total long"
        )
        aggregated = (
            aggregated.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        )
        totals = (
            aggregated.sort_by("place")["total"]
            .to_numpy()
            .reshape(n_parts, n_centroids, -1)
        )
        counts, sums = totals[..., :1], totals[..., 1:]
        means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
        return ProductQuantizer(means, self.scale)

    def _codes(self, blocks: DataFrame) -> DataFrame:
        codebooks = self.codebooks

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, trees in zip(batch["rows"], batch["trees"], strict=True):
                    nearest = map(
                        CoverTree.nearest, _deserialize_trees(trees), codebooks
                    )
                    centroid_ids, errors = map(
                        np.column_stack, zip(*nearest, strict=True)
                    )
                    offsets = np.arange(len(centroid_ids) + 1) * len(codebooks)
                    codes = binary_array(centroid_ids.astype(np.uint8).ravel(), offsets)
                    encoded = pa.RecordBatch.from_struct_array(
                        rows.values
                    ).append_column("code", codes)
                    yield encoded.append_column("error", pa.array(errors.sum(axis=1)))

        added_fields = StructField("code", BinaryType()), StructField(
            "error", LongType()
        )
        row_schema = blocks.schema["rows"].dataType.elementType
        return blocks.mapInArrow(
            encode_partition, StructType([*row_schema, *added_fields])
        )


def compress(
    embeddings: DataFrame,
    n_parts: int = N_PARTS,
    n_centroids: int = N_ENTRIES,
    max_iterations: int = N_ROUNDS,
    scale: int = SCALE,
    carried: Sequence[str] = (),
) -> tuple[ProductQuantizer, DataFrame]:
    """Train codebooks on all (``vec_id``, ``embedding``) rows and encode those rows.

    Each component x is converted to floor(``scale`` * x). Codebooks are initialised from the
    vectors with the smallest ids. The output has ``vec_id``, the ``carried`` passthrough columns,
    ``code`` (one byte per subvector) and ``error`` (the sum of squared distances between the
    subvectors and their centroids).

    Null vectors and vectors with a null or non-finite component are dropped. Vectors are
    zero-padded to the maximum length, rounded up to a multiple of ``n_parts``. Distance ties go to
    the first centroid. Duplicate rows are all counted. During initialisation, rows with equal ids
    are ordered by vector and null ids sort last. With fewer rows than ``n_centroids`` there is one
    centroid per row, and empty input returns no rows. Other columns are ignored. Components large
    enough to overflow a 64-bit error raise ``ValueError``.
    """
    if not (
        n_parts > 0 and 0 < n_centroids <= 256 and max_iterations >= 0 and scale > 0
    ):
        raise ValueError(
            "Codes need at least one part, 1 to 256 entries and a positive scale."
        )
    valid_embeddings = embeddings.filter(_FINITE_EMBEDDING_PREDICATE)
    subvector_dim = _subvector_dimension(valid_embeddings, n_parts, scale)
    seed_rows = valid_embeddings.orderBy(asc_nulls_last("vec_id"), "embedding").limit(
        n_centroids
    )
    initial_centroids = _parts(
        seed_rows.select("embedding").toArrow()["embedding"],
        n_parts,
        subvector_dim,
        scale,
    )
    quantizer = ProductQuantizer(initial_centroids, scale)
    blocks = stage(
        _build_cover_tree_index(
            valid_embeddings, carried, n_parts, subvector_dim, scale
        ),
        options=LARGE_ROW_PARQUET_OPTIONS,
    )
    for _ in range(max_iterations if initial_centroids.size else 0):
        previous = quantizer
        quantizer = quantizer._improved(blocks)
        if np.array_equal(previous.codebooks, quantizer.codebooks):
            break
    return quantizer, quantizer._codes(blocks)


def _subvector_dimension(embeddings: DataFrame, n_parts: int, scale: int) -> int:
    max_length, max_magnitude = embeddings.selectExpr(
        "greatest(max(size(embedding)), 1)",
        "double(greatest(max(array_max(embedding)), -min(array_min(embedding)), 0))",
    ).first()
    if 2 * (scale * max_magnitude + 1) >= math.sqrt(2**63 / max_length):
        raise ValueError(
            f"A component of {max_magnitude} is too large for a scale of {scale}."
        )
    return math.ceil(max_length / n_parts)


def _parts(
    vectors: pa.Array, n_parts: int, subvector_dim: int, scale: int
) -> np.ndarray:
    """Split vectors into zero-padded integer subvectors, indexed by (part, row, component)."""
    values, offsets = list_view(vectors)
    padded = np.zeros((len(vectors), n_parts * subvector_dim), np.int64)
    has_value = np.arange(n_parts * subvector_dim) < np.diff(offsets)[:, None]
    padded[has_value] = np.floor(values.astype(np.float64) * scale)
    return padded.reshape(len(vectors), n_parts, subvector_dim).swapaxes(0, 1).copy()


def _build_cover_tree_index(
    embeddings: DataFrame,
    carried: Sequence[str],
    n_parts: int,
    subvector_dim: int,
    scale: int,
) -> DataFrame:
    """Return one row per block of vectors, with its ``rows`` and ``trees`` (one per subspace)."""
    rows_per_block = max(BLOCK_VALUES // (n_parts * subvector_dim), 1)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_block):
                block = batch.slice(start, rows_per_block)
                subvectors = _parts(block["embedding"], n_parts, subvector_dim, scale)
                trees = pa.array(
                    [[CoverTree.build(points).to_bytes() for points in subvectors]]
                )
                rows = list_array(block["row"], np.array([0, len(block)]))
                yield pa.record_batch({"rows": rows, "trees": trees})

    packed = embeddings.select(struct("vec_id", *carried).alias("row"), "embedding")
    schema = StructType().add(
        "rows", ArrayType(packed.schema["row"].dataType.toNullable())
    )
    return packed.mapInArrow(build_blocks, schema.add("trees", ArrayType(BinaryType())))


def _deserialize_trees(trees: pa.ListScalar) -> Iterator[CoverTree]:
    return (CoverTree.from_bytes(tree.as_py()) for tree in trees)
