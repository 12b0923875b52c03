"""Exact nearest-neighbour search between two tables, without comparing all pairs.

Points are deduplicated and partitioned into cells by their nearest sampled pivot. Oversized cells
are partitioned recursively. Each query first searches its home cell (that of its nearest pivot) to
get an upper bound on the neighbour distance, and is then routed only to the cells that cannot be
pruned. Pruning uses a bounding box per cell and the bounds from Lu, Shen, Chen and Ooi, "Efficient
Processing of k Nearest Neighbor Joins using MapReduce" (VLDB 2012).

A task holds one cell and one tile of rows at a time. Only the root cell is collected and broadcast:
its pivots or, for a small table, its points. Partitioning is not worth the cost for a small query
set, which can instead be broadcast and answered in a single scan of the points.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lipomix.operators import distances
from lipomix.operators.joins import join_on, lookup
from lipomix.operators.ranking import top_per_group
from lipomix.operators.sizing import repartition_if_small, task_count
from lipomix.operators.slack import Accuracy
from lipomix.session import map_concurrently
from lipomix.sources import files
from lipomix.sources.scratch import materialize

_SPARSE_TYPE = "array<struct<axis: bigint, value: double>>"
_VECTOR_TYPE = f"struct<dense: array<double>, sparse: {_SPARSE_TYPE}>"

# Sentinel search radii that route a query to its home cell only, or to every cell.
_HOME_ONLY, _UNLIMITED = -1.0, 1e150

_INDEX_FILE = "index.json"


@dataclass(frozen=True)
class CellSizes:
    """Size thresholds for partitioning points and queries. These never affect exact results."""

    typical_points: int = 2048
    max_points: int = 32_768
    min_pivots: int = 32
    max_pivots: int = 2048
    tile_rows: int = 4096
    few_queries: int = 16_384

    def are_few(self, queries: DataFrame) -> bool:
        return queries.limit(self.few_queries + 1).count() <= self.few_queries


def as_vector(dense: Column, sparse: Column | None = None) -> Column:
    """Build the ``vector`` column for a point or query.

    ``dense`` is an array of the doubles that all rows have. ``sparse`` lists extra coordinates as
    ``struct<axis, value>``. Axes must be unique and non-negative; omitted axes are 0.
    """
    entries = (array() if sparse is None else sparse).cast(_SPARSE_TYPE)
    return struct(dense.alias("dense"), entries.alias("sparse")).alias("vector")


def nearest_points(
    queries: DataFrame,
    points: DataFrame,
    slack: float | Accuracy = 1.0,
    sizes: CellSizes = CellSizes(),
) -> DataFrame:
    """Return each query's ``id`` with its nearest point's ``distance`` and ``label``, or nulls."""
    return PointIndex(points, 1, sizes, slack).nearest(queries)


class PointIndex:
    """Index for finding the ``k`` nearest distinct labels in ``points`` (``label``, ``vector``).

    Distances are Euclidean. A label with several points uses the nearest of them, and ties are
    broken by the smaller label.

    A ``slack`` above 1 makes single-neighbour search approximate, using the same rule at any data
    size. Each query is then routed in one pass to its nearest pivot's cell and to any cell that may
    contain a point ``slack`` times closer than that pivot. Reported distances remain exact.
    Given an :class:`Accuracy` instead, each search finds the largest slack that meets it.

    For exact single-neighbour search, ``on_demand`` defers partitioning the points until a search
    has more than ``sizes.few_queries`` queries.
    """

    def __init__(
        self,
        points: DataFrame,
        k: int = 1,
        sizes: CellSizes = CellSizes(),
        slack: float | Accuracy = 1.0,
        on_demand: bool = False,
    ):
        self._configure(k, sizes, slack)
        self._cells: list[DataFrame] = []
        self._points = materialize(self._merge_equal(points))
        self._n_points = self._points.count()
        defer_partitioning = on_demand and k == 1 and slack == 1
        if not defer_partitioning and self._n_points > (
            sizes.max_points if slack == 1 else 0
        ):
            self._points = self._divide(self._points)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, slack: float | Accuracy = 1.0
    ) -> "PointIndex":
        """Load a saved index. An unpartitioned index is searched exactly, regardless of slack."""
        metadata = json.loads(files.read_text(spark, f"{path}/{_INDEX_FILE}"))
        index = cls.__new__(cls)
        index._configure(metadata["k"], CellSizes(**metadata["sizes"]), slack)
        index._n_points = metadata["n_points"]
        index._points, *index._cells = (
            spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in metadata["tables"].items()
        )
        return index

    def save(self, path: str) -> None:
        """Write the points and each level's cells, so later jobs need not rebuild the index."""
        spark = self._points.sparkSession
        tables = {"points": self._points} | {
            f"level-{n}": df for n, df in enumerate(self._cells)
        }
        map_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{path}/{name}"), tables
        )
        metadata = {
            "k": self._k,
            "sizes": asdict(self._sizes),
            "n_points": self._n_points,
        }
        metadata["tables"] = {
            name: table.schema.toDDL() for name, table in tables.items()
        }
        files.write_text(spark, f"{path}/{_INDEX_FILE}", json.dumps(metadata))

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``id`` and ``nearest``, sorted by distance, for queries (``id``, ``vector``)."""
        if self._awaits_division and not self._sizes.are_few(queries):
            self._points = self._divide(self._points)
        slack = self._slack
        if isinstance(slack, Accuracy):
            slack = (
                slack.greatest_slack(self.try_slacks(queries, slack))
                if self._cells
                else 1
            )
        slack_col = lit(slack if slack > 1 else None).cast("double")
        return self._search(
            queries.withColumn("slack", slack_col), home_first=slack == 1
        )

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return each query's ``id`` with its neighbours' ``distance`` and ``label``, or nulls."""
        # A large index reads the queries several times, and a small one only once.
        queries = queries if self._is_small else materialize(queries)
        return self.search(queries).selectExpr("id", "inline_outer(nearest)")

    def search_each(
        self, df: DataFrame, key_cols: Sequence[str], vectors_col: str
    ) -> DataFrame:
        """Add ``nearest``, one neighbour list per element of the array column ``vectors_col``."""
        if not self._n_points:
            empty_lists = f"transform({vectors_col}, v -> CAST(array() AS {self._neighbours_type}))"
            return df.withColumn("nearest", expr(empty_lists))
        if self._is_small:
            nested_type = f"array<{self._neighbours_type}>"
            nearest_udf = self._among_few(distances.nested_neighbour_lists, nested_type)
            return df.withColumn("nearest", nearest_udf(vectors_col))

        queries = df.select(*key_cols, posexplode(vectors_col).alias("pos", "vector"))
        neighbours = (
            self.search(queries.select(struct(*key_cols, "pos").alias("id"), "vector"))
            .select("id.*", "nearest")
            .groupBy(*key_cols)
            .agg(
                expr(
                    "sort_array(collect_list(struct(pos, nearest))).nearest AS nearest"
                )
            )
        )
        return join_on(df, neighbours, key_cols, "left")

    def try_slacks(self, queries: DataFrame, target: Accuracy) -> DataFrame:
        """Return the ``distance`` found at each ``slack`` for a query sample, using one search."""
        trials = target.trials(queries).withColumn("id", struct("id", "slack"))
        neighbours = self._search(materialize(trials), home_first=False)
        return neighbours.selectExpr("id.*", "get(nearest, 0).distance AS distance")

    def _configure(self, k: int, sizes: CellSizes, slack: float | Accuracy) -> None:
        if slack != 1 and (k > 1 or not isinstance(slack, Accuracy) and slack < 1):
            raise ValueError(
                "The slack is a factor of at least 1, and 1 for several neighbours"
            )
        self._k, self._sizes, self._slack = k, sizes, slack

    @property
    def _awaits_division(self) -> bool:
        return not self._cells and self._n_points > self._sizes.max_points

    @property
    def _is_small(self) -> bool:
        return not self._cells and not self._awaits_division

    @cached_property
    def _label_type(self) -> str:
        return self._points.schema["label"].dataType.simpleString()

    @property
    def _neighbours_type(self) -> str:
        return f"array<struct<distance: double, label: {self._label_type}>>"

    @cached_property
    def _top_cell(self) -> Broadcast:
        return _broadcast(self._cells[0] if self._cells else self._points)

    def _search(self, queries: DataFrame, home_first: bool) -> DataFrame:
        if self._is_small:
            nearest_udf = self._among_few(
                distances.neighbour_lists, self._neighbours_type
            )
            return queries.select("id", nearest_udf("vector").alias("nearest"))

        id_field = f"id {queries.schema['id'].dataType.simpleString()}"
        hit_schema = f"{id_field}, distance double, label {self._label_type}"
        if self._awaits_division:
            return self._nearest_hits(self._scan(queries, hit_schema))

        query_schema = f"{id_field}, vector {_VECTOR_TYPE}, slack double, reach double"
        bounded = queries.withColumn("reach", lit(_UNLIMITED))
        if home_first:
            home_cells = self._descend(
                queries.withColumn("reach", lit(_HOME_ONLY)), query_schema
            )
            compute_radius = partial(
                distances.measure_reach, k=self._k, unlimited=_UNLIMITED
            )
            bounded = self._per_cell(
                home_cells, self._points, compute_radius, query_schema
            )
        candidates = self._descend(bounded, query_schema)
        find_hits = partial(distances.find_hits, k=self._k)
        return self._nearest_hits(
            self._per_cell(candidates, self._points, find_hits, hit_schema)
        )

    def _scan(self, queries: DataFrame, hit_schema: str) -> DataFrame:
        """Broadcast the queries and search all points in a single scan."""
        broadcast_queries = _broadcast(queries.select("id", "vector"))
        unlimited = _UNLIMITED

        def scan_partition(batches):
            if len(broadcast_queries.value):
                yield from distances.scan_nearest_points(
                    batches, broadcast_queries.value, unlimited
                )

        return repartition_if_small(self._points, "label").mapInArrow(
            scan_partition, hit_schema
        )

    def _nearest_hits(self, hits: DataFrame) -> DataFrame:
        if self._k > 1:
            hits = hits.groupBy("id", "label").agg(F.min("distance").alias("distance"))
        return (
            top_per_group(hits, "id", ["distance", "label"], self._k)
            .groupBy("id")
            .agg(expr("sort_array(collect_list(struct(distance, label))) AS nearest"))
        )

    def _among_few(self, search_fn: Callable, result_type: str) -> Callable:
        """Return a column function that searches the broadcast points without a shuffle."""
        if not self._n_points:
            return lambda _: array().cast(result_type)
        points, k = self._top_cell, self._k

        def nearest(vectors: pa.Array) -> pa.Array:
            return search_fn(vectors, points.value, k)

        return arrow_udf(nearest, result_type)

    def _merge_equal(self, points: DataFrame) -> DataFrame:
        """Deduplicate points to the ``k`` smallest labels per vector; no others can be returned."""
        if self._k == 1:
            return points.groupBy("vector").agg(F.min("label").alias("label"))
        distinct = points.select("vector", "label").distinct()
        return top_per_group(distinct, "vector", ["label"], self._k).drop("rank_no")

    def _divide(self, points: DataFrame) -> DataFrame:
        """Build the pivot hierarchy and return the points with their ``cell`` at each level."""
        assigned_schema = f"label {self._label_type}, vector {_VECTOR_TYPE}, cell string, offset double"
        points_to_split = points.withColumns(
            {"cell": lit(""), "size": lit(self._n_points)}
        )
        assignments = []
        while True:
            pivots = materialize(self._sample_pivots(points_to_split))
            anchors = pivots if self._cells else _broadcast(pivots)
            assigned = materialize(
                self._per_cell(
                    points_to_split, anchors, distances.place_points, assigned_schema
                )
            )
            cells = self._describe(pivots, assigned)
            all_leaves = cells.where("NOT is_leaf").isEmpty()
            if not all_leaves:
                cells, assigned = self._break_up_hubs(pivots, assigned, cells)
                all_leaves = cells.where("NOT is_leaf").isEmpty()
            self._cells.append(cells)
            assignments.append(assigned.drop("offset"))
            if all_leaves:
                return reduce(DataFrame.unionByName, assignments)

            oversized_cells = cells.where("NOT is_leaf").selectExpr(
                "label AS cell", "size"
            )
            with_cell_size = lookup(
                assignments[-1], oversized_cells, "cell", spread_by="vector"
            )
            points_to_split = with_cell_size.where("size IS NOT NULL")

    def _describe(self, pivots: DataFrame, assigned: DataFrame) -> DataFrame:
        is_leaf = (col("size") <= self._sizes.max_points).alias("is_leaf")
        return materialize(
            pivots.join(_compute_cell_bounds(assigned), "label").select("*", is_leaf)
        )

    def _break_up_hubs(
        self, pivots: DataFrame, assigned: DataFrame, cells: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Hash-partition cells holding most of their parent's points into parts sharing a pivot.

        When points share no axes, one pivot is nearest to almost all of them, so resampling pivots
        would not reduce the skew. Hashing ensures that every level at least halves the cell size.
        """
        n_parts = f"least(ceil(size / {self._sizes.typical_points}), {self._sizes.max_pivots})"
        skewed_cells = cells.where("NOT is_leaf AND size > parent_size / 2")
        if skewed_cells.isEmpty():
            return cells, assigned
        part_counts = skewed_cells.selectExpr("label", f"{n_parts} AS n_parts")
        part_id = pmod(xxhash64("cell", "label", "vector"), "n_parts")
        assigned = materialize(
            lookup(
                assigned,
                part_counts.withColumnRenamed("label", "cell"),
                "cell",
                spread_by="vector",
            )
            .withColumn("cell", concat_ws("#", "cell", part_id))
            .drop("n_parts")
        )
        pivots = (
            join_on(pivots, part_counts, ["label"], "left")
            .withColumn("part", expr("explode_outer(sequence(0L, n_parts - 1))"))
            .withColumn("label", concat_ws("#", "label", "part"))
        )
        return self._describe(pivots, assigned), assigned

    def _sample_pivots(self, points_to_split: DataFrame) -> DataFrame:
        """Sample pivots for each cell being split; a pivot's ``label`` identifies its new cell."""
        sizes = self._sizes
        ideal_count = f"size / {sizes.typical_points}"
        n_pivots = (
            f"least(greatest({ideal_count}, {sizes.min_pivots}), {sizes.max_pivots})"
        )
        pivot_number = row_number().over(Window.partitionBy("cell").orderBy("vector"))
        return points_to_split.where(
            f"pmod(xxhash64(cell, vector), size) < {n_pivots}"
        ).select(
            "cell",
            concat_ws("/", "cell", pivot_number).alias("label"),
            "vector",
            col("size").alias("parent_size"),
        )

    def _descend(self, queries: DataFrame, query_schema: str) -> DataFrame:
        """Return one row per query and leaf ``cell`` within its search radius."""
        candidates = []
        query_cols = ("id", "vector", "slack", "reach")
        routed_schema = f"{query_schema}, leaves array<string>, inner array<string>"
        for pivots in (self._top_cell, *self._cells[1:]):
            routed = self._per_cell(
                queries, pivots, distances.choose_cells, routed_schema
            )
            routed = materialize(routed)
            candidates.append(
                routed.select(*query_cols, explode("leaves").alias("cell"))
            )
            queries = routed.select(*query_cols, explode("inner").alias("cell"))
        return reduce(DataFrame.unionByName, candidates)

    def _per_cell(
        self,
        df: DataFrame,
        anchors: Broadcast | DataFrame,
        function: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply ``function`` to the rows of each cell together with that cell's anchors.

        The rows of a hot cell are salted into tiles, and its anchors are replicated to each tile.
        """
        if isinstance(anchors, Broadcast):

            def process_batches(batches):
                for batch in batches:
                    yield from function(pa.table(batch), anchors.value).to_batches()

            return df.mapInArrow(process_batches, schema)

        n_tiles = ceil(count("*") / self._sizes.tile_rows).alias("n_tiles")
        tile_counts = materialize(df.groupBy("cell").agg(n_tiles))
        salted = df.withColumn("salt", xxhash64(*df.columns))
        tiled_rows = lookup(salted, tile_counts, "cell", spread_by="salt").selectExpr(
            *df.columns, "pmod(salt, n_tiles) AS tile"
        )
        tiled_anchors = join_on(anchors, tile_counts, ["cell"], "inner").selectExpr(
            "* EXCEPT (n_tiles)", "explode(sequence(0L, n_tiles - 1)) AS tile"
        )

        left, right = (
            side.repartition(task_count(df, anchors), "cell", "tile").groupBy(
                "cell", "tile"
            )
            for side in (tiled_rows, tiled_anchors)
        )
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        return left.cogroup(right).applyInArrow(
            lambda tile, cell: function(tile, cell) if len(tile) else empty_table,
            schema,
        )


def _compute_cell_bounds(assigned: DataFrame) -> DataFrame:
    """Compute each cell's ``size``, ``radius`` and bounding ``box``, keyed by ``label``."""
    sparse_dim = f"size(vector.dense) + int(entry.axis % {distances.SPARSE_LIMITS})"
    dense = assigned.selectExpr(
        "cell", "offset", "posexplode(vector.dense) AS (side, value)"
    )
    sparse = assigned.withColumn("entry", explode("vector.sparse"))
    return (
        dense.union(sparse.selectExpr("cell", "offset", sparse_dim, "entry.value"))
        .groupBy("cell", "side")
        .agg(
            count("*").alias("n"),
            F.max("offset").alias("radius"),
            struct("side", F.min("value"), F.max("value")).alias("range"),
        )
        .groupBy(col("cell").alias("label"))
        .agg(
            min_by("n", "side").alias("size"),
            F.max("radius").alias("radius"),
            collect_list("range").alias("box"),
        )
    )


def _broadcast(df: DataFrame) -> Broadcast:
    """Broadcast ``df`` as an Arrow table. Callers check its size against :class:`CellSizes`."""
    return df.sparkSession.sparkContext.broadcast(df.toArrow().combine_chunks())
