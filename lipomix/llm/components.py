"""Connected components over a graph of linked documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, greatest, least, struct

from lipomix.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the smallest id reachable through ``links``.

    ``links`` is an edge list with two id columns. Each component's root (smallest id) gets no row.

    Each iteration hooks every vertex to its smallest neighbour, applies pointer jumping, and moves
    the remaining edges to the hooks (Liu and Tarjan, 2019). Path lengths halve per iteration and
    the edge count never grows. The only aggregate is a minimum, so components can be of any size.
    """
    src_col, dst_col = links.columns
    edges = stage(
        links.select(
            greatest(src_col, dst_col).alias("child"),
            least(src_col, dst_col).alias("parent"),
        )
        .filter("child <> parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        hooks = stage(edges.groupBy("child").agg(F.min("parent").alias("hook")))
        hooked = edges.join(hooks, "child").join(
            hooks.toDF("parent", "beyond"), "parent", "left"
        )
        source = expr("if(parent = hook, child, hook)")
        target = coalesce("beyond", "parent")
        new_edges = hooked.select(greatest(source, target), least(source, target))
        edges = stage(
            new_edges.toDF("child", "parent").filter("child <> parent").distinct()
        )
    return edges.toDF("doc_id", "component_id")


def filter_minority_labels(entries: DataFrame, key: str) -> DataFrame:
    """Return the entries whose ``label`` is not the most frequent one for their ``key``.

    Documents with the same label are already connected. Within a key, any edge that merges two
    components has a minority-label endpoint, so a large component needs no self-join.
    """
    majority_labels = (
        entries.groupBy(key, "label")
        .count()
        .groupBy(key)
        .agg(
            F.max(struct("count", "label")).label.alias("majority"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    return (
        entries.join(stage(majority_labels), key)
        .filter("label <> majority")
        .drop("majority")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr("stack(2, child, 1, parent, 0) AS (id, as_child)")
    degrees = endpoints.groupBy("id").agg(
        F.max("as_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").count() == 0
