"""Count Jaccard links within a cluster of similar sets without enumerating all pairs.

A cluster's *core* is the shingles present in more than half of its sets. If two sets contain h and
h' of the c core shingles, their intersection size is h + h' - c plus the number of differences from
the core that they share. The similarity test therefore decomposes into a per-set *margin* and a
weighted count of shared differences.

Two sets whose margins sum to at least 0 are guaranteed to link, and these links are counted from a
histogram of margins. This handles a cluster of near-duplicates in linear time. Only sets with a
negative margin need more work: they are compared with their remaining candidates in blocks, using
only their differences from the core.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    collect_list,
    desc,
    explode,
    expr,
)

from lipomix.llm.arrays import list_view, offsets_to_segment_ids, concat_ranges
from lipomix.llm.staging import stage

# Upper bounds on the average block size. Neither affects the result.
BLOCK_SETS = 4096
BLOCK_DIFFERENCES = 1 << 20


def count_links_within_clusters(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return partial counts ``n`` that sum, per ``doc_id``, to the copies of other linked sets.

    ``members`` has one row per distinct set, with ``doc_id``, ``shingles``, ``copies``, ``crowd``
    (the cluster id) and ``n_sets`` (the cluster size).
    """
    diffs = stage(_diff_against_cores(stage(members), threshold))
    return _count_guaranteed_links(diffs).union(
        _count_links_from_diffs(diffs, threshold)
    )


def _diff_against_cores(members: DataFrame, threshold: Fraction) -> DataFrame:
    a, b = threshold.as_integer_ratio()
    cores = (
        members.select("crowd", "n_sets", explode("shingles").alias("shingle"))
        .groupBy("crowd", "n_sets", "shingle")
        .count()
        .filter("2 * count > n_sets")
        .groupBy("crowd")
        .agg(collect_list("shingle").alias("core"))
    )
    return (
        members.join(stage(cores), "crowd", "left")
        .withColumn("core", coalesce("core", array()))
        .withColumn("lacking", array_except("core", "shingles"))
        .selectExpr(
            "crowd",
            "doc_id",
            "copies",
            f"{a + b}L * (size(core) - 2 * size(lacking)) - {2 * a}L * size(shingles) AS margin",
            "concat(lacking, array_except(shingles, core)) AS differences",
        )
    )


def _count_guaranteed_links(diffs: DataFrame) -> DataFrame:
    """Count links implied by margins alone. The window scales with distinct margins, not sets."""
    histogram = diffs.groupBy("crowd", "margin").agg(F.sum("copies").alias("n"))
    counts_and_probes = (
        "stack(2, margin, n, NULL, -margin, 0L, margin) AS (at, offered, margin)"
    )
    running_total = F.sum("offered").over(
        Window.partitionBy("crowd").orderBy(desc("at"))
    )
    link_counts = histogram.selectExpr("crowd", counts_and_probes).withColumn(
        "n", running_total
    )
    joined = diffs.join(
        stage(link_counts.filter("margin IS NOT NULL")), ["crowd", "margin"]
    )
    return joined.selectExpr("doc_id", "n - IF(margin >= 0, copies, 0) AS n")


def _count_links_from_diffs(diffs: DataFrame, threshold: Fraction) -> DataFrame:
    def count_blocks(sets: DataFrame, alias: str, *extra_aggs: str) -> DataFrame:
        load = f"greatest(count(*) / {BLOCK_SETS}, sum(size(differences)) / {BLOCK_DIFFERENCES})"
        return stage(
            sets.groupBy("crowd").agg(
                *map(expr, (f"ceil({load}) AS {alias}", *extra_aggs))
            )
        )

    outliers = diffs.filter("margin < 0")
    outlier_stats = count_blocks(outliers, "n_rows", "min(margin) AS lowest")
    candidates = diffs.join(outlier_stats, "crowd").filter("margin + lowest < 0")
    candidates = candidates.join(count_blocks(candidates, "n_columns"), "crowd")
    hash_to_block = "pmod(xxhash64(doc_id), {})".format
    replicate = "explode(sequence(0L, {} - 1))".format

    def group_by_cell(sets: DataFrame, row_expr: str, column_expr: str):
        cells = sets.selectExpr(
            *diffs.columns, f"{row_expr} AS row", f"{column_expr} AS column"
        )
        # Re-alias the columns so Spark can distinguish the two sides of the self-cogroup.
        return cells.toDF(*cells.columns).groupBy("crowd", "row", "column")

    diff_weight = 2 * sum(threshold.as_integer_ratio())
    return (
        group_by_cell(
            candidates.filter("margin < 0"),
            hash_to_block("n_rows"),
            replicate("n_columns"),
        )
        .cogroup(
            group_by_cell(candidates, replicate("n_rows"), hash_to_block("n_columns"))
        )
        .applyInArrow(
            lambda left, right: _count(left, right, diff_weight), "doc_id long, n long"
        )
    )


def _count(outliers: pa.Table, candidates: pa.Table, diff_weight: int) -> pa.Table:
    """Count the links that depend on shared differences, for both endpoints.

    Each pair is counted once, from the set with the lower margin, with ties broken by id.
    """
    ids, margins, copies = (
        candidates[name].to_numpy() for name in ("doc_id", "margin", "copies")
    )
    differences, offsets = list_view(candidates["differences"])
    order = np.argsort(differences)
    differences, set_idx = differences[order], offsets_to_segment_ids(offsets)[order]
    outlier_counts = np.zeros(len(outliers), np.int64)
    candidate_counts = np.zeros(len(candidates), np.int64)
    for i, outlier in enumerate(outliers.to_pylist()):
        starts, stops = (
            differences.searchsorted(outlier["differences"], s)
            for s in ("left", "right")
        )
        n_shared = np.bincount(
            set_idx[concat_ranges(starts, stops - starts)], minlength=len(candidates)
        )
        margin_sum = margins + outlier["margin"]
        margin_delta = margins - outlier["margin"]
        sorts_after = np.where(
            margin_delta == 0, ids > outlier["doc_id"], margin_delta > 0
        )
        is_linked = (
            (margin_sum < 0) & (margin_sum + diff_weight * n_shared >= 0) & sorts_after
        )
        outlier_counts[i] = copies[is_linked].sum()
        candidate_counts[is_linked] += outlier["copies"]
    all_ids = np.concatenate([outliers["doc_id"].to_numpy(), ids])
    return pa.table(
        {"doc_id": all_ids, "n": np.concatenate([outlier_counts, candidate_counts])}
    )
