"""Tests for generic operators against plain Python, with a hot key in a third of the rows."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from lipomix.operators import ordering, quantiles, splits
from lipomix.operators.joins import lookup
from lipomix.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    approximate_quartiles,
    exact_quantiles,
    histogram,
)
from lipomix.sources.tables import create_local_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    configured,
    get_physical_plan,
    rows,
)

N_ROWS = 6000
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    keys = ["hot"] * 40 + [None] * 10 + [f"key {i}" for i in range(70)]
    common_records = [
        (i, rng.choice(keys), round(rng.gauss(0, 50), 1)) for i in range(N_ROWS - 6)
    ]
    return common_records + [
        (-i, f"rare {i % 2}", None if i % 2 else 1.0) for i in range(1, 7)
    ]


@pytest.fixture(scope="module")
def skewed(spark, records):
    return create_local_table(
        spark, records, "id bigint, key string, value double"
    ).repartition(5)


def group_records(records):
    groups = defaultdict(list)
    for row_id, key, value in sorted(records, key=lambda record: record[0]):
        groups[key].append((row_id, value))
    return groups


def get_max_partition_size(df):
    counts = df.groupBy(spark_partition_id()).agg(F.count(df.columns[-1]))
    return max(count for _, count in counts.collect())


@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_left_join(
    spark, skewed, without_broadcasts, match_nulls
):
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        ("unused", 3),
        *[("rare 0", i) for i in range(30)],
    ]
    lookup_rows += [(None, 7)] * 20 + [("rare 1", 5)] * 20
    lookup_df = create_local_table(spark, lookup_rows, "key string, entry int")
    right_df = lookup_df.withColumnRenamed("key", "other")
    join_condition = expr("key <=> other" if match_nulls else "key = other")
    assert_same_rows(
        rows(lookup(skewed, lookup_df, "key", spread_by="id", match_nulls=match_nulls)),
        rows(skewed.join(right_df, join_condition, "left").drop("other")),
    )


def test_lookup_distributes_hot_key_across_partitions(
    spark, skewed, without_broadcasts
):
    lookup_df = skewed.select("key", lit(1).alias("entry")).distinct()
    with configured(spark, AQE_DISABLED_CONF | {"spark.sql.shuffle.partitions": "32"}):
        assert (
            get_max_partition_size(lookup(skewed, lookup_df, "key", spread_by="id"))
            < N_ROWS / 6
        )


def test_lookup_broadcasts_only_small_tables(spark, skewed):
    small_df = spark.range(10).selectExpr("string(id) AS key", "id AS entry")
    large_df = spark.range(2_000_000).selectExpr(
        "string(id % 10) AS key", "id AS entry"
    )
    assert "SortMergeJoin" not in get_physical_plan(
        lookup(skewed, small_df, "key", spread_by="id")
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup(skewed, large_df, "key", spread_by="id")
    )


def test_running_totals_accumulate_across_blocks(skewed, records):
    result = collect_by_key(
        ordering.running_totals(
            skewed, ["id"], group=["key"], sums={"n": "1"}, maxima={"best": "value"}
        ),
        "id",
    )
    for group_rows in group_records(records).values():
        values = [-np.inf if value is None else value for _, value in group_rows]
        for row_number, ((row_id, _), running_max) in enumerate(
            zip(group_rows, accumulate(values, max)), start=1
        ):
            row = result[row_id]
            assert (row["n"], row["n_total"]) == (row_number, len(group_rows))
            assert row["best"] == (None if running_max == -np.inf else running_max)


def test_global_row_numbering_avoids_single_partition(spark, skewed, records):
    with configured(spark, AQE_DISABLED_CONF):
        numbered_df = ordering.add_row_numbers(skewed, ["key", "id"], "place").drop(
            "place_total"
        )
        assert get_max_partition_size(numbered_df) < N_ROWS / 3
    sorted_records = sorted(records, key=lambda record: (record[1] or "", record[0]))
    row_numbers = {
        row_id: row["place"]
        for row_id, row in collect_by_key(numbered_df, "id").items()
    }
    assert row_numbers == {
        record[0]: row_number
        for row_number, record in enumerate(sorted_records, start=1)
    }


def test_row_numbering_handles_many_shuffle_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "4000"}):
        numbered_df = ordering.add_row_numbers(
            spark.range(1, 100_000, numPartitions=2), ["id"], "place"
        )
        assert numbered_df.filter("place <> id").isEmpty()


def test_moving_average_ignores_nulls_and_spans_page_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ordering, "PAGE_ROWS", 3)
    values = [1.0, None, 3.0, 4.0, None, None, None, 8.0]
    df = create_local_table(
        spark, list(enumerate(values, start=1)), "place bigint, value double"
    )
    result = collect_by_key(
        ordering.moving_average(df, "place", "value", 3, "mean"), "place"
    )
    assert [result[row_number]["mean"] for row_number in sorted(result)] == [
        1,
        1,
        2,
        3.5,
        3.5,
        4,
        None,
        8,
    ]


def test_weighted_quantiles_are_exact(skewed, records):
    result = collect_by_key(
        exact_quantiles(skewed, "key", "value", QUARTILES, "pmod(id, 3) + 1"), "key"
    )
    assert "rare 1" not in result
    for key, row in result.items():
        values = [
            v
            for row_id, v in group_records(records)[key]
            for _ in range(row_id % 3 + 1)
        ]
        expected = np.quantile(values, list(QUARTILES.values()))
        assert [row[name] for name in QUARTILES] == pytest.approx(expected)


def test_approximate_quartiles_are_within_rank_error_bound(skewed, records):
    groups = group_records(records)
    for key, row in collect_by_key(
        approximate_quartiles(skewed, "key", "value", 0.01), "key"
    ).items():
        values = np.array([value for _, value in groups[key]])
        assert (row["n_values"], row["max_value"]) == (len(values), values.max())
        for name, probability in QUARTILES.items():
            assert (values < row[name]).sum() <= np.ceil(
                (probability + 0.01) * len(values)
            )
            assert (values > row[name]).sum() <= np.ceil(
                (1.01 - probability) * len(values)
            )


def test_quantile_sketches_preserve_error_bound_after_two_stage_merge(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "MERGE_LANES", 4)
    n = 200_000
    df = spark.range(n, numPartitions=16).selectExpr(
        "id AS rising", "double(NULL) AS absent"
    )
    summaries = approximate_quantiles(df, df.columns, QUARTILES, 0.001)
    assert "Coalesce" not in get_physical_plan(summaries)
    range_stats, null_stats = map(collect_by_key(summaries, "feature").get, df.columns)
    assert (
        range_stats["n_values"],
        range_stats["min_value"],
        range_stats["max_value"],
    ) == (n, 0, n - 1)
    assert all(
        abs(range_stats[name] / n - probability) <= 0.001
        for name, probability in QUARTILES.items()
    )
    assert (null_stats["n_values"], null_stats["n_missing"], null_stats["q50"]) == (
        0,
        n,
        None,
    )


def test_approximate_quantiles_returns_zero_counts_for_empty_input(spark):
    (summary,) = rows(approximate_quantiles(spark.range(0), ["id"], QUARTILES, 0.01))
    assert (summary["n_values"], summary["n_missing"], summary["q50"]) == (0, 0, None)
    with pytest.raises(ValueError, match="exact"):
        approximate_quantiles(spark.range(0), ["id"], QUARTILES, 1e-6)


def test_histogram_of_constant_column_spans_unit_range(spark):
    bins = collect_by_key(
        histogram(create_local_table(spark, [(7.0,), (7.0,)], "x double"), "x", 20),
        "bin_no",
    )
    assert (bins[0]["lower_edge"], bins[19]["upper_edge"], bins[10]["n_rows"]) == (
        6.5,
        7.5,
        2,
    )


SPLITTERS = {
    "rows": lambda df, **options: splits.split_rows(df, "id", **options),
    "groups": lambda df, **options: splits.split_groups(df, "id", "key", **options),
    "within": lambda df, **options: splits.split_within_groups(
        df, "id", "key", **options
    ),
}


def held_out(df):
    return {
        (row["id"], row["key"])
        for row in collect_by_key(df, "id").values()
        if row["split"] == "test"
    }


@pytest.mark.parametrize("kind", SPLITTERS)
def test_splits_depend_on_seed_but_not_partitioning_or_row_order(skewed, kind):
    splitter = SPLITTERS[kind]
    baseline = held_out(splitter(skewed))
    assert baseline == held_out(splitter(skewed.orderBy(desc("id")).coalesce(2)))
    assert baseline != held_out(splitter(skewed, seed=7))


def test_split_sizes_are_exact(skewed, records):
    group_sizes = Counter(key for _, key, _ in records)
    assert len(held_out(SPLITTERS["rows"](skewed.filter("id <> 0")))) == N_ROWS // 5

    group_split_counts = Counter(
        key for _, key in held_out(SPLITTERS["groups"](skewed))
    )
    assert len(group_split_counts) == -(-len(group_sizes) // 5)
    assert all(count == group_sizes[key] for key, count in group_split_counts.items())

    stratified_counts = Counter(key for _, key in held_out(SPLITTERS["within"](skewed)))
    assert stratified_counts == {
        key: -(-3 * n // 10) for key, n in group_sizes.items() if key and n >= 4
    }


def test_split_counts_are_sorted_by_group_size_descending(spark):
    group_sizes = {"three": 3, "four": 4, "ten": 10}
    records = list(
        enumerate(name for name, size in group_sizes.items() for _ in range(size))
    )
    split_df = SPLITTERS["within"](
        create_local_table(spark, records, "id bigint, key string")
    )
    counts = [tuple(row) for row in splits.split_counts(split_df, "key").collect()]
    assert counts == [("ten", 7, 3), ("four", 2, 2), ("three", 3, 0)]


def assign_folds_greedily(group_sizes, n_folds):
    fold_sizes, assignments = [0] * n_folds, []
    for size in sorted(group_sizes, reverse=True):
        assignments.append(fold_sizes.index(min(fold_sizes)))
        fold_sizes[assignments[-1]] += size
    return assignments, fold_sizes
