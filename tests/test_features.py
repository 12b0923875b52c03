"""Tests for training dataset features against hand-computed values."""

import csv

import pytest
from pyspark.sql.functions import lit

from lipomix.features import apis, mixture
from lipomix.features.dataset import (
    FeatureLayout,
    LabTables,
    build_training_dataset,
    with_features,
)
from lipomix.features.lipids import get_lipid_profiles
from lipomix.models.matrix import NULL_FEATURE, unpack_features
from tests.odd_tables import LARGE_ID, api, make_formulation, lipid
from tests.support import collect_by_key, read_table, rows, table


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return LabTables.load(spark, odd_dir)


@pytest.fixture(scope="module")
def layout(tables):
    return FeatureLayout.fit(tables)


@pytest.fixture(scope="module")
def dataset(tables, layout):
    return {
        row["id"]: row
        for row in rows(layout.written_out(build_training_dataset(tables, layout)))
    }


def values(row, *columns):
    return tuple(row[column] for column in columns)


def test_single_lipid_formulation_features(dataset, layout):
    row = dataset[LARGE_ID]
    assert values(row, "api", "ee_mean", "n_lipids", "api_to_lipid_ratio") == (
        "Alpha",
        75,
        1,
        0.25,
    )
    vocabulary = layout.vocabulary.orderBy("axis").collect()
    assert row["fractions"] == [float(name == "DPPC") for name, _ in vocabulary]
    assert values(row, *mixture.SLOT_FRACTIONS) == (1, 0, 0)
    assert values(row, "lipid_1_logp", "lipid_weighted_logp", "lipid_2_missing") == (
        1.5,
        1.5,
        1,
    )
    assert not any(values(row, *apis.API_MISSING_FLAGS))


def test_negative_quantity_is_included_in_total_but_not_positive_total(dataset):
    row = dataset[2]
    assert values(row, "lipid_1_fraction", "lipid_2_fraction") == (1.25, -0.25)
    assert row["lipid_weighted_logp"] == pytest.approx(row["lipid_1_logp"] - 0.2 * 1.5)


def test_lipid_features_are_null_without_positive_quantity(dataset, layout):
    row = dataset[5]
    assert set(values(row, "api_to_lipid_ratio", *layout.lipid_features)) == {None}
    assert values(row, *mixture.SLOT_FRACTIONS) == (None, 0, 0)


def test_missing_descriptors_are_flagged_and_imputed_but_excluded_from_interactions(
    spark,
):
    experiments = [
        make_formulation(i, [("DPPC", 1.0)], api=name) for i, name in enumerate("AB")
    ]
    api_records = [
        api(1, "A", molecular_weight=100.0, logp=2.0),
        api(2, "B", molecular_weight=None, logp=None),
    ]
    tables = LabTables(
        table(spark, "formulations", experiments),
        table(spark, "api_properties", api_records),
        table(spark, "lipid_properties", [lipid(1, "DPPC")]).withColumn(
            "melting_point", lit(41)
        ),
    )
    complete, imputed = rows(
        build_training_dataset(tables, FeatureLayout.fit(tables)).orderBy("id")
    )
    assert values(imputed, "api_molecular_weight", "api_logp", "api_logp_missing") == (
        100,
        2,
        1,
    )
    assert (complete["api_logp_missing"], imputed["api_lipid_1_logp_diff"]) == (0, None)
    assert complete["lipid_1_melting_point"] == 41


def test_vector_order_matches_feature_names(tables, layout, dataset):
    single_row_df = build_training_dataset(tables, layout).filter("id = 3")
    dense, sparse = unpack_features(
        single_row_df.select(layout.vector(), layout.packed())
    ).first()
    assert list(sparse.toArray()) == [
        NULL_FEATURE if value is None else value for value in dense
    ]
    names = [
        row.feature for row in layout.feature_names().orderBy("feature_no").collect()
    ]
    features = dict(
        zip(names, [-1.0 if value is None else value for value in dense], strict=True)
    )
    assert values(
        features, "lipid_DPPC_fraction", "lipid_1_fraction", "lipid_3_logp"
    ) == (1, 0.75, -1)
    assert features["api_tpsa"] == dataset[3]["api_tpsa"]


def test_new_mixtures_use_training_layout_without_join_fanout(spark, tables, layout):
    new_formulations = [
        make_formulation(1, [("Brand new", 2.0)], api="Twice", api_qty=None),
        make_formulation(2, [("DPPC", 1.0)], api="Stranger"),
    ]
    features = with_features(
        table(spark, "formulations", new_formulations), "id", tables, layout
    )
    features = collect_by_key(layout.written_out(features), "id")
    assert features[1]["api_to_lipid_ratio"] == layout.medians["api_qty"] / 2
    assert not any(features[1]["fractions"])
    assert values(features[2], *apis.API_FEATURES) == values(
        layout.medians, *apis.API_FEATURES
    )


def test_api_profile_uses_dataset_columns_and_imputes_nulls(tables, layout):
    profile = apis.get_api_profile("Beta", tables.api_catalogue, layout.medians)
    assert set(profile) <= set(layout.columns)
    assert None not in profile.values()
    assert values(profile, "api_logp", "api_logp_missing") == (
        layout.medians["api_logp"],
        1,
    )
    with pytest.raises(ValueError, match="Unknown api"):
        apis.get_api_profile("beta", tables.api_catalogue, layout.medians)


def test_lipid_profiles_use_first_catalogue_row(tables):
    dope, dppc = get_lipid_profiles(["DOPE", "DPPC"], tables.lipid_catalogue)
    assert values(dppc, "lipid_logp", "lipid_logp_missing") == (1.5, 0)
    assert values(dope, "lipid_logp", "lipid_logp_missing") == (None, 1)
    with pytest.raises(ValueError, match="Unknown lipids"):
        get_lipid_profiles(["dppc"], tables.lipid_catalogue)
