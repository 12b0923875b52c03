"""Tests comparing chemical space PCA with a NumPy SVD reference implementation."""

from collections import defaultdict

import numpy as np
import pytest

from lipomix.catalogue.space import ChemicalSpace, analyse_api_space
from lipomix.plans import catalogue, search
from lipomix.schemas import DESCRIPTORS, LIPID_PROPERTIES
from lipomix.sources.stored import VersionedFolder
from tests.odd_tables import api
from tests.support import collect_by_key, read_table, rows, table, write_tables

AXES = ("pc1", "pc2", "pc3")
SPACES = {
    "api": ("api_properties", DESCRIPTORS),
    "lipid": ("lipid_properties", LIPID_PROPERTIES),
}


class ReferencePCA:
    def __init__(self, data_dir, space):
        table_name, self.columns = SPACES[space]
        self.rows = [
            row for row in read_table(data_dir, table_name) if self.complete(row)
        ]
        matrix = np.array([self.values(row) for row in self.rows])
        self.mean = matrix.mean(axis=0)
        self.spread = np.where(np.ptp(matrix, axis=0) > 0, matrix.std(axis=0), 1)
        _, singular_values, vectors = np.linalg.svd((matrix - self.mean) / self.spread)
        self.variances = singular_values**2 / (len(matrix) - 1)
        self.loadings = np.array(
            [v * np.sign(v[np.abs(v).round(9).argmax()]) for v in vectors[:3]]
        )

    def complete(self, row):
        return row is not None and None not in self.values(row)

    def values(self, row):
        return [row[column] for column in self.columns]

    def scores(self, row):
        return self.loadings @ ((self.values(row) - self.mean) / self.spread)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_scores(actual, expected):
    assert actual.keys() == expected.keys()
    for key, scores in expected.items():
        assert [actual[key][axis] for axis in AXES] == pytest.approx(scores, abs=1e-9)


def test_scores_loadings_and_variance_match_reference(spark, data_dir):
    loadings = collect_by_key(
        catalogue.chemical_space_loadings(spark, data_dir), "space", "descriptor"
    )
    variance = collect_by_key(
        catalogue.chemical_space_variance(spark, data_dir), "space", "component_no"
    )
    for space in SPACES:
        pca = ReferencePCA(data_dir, space)
        scores = collect_by_key(
            getattr(catalogue, f"{space}_space_analysis")(spark, data_dir), "row_id"
        )
        assert_scores(scores, {row["row_id"]: pca.scores(row) for row in pca.rows})
        assert_scores(
            {column: row for (name, column), row in loadings.items() if name == space},
            dict(zip(pca.columns, pca.loadings.T, strict=True)),
        )
        explained = [
            row for (name, _), row in sorted(variance.items()) if name == space
        ]
        assert [row["explained_variance"] for row in explained] == pytest.approx(
            pca.variances
        )
        cumulative_pct = 100 * np.cumsum(pca.variances) / pca.variances.sum()
        assert [row["cumulative_pct"] for row in explained] == pytest.approx(
            cumulative_pct
        )


def test_registry_compounds_are_projected_without_refitting(spark, data_dir):
    pca = ReferencePCA(data_dir, "api")
    expected = {
        entry["entry_id"]: pca.scores(entry["descriptors"])
        for entry in read_table(data_dir, "compound_registry")
        if pca.complete(entry["descriptors"])
    }
    assert_scores(
        collect_by_key(
            catalogue.project_registry_compounds(spark, data_dir), "entry_id"
        ),
        expected,
    )


def test_unstudied_apis_are_matched_to_nearest_studied_api(spark, data_dir):
    pca = ReferencePCA(data_dir, "api")
    ee_by_api = defaultdict(list)
    for row in read_table(data_dir, "formulations"):
        if row["ee_mean"] is not None:
            ee_by_api[row["api"]].append(row["ee_mean"])
    studied = [row for row in pca.rows if row["api"] in ee_by_api]
    unstudied = [row for row in pca.rows if row["api"] not in ee_by_api]
    actual = collect_by_key(catalogue.nearest_studied_api(spark, data_dir), "row_id")
    assert sorted(actual) == sorted(row["row_id"] for row in unstudied)
    for row in unstudied:
        coords = pca.scores(row)
        distance, name = min(
            (np.linalg.norm(coords - pca.scores(s)), s["api"]) for s in studied
        )
        _, _, nearest_api, *metrics = actual[row["row_id"]].values()
        assert nearest_api == name
        assert metrics == pytest.approx(
            [distance, len(ee_by_api[name]), np.mean(ee_by_api[name])]
        )


def test_points_are_matched_to_nearest_and_nearest_unused_lipids(spark, data_dir):
    pca = ReferencePCA(data_dir, "lipid")
    lipids = [(pca.scores(row), row["lipid_name"]) for row in pca.rows]
    actual = collect_by_key(
        search.nearest_lipids(spark, data_dir), "trial_id", "point_no"
    )
    for trial in read_table(data_dir, "search_trials"):
        used = []
        for point_no, point in enumerate(trial["points"] or [], start=1):
            coords = list(point.values())
            ranked = sorted(
                (np.linalg.norm(scores - coords), name) for scores, name in lipids
            )
            nearest_unused = next(
                (lipid for lipid in ranked if lipid[1] not in used), (None, None)
            )
            used.append(nearest_unused[1])
            result = list(actual.pop((trial["trial_id"], point_no)).values())[2:]
            assert result == pytest.approx(
                [*reversed(ranked[0]), *reversed(nearest_unused)]
            )
    assert not actual


def test_saved_space_contains_all_components_and_excluded_apis(spark, tmp_path):
    entries = [
        *[api(i, f"Complete {i}") for i in range(30)],
        api(99, "Partial", logp=None),
    ]
    analyse_api_space(table(spark, "api_properties", entries), tmp_path)
    version_dir = VersionedFolder(spark, tmp_path).latest()
    variance, loadings, excluded = (
        rows(spark.read.parquet(f"{version_dir}/{name}"))
        for name in ("variance", "loadings", "excluded")
    )
    assert (len(variance), len(loadings), len(loadings[0])) == (18, 18, 19)
    assert [(row["api"], row["missing_descriptors"]) for row in excluded] == [
        ("Partial", ["logp"])
    ]
    assert len(ChemicalSpace.load(spark, tmp_path, n_components=18).axes) == 18


def test_space_is_empty_with_fewer_than_two_complete_rows(spark, tmp_path):
    trial = {"trial_id": 1, "points": [dict.fromkeys(AXES, 0.0)]}
    data_dir = write_tables(
        tmp_path, api_properties=[api(1, "Alone")], search_trials=[trial]
    )
    for analysis in (
        catalogue.api_space_analysis,
        catalogue.lipid_space_analysis,
        catalogue.chemical_space_loadings,
        catalogue.chemical_space_variance,
        catalogue.project_registry_compounds,
        catalogue.nearest_studied_api,
    ):
        assert rows(analysis(spark, data_dir)) == []
    assert tuple(search.nearest_lipids(spark, data_dir).first()) == (
        1,
        1,
        None,
        None,
        None,
        None,
    )
