"""Chemical spaces: PCA projections of catalogue properties."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count

from lipomix.catalogue.gaps import find_incomplete_apis
from lipomix.features.lipids import property_names
from lipomix.operators.components import PrincipalComponents, component_names
from lipomix.operators.joins import lookup
from lipomix.operators.neighbours import PointIndex, as_vector
from lipomix.schemas import DESCRIPTORS
from lipomix.sources import files
from lipomix.sources.scratch import materialize
from lipomix.sources.stored import VersionedFolder, write_reports

N_COMPONENTS = 3

_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class ChemicalSpace:
    """A fitted PCA model with the ``row_id``, name and scores of each complete catalogue row."""

    model: PrincipalComponents
    scores: DataFrame

    @classmethod
    def fit(
        cls,
        catalogue: DataFrame,
        name_col: str,
        feature_cols: Sequence[str],
        n_components: int | None,
    ) -> "ChemicalSpace":
        """Fit PCA and project complete rows onto ``n_components`` components (all if ``None``)."""
        model = PrincipalComponents.fit(catalogue, feature_cols)
        return cls(
            model,
            model.project(
                catalogue, ["row_id", name_col], n_components or len(feature_cols)
            ),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, n_components: int = N_COMPONENTS
    ) -> "ChemicalSpace":
        """Load the latest version from ``folder``, keeping the first ``n_components`` scores."""
        version_dir = VersionedFolder(spark, folder).latest()
        model = PrincipalComponents.from_json(
            files.read_text(spark, f"{version_dir}/{_MODEL_FILE}")
        )
        scores = spark.read.parquet(f"{version_dir}/scores")
        return cls(
            model, scores.select(*scores.columns[:2], *component_names(n_components))
        )

    def save(
        self, folder: str, extra_reports: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Write the model with its variance, loadings and scores tables as one new version."""
        spark = self.scores.sparkSession
        reports = {
            "variance": self.model.variance_table(spark),
            "loadings": self.model.loadings_table(spark, len(self.axes)),
            "scores": self.scores,
            **(extra_reports or {}),
        }
        with VersionedFolder(spark, folder).publish() as version_dir:
            files.write_text(
                spark, f"{version_dir}/{_MODEL_FILE}", self.model.to_json()
            )
            write_reports(version_dir, reports)

    @property
    def axes(self) -> list[str]:
        return self.scores.columns[2:]

    def points(self) -> DataFrame:
        """Return ``row_id``, the name as ``label`` and the PCA scores as ``vector``."""
        id_col, name_col = self.scores.columns[:2]
        return self.scores.select(
            id_col, col(name_col).alias("label"), as_vector(array(self.axes))
        )


def fit_lipid_space(
    catalogue: DataFrame, n_components: int | None = N_COMPONENTS
) -> ChemicalSpace:
    return ChemicalSpace.fit(
        catalogue, "lipid_name", property_names(catalogue), n_components
    )


def fit_api_space(
    catalogue: DataFrame, n_components: int | None = N_COMPONENTS
) -> ChemicalSpace:
    return ChemicalSpace.fit(catalogue, "api", DESCRIPTORS, n_components)


def analyse_lipid_space(catalogue: DataFrame, folder: str) -> ChemicalSpace:
    """Fit and save the lipid space with all components, then reload it with the default number."""
    fit_lipid_space(catalogue, None).save(folder)
    return ChemicalSpace.load(catalogue.sparkSession, folder)


def analyse_api_space(catalogue: DataFrame, folder: str) -> ChemicalSpace:
    """Like :func:`analyse_lipid_space` for the API catalogue, also reporting the excluded APIs."""
    fit_api_space(catalogue, None).save(
        folder, {"excluded": find_incomplete_apis(catalogue)}
    )
    return ChemicalSpace.load(catalogue.sparkSession, folder)


def find_nearest_studied_apis(
    space: ChemicalSpace, experiments: DataFrame
) -> DataFrame:
    """For each API in the space without experiments, find the nearest neighbour that has any."""
    api_stats_df = materialize(
        experiments.groupBy(col("api").alias("label")).agg(
            count("*").alias("n_measured"), avg("ee_mean").alias("mean_ee")
        )
    )
    points_df = lookup(space.points(), api_stats_df, "label", spread_by="row_id")
    unstudied_df = points_df.filter("n_measured IS NULL").selectExpr(
        "struct(row_id, label AS api) AS id", "vector"
    )
    neighbours_df = (
        PointIndex(points_df.filter("n_measured > 0"))
        .search(unstudied_df)
        .selectExpr("id.*", "inline_outer(nearest)")
    )
    return lookup(neighbours_df, api_stats_df, "label", spread_by="row_id").selectExpr(
        "row_id", "api", "label AS nearest_api", "distance", "n_measured", "mean_ee"
    )
