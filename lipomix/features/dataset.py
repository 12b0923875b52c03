"""Fit the feature layout on training data and use it to build the feature matrix."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, format_string, transform, xxhash64

from lipomix.features import apis, lipids, mixture
from lipomix.functions.recipes import fraction_column
from lipomix.operators.sizing import repartition_if_small
from lipomix.session import run_concurrently
from lipomix.sources import files
from lipomix.sources.tables import load_tables, create_local_table

LABEL = "ee_mean"
# Features that precede the lipid fractions in the feature vector.
LEADING_FEATURES = ("n_lipids", "api_to_lipid_ratio")


@dataclass(frozen=True)
class LabTables:
    """The formulations table and the API and lipid catalogues."""

    formulations: DataFrame
    api_catalogue: DataFrame
    lipid_catalogue: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "LabTables":
        table_names = ("formulations", "api_properties", "lipid_properties")
        return cls(*load_tables(spark, data_dir, *table_names))

    @property
    def spark(self) -> SparkSession:
        return self.formulations.sparkSession

    @property
    def experiments(self) -> DataFrame:
        return mixture.filter_labelled(self.formulations)

    def with_formulations(self, formulations: DataFrame) -> "LabTables":
        return replace(self, formulations=formulations)


@dataclass(frozen=True)
class FeatureLayout:
    """Lipid order, imputation medians and lipid properties shared by training and inference.

    The lipid ``vocabulary`` is kept as a DataFrame and each row stores its shares sparsely,
    so the layout scales to any number of lipids.
    """

    vocabulary: DataFrame
    n_axes: int
    medians: apis.Medians
    lipid_properties: Sequence[str]

    @classmethod
    def fit(cls, tables: LabTables) -> "FeatureLayout":
        vocabulary, medians = run_concurrently(
            tables.spark,
            lambda: mixture.build_lipid_index(tables.experiments),
            lambda: apis.compute_training_medians(
                tables.experiments, tables.api_catalogue
            ),
        )
        properties = lipids.property_names(tables.lipid_catalogue)
        return cls(vocabulary, vocabulary.count(), medians, properties)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureLayout":
        metadata = json.loads(files.read_text(spark, f"{path}/layout.json"))
        vocabulary = spark.read.schema("lipid string, axis int").parquet(
            f"{path}/vocabulary"
        )
        layout = cls(
            vocabulary,
            metadata["n_axes"],
            metadata["medians"],
            metadata["lipid_properties"],
        )
        if layout.columns != metadata["columns"]:
            raise ValueError(
                "The saved feature order is not the one that this version builds"
            )
        return layout

    def save(self, path: str) -> None:
        fields = ("n_axes", "medians", "lipid_properties", "columns")
        metadata = json.dumps({name: getattr(self, name) for name in fields})
        files.write_text(self.vocabulary.sparkSession, f"{path}/layout.json", metadata)
        self.vocabulary.write.parquet(f"{path}/vocabulary")

    @property
    def lipid_features(self) -> dict[str, str]:
        slot_exprs = lipids.slot_features(self.lipid_properties)
        return slot_exprs | lipids.WEIGHTED_FEATURES | lipids.INTERACTION_FEATURES

    @property
    def columns(self) -> list[str]:
        """The feature column names. ``shares`` expands to one feature per lipid."""
        return [*LEADING_FEATURES, "shares", *self._trailing]

    def feature_names(self) -> DataFrame:
        """Return each feature's zero-based index (``feature_no``) and name (``feature``)."""
        scalar_features = [
            *enumerate(LEADING_FEATURES),
            *enumerate(self._trailing, len(LEADING_FEATURES) + self.n_axes),
        ]
        fraction_features = self.vocabulary.select(
            col("axis") + len(LEADING_FEATURES),
            format_string(fraction_column("%s"), "lipid"),
        )
        spark = self.vocabulary.sparkSession
        return create_local_table(
            spark, scalar_features, "feature_no int, feature string"
        ).union(fraction_features)

    def packed(self) -> Column:
        """Pack all features into a struct of sparse ``shares`` and dense ``values`` for the rest."""
        values = _double_array_sql([*LEADING_FEATURES, *self._trailing])
        return expr(
            f"struct({values} AS values, {self.n_axes} AS n_axes, shares) AS features"
        )

    def vector(self) -> Column:
        """Return all features as a dense array of doubles, preserving nulls."""
        leading = expr(_double_array_sql(LEADING_FEATURES))
        trailing = expr(_double_array_sql(self._trailing))
        return concat(leading, mixture.dense_fractions(self.n_axes), trailing)

    def written_out(self, df: DataFrame) -> DataFrame:
        """Replace sparse ``shares`` with dense ``fractions``, one entry per vocabulary lipid."""
        dense_df = df.withColumn("shares", mixture.dense_fractions(self.n_axes))
        return dense_df.withColumnRenamed("shares", "fractions")

    @property
    def _trailing(self) -> list[str]:
        return [
            *apis.API_FEATURES,
            *apis.API_MISSING_FLAGS,
            *mixture.SLOT_FRACTIONS,
            *self.lipid_features,
        ]


def features_hash() -> Column:
    """Hash the packed ``features`` together with a null mask, since ``xxhash64`` skips nulls."""
    null_mask = transform("features.values", lambda value: value.isNull())
    return xxhash64("features", null_mask).alias("features_hash")


def build_training_dataset(
    tables: LabTables, layout: FeatureLayout, *passthrough_cols: str
) -> DataFrame:
    """Return the label and features, one row per experiment and matching API catalogue row.

    ``passthrough_cols`` names additional experiment columns to keep, such as the split.
    """
    experiments = repartition_if_small(tables.experiments, "id")
    features_df = _featurize(experiments, "id", tables.api_catalogue, tables, layout)
    return features_df.selectExpr(
        "id", "api_row_id", "api", LABEL, *passthrough_cols, *layout.columns
    )


def with_features(
    mixtures: DataFrame, id_col: str, tables: LabTables, layout: FeatureLayout
) -> DataFrame:
    """Add features to new mixtures, one row per mixture, without refitting the layout."""
    return _featurize(
        mixtures,
        id_col,
        apis.deduplicate_api_catalogue(tables.api_catalogue),
        tables,
        layout,
    )


def _featurize(
    mixtures: DataFrame,
    id_col: str,
    api_catalogue: DataFrame,
    tables: LabTables,
    layout: FeatureLayout,
) -> DataFrame:
    df = mixture.with_mixture_features(mixtures, layout.medians["api_qty"])
    df = apis.with_api_columns(df, api_catalogue, id_col)
    # Each lookup copies the row, so run the share lookups while the row is still narrow.
    df = mixture.with_shares(df, layout.vocabulary, id_col)
    # Compute interactions before imputation: differences from imputed values are meaningless.
    df = lipids.with_lipid_features(
        df, tables.lipid_catalogue, id_col, layout.lipid_features
    )
    imputed_df = apis.with_imputed_descriptors(df, layout.medians)
    return imputed_df.selectExpr("* EXCEPT (shares)", "shares")


def _double_array_sql(columns: Sequence[str]) -> str:
    return f"array({', '.join(f'double({name})' for name in columns)})"
