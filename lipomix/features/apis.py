"""API features joined from the API catalogue, with median imputation of missing values."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc_nulls_last

from lipomix.operators.joins import lookup
from lipomix.operators.quantiles import approximate_quantiles, exact_quantiles
from lipomix.operators.ranking import first_per_key
from lipomix.operators.scaling import sql_double
from lipomix.schemas import CORE_DESCRIPTORS

API_FEATURES = tuple(f"api_{name}" for name in CORE_DESCRIPTORS)
API_MISSING_FLAGS = tuple(f"{name}_missing" for name in API_FEATURES)
IMPUTED_FEATURES = ("api_qty", *API_FEATURES)

Medians = Mapping[str, float | None]


def deduplicate_api_catalogue(catalogue: DataFrame) -> DataFrame:
    """Return the core descriptors of each API, keeping the row with the lowest ``row_id``."""
    return first_per_key(
        catalogue.select("row_id", "api", *CORE_DESCRIPTORS), "api", "row_id"
    )


def with_api_columns(
    df: DataFrame,
    catalogue: DataFrame,
    id_col: str,
    columns: Sequence[str] = ("row_id", *CORE_DESCRIPTORS),
) -> DataFrame:
    """Left join catalogue ``columns`` on the exact API name, prefixing them with ``api_``.

    Unmatched rows get nulls. Apply :func:`deduplicate_api_catalogue` first to avoid join fan-out.
    """
    prefixed_df = catalogue.selectExpr(
        "api", *[f"{name} AS api_{name}" for name in columns]
    )
    return lookup(df, prefixed_df, "api", spread_by=id_col)


def with_imputed_descriptors(df: DataFrame, medians: Medians) -> DataFrame:
    """Impute null API descriptors with their medians and add missing-value flags."""
    return df.selectExpr(
        f"* EXCEPT ({', '.join(API_FEATURES)})",
        *[
            f"coalesce({name}, {sql_double(medians[name])}) AS {name}"
            for name in API_FEATURES
        ],
        *[f"int({name} IS NULL) AS {name}_missing" for name in API_FEATURES],
    )


def compute_training_medians(
    experiments: DataFrame,
    catalogue: DataFrame | None = None,
    features: Sequence[str] = IMPUTED_FEATURES,
) -> dict[str, float | None]:
    """Compute exact medians of ``api_qty`` and the API descriptors across experiments.

    Each descriptor is weighted by its API's experiment count. The counts are pre-aggregated, so
    the large experiments table is never joined to the catalogue.
    """
    value_dfs = []
    if "api_qty" in features:
        value_dfs.append(
            experiments.selectExpr(
                "1L AS n", "'api_qty' AS feature", "api_qty AS value"
            )
        )
    descriptors = [name for name in CORE_DESCRIPTORS if f"api_{name}" in features]
    if descriptors:
        counts_df = experiments.groupBy("api").agg(count("*").alias("n"))
        value_dfs.append(
            lookup(catalogue, counts_df, "api", spread_by="row_id")
            .filter("n > 0")
            .selectExpr("n", *[f"{name} AS api_{name}" for name in descriptors])
            .unpivot("n", None, "feature", "value")
        )
    weighted_values_df = reduce(DataFrame.unionByName, value_dfs)
    median_rows = exact_quantiles(
        weighted_values_df, "feature", "value", {"median": 0.5}, weight="n"
    ).collect()
    return dict.fromkeys(features) | dict(median_rows)


def median_api_qty(experiments: DataFrame) -> float | None:
    return compute_training_medians(experiments, features=["api_qty"])["api_qty"]


def approximate_medians(
    experiments: DataFrame, catalogue: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate imputation medians within ``rank_error``, using sketches to avoid a sort."""

    def estimate_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
        quantiles_df = approximate_quantiles(
            df, features, {"approx_median": 0.5}, rank_error
        )
        return quantiles_df.select("feature", "n_values", "n_missing", "approx_median")

    enriched_df = with_api_columns(experiments.select("id", "api"), catalogue, "id")
    return estimate_medians(experiments, ["api_qty"]).unionByName(
        estimate_medians(enriched_df, API_FEATURES)
    )


def build_api_profiles(catalogue: DataFrame, medians: Medians) -> DataFrame:
    """Build each catalogued API's feature profile: imputed descriptors and missing-value flags."""
    prefixed_exprs = [f"{name} AS api_{name}" for name in CORE_DESCRIPTORS]
    return with_imputed_descriptors(
        deduplicate_api_catalogue(catalogue).selectExpr("api", *prefixed_exprs), medians
    )


def get_api_profile(
    api: str, catalogue: DataFrame, medians: Medians
) -> dict[str, float | int | None]:
    """Return one API's feature profile, raising ``ValueError`` if it is not in the catalogue."""
    require_catalogued(api, catalogue)
    return (
        build_api_profiles(catalogue.filter(col("api") == api), medians)
        .drop("api")
        .first()
        .asDict()
    )


def require_catalogued(api: str, catalogue: DataFrame) -> None:
    if catalogue.filter(col("api") == api).isEmpty():
        raise ValueError(f"Unknown api {api!r}: it is not in the api catalogue")


def get_most_studied_api(experiments: DataFrame, catalogue: DataFrame) -> str:
    """Return the catalogued API with the most experiments, breaking ties by ascending name."""
    counts_df = experiments.groupBy("api").count()
    api_names_df = catalogue.select("api").distinct()
    top_row = (
        api_names_df.join(counts_df, "api", "left")
        .orderBy(desc_nulls_last("count"), "api")
        .first()
    )
    if top_row is None:
        raise ValueError("The api catalogue is empty")
    return top_row.api
