"""Single-pass correlations and principal component analysis (PCA) of numeric columns."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, posexplode

from lipomix.operators.scaling import Standardizer, centre, spread, sql_double
from lipomix.sources.tables import create_local_table

# Variances and differences between loadings below this are treated as floating-point noise.
NOISE_TOLERANCE = 1e-9

_VARIANCE_SCHEMA = (
    "component_no int, explained_variance double, explained_ratio double, "
    "explained_pct double, cumulative_pct double"
)


def component_names(n_components: int) -> list[str]:
    return [f"pc{number}" for number in range(1, n_components + 1)]


@dataclass(frozen=True)
class PrincipalComponents:
    """The scaling and principal components of ``columns``, ordered by descending sample variance.

    Each component is a unit vector whose largest-magnitude entry is positive.
    """

    columns: Sequence[str]
    n_rows: int
    scaling: Standardizer
    variances: Sequence[float]
    components: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "PrincipalComponents":
        """Fit on the rows without nulls. Fewer than two such rows yield no components."""
        n_rows, scaling, matrix = _correlation_matrix(df, columns)
        if n_rows < 2:
            return cls(list(columns), n_rows, scaling, [], [])
        eigenvalues, eigenvectors = np.linalg.eigh(matrix)
        variances = eigenvalues[::-1] * n_rows / (n_rows - 1)
        variances[variances < NOISE_TOLERANCE] = 0.0
        components = [
            _normalize_sign(vector).tolist() for vector in eigenvectors.T[::-1]
        ]
        return cls(list(columns), n_rows, scaling, variances.tolist(), components)

    @classmethod
    def from_json(cls, text: str) -> "PrincipalComponents":
        fields = json.loads(text)
        return cls(**fields | {"scaling": Standardizer(**fields["scaling"])})

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def project(
        self, df: DataFrame, keys: Sequence[str], n_components: int
    ) -> DataFrame:
        """Return ``keys`` and scores for rows without nulls; empty if no components were fitted."""
        if not 1 <= n_components <= len(self.columns):
            raise ValueError(f"Keep between 1 and {len(self.columns)} components")
        names = component_names(n_components)
        if not self.components:
            return df.limit(0).selectExpr(
                *keys, *[f"double(NULL) AS {name}" for name in names]
            )

        def build_score_expr(component: Sequence[float]) -> str:
            return " + ".join(
                f"z{i} * {sql_double(loading)}" for i, loading in enumerate(component)
            )

        scaled = [
            f"{z} AS z{i}" for i, z in enumerate(self.scaling.scores(self.columns))
        ]
        scores = [
            f"{build_score_expr(self.components[i])} AS {name}"
            for i, name in enumerate(names)
        ]
        complete_df = df.dropna(subset=list(self.columns))
        return complete_df.selectExpr(*keys, *scaled).selectExpr(*keys, *scores)

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return explained and cumulative variance per component; empty if total variance is 0."""
        variances = self.variances[: self.n_rows]
        total = sum(variances)
        rows = [
            (
                i + 1,
                var,
                var / total,
                100 * var / total,
                100 * (sum(variances[: i + 1]) / total),
            )
            for i, var in enumerate(variances if total else [])
        ]
        return create_local_table(spark, rows, _VARIANCE_SCHEMA)

    def loadings_table(self, spark: SparkSession, n_components: int) -> DataFrame:
        """Return each column's loadings on the first ``n_components`` components."""
        schema = ", ".join(f"{name} double" for name in component_names(n_components))
        rows = (
            zip(self.columns, *self.components[:n_components])
            if self.components
            else []
        )
        return create_local_table(spark, list(rows), f"descriptor string, {schema}")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of every column pair, computed over rows without nulls.

    It is null if either column is constant on those rows. Each pair's names are in code point order.
    """
    names = sorted(columns)
    n_rows, _, matrix = _correlation_matrix(df, names)
    rows = [
        (
            a,
            b,
            n_rows,
            matrix[i, j].clip(-1, 1) if matrix[i, i] and matrix[j, j] else None,
        )
        for (i, a), (j, b) in combinations(enumerate(names), 2)
    ]
    schema = (
        "descriptor_a string, descriptor_b string, n_rows bigint, correlation double"
    )
    return create_local_table(df.sparkSession, rows, schema)


def _correlation_matrix(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, Standardizer, np.ndarray]:
    """Return the row count, scaling and correlation matrix of the rows without nulls.

    A constant column's correlations are all 0. Only one row per column is collected to the driver.
    """
    complete_df = df.selectExpr(
        *[f"double({name}) AS {name}" for name in columns]
    ).dropna()
    covariances = ", ".join(f"covar_pop(col, {name})" for name in columns)
    stats = sorted(
        complete_df.select("*", posexplode(array(*columns)))
        .groupBy("pos")
        .agg(
            count("*").alias("n_rows"),
            centre("col").alias("mean"),
            spread("col").alias("spread"),
            expr("min(col) < max(col) AS varies"),
            expr(f"array({covariances}) AS covariances"),
        )
        .collect()
    )
    scaling = Standardizer([row.mean for row in stats], [row.spread for row in stats])
    if not stats:
        return 0, scaling, np.zeros((len(columns), len(columns)))
    factors = np.array([row.varies / row.spread for row in stats])
    matrix = np.array([row.covariances for row in stats]) * np.outer(factors, factors)
    return stats[0].n_rows, scaling, matrix


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    """Resolve an eigenvector's arbitrary sign so its first largest-magnitude entry is positive."""
    magnitudes = np.abs(vector)
    max_idx = np.argmax(magnitudes >= magnitudes.max() - NOISE_TOLERANCE)
    return vector * np.sign(vector[max_idx]) + 0.0
