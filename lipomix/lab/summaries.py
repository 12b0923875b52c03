"""Work table summaries for validating imports and exploring measurements."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, col, count, desc, inline, lit

from lipomix.features.mixture import N_LIPIDS, SLOT_FRACTIONS, filter_labelled
from lipomix.functions.recipes import sort_by_role
from lipomix.functions.text import finite_or_null, parse_number
from lipomix.operators.joins import join_on
from lipomix.operators.quantiles import describe, histogram
from lipomix.operators.ranking import top_per_group
from lipomix.schemas import LIPID_COLUMNS, QUANTITY_COLUMNS, LIPID_SLOTS
from lipomix.sources.tables import create_local_table

HISTOGRAM_BINS = 20
PREVIEW_ROWS = 5

_BLANK_ROW_PREDICATE = "lipid_1 IS NULL AND api IS NULL AND ee_mean IS NULL"


def with_numeric_quantities(formulations: DataFrame) -> DataFrame:
    """Convert the four quantity columns to doubles; invalid or non-finite values become null."""
    dtypes = dict(formulations.dtypes)

    def to_double(name: str) -> Column:
        return (
            parse_number(name)
            if dtypes[name] == "string"
            else finite_or_null(col(name).cast("double"))
        )

    quantity_cols = (*QUANTITY_COLUMNS, "api_qty")
    return formulations.withColumns({name: to_double(name) for name in quantity_cols})


def efficiency_histogram(
    formulations: DataFrame, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of the measured encapsulation efficiency."""
    return histogram(with_numeric_quantities(formulations), "ee_mean", n_bins)


def measurement_summary(formulations: DataFrame) -> DataFrame:
    """Return row counts and summary statistics for ``ee_mean`` and ``ee_std``, one row each."""
    measures = ["ee_mean", "ee_std"]
    unpivoted_df = formulations.withColumn(
        "blank", F.expr(_BLANK_ROW_PREDICATE)
    ).unpivot("blank", measures, "measure", "value")
    summary_df = describe(
        unpivoted_df, "measure", "value", "count_if(blank) AS n_blank_rows"
    )
    measures_df = create_local_table(
        formulations.sparkSession, list(zip(measures)), "measure string"
    )
    count_cols = ["n_rows", "n_blank_rows", "n_values"]
    return join_on(measures_df, summary_df, ["measure"], "left").fillna(0, count_cols)


def inspect_work_table(formulations: DataFrame, api: str) -> dict[str, DataFrame]:
    """Return post-import diagnostics: statistics, first and blank rows, and one API's results."""
    return {
        "summary": measurement_summary(formulations),
        "first_rows": formulations.orderBy("id").limit(PREVIEW_ROWS),
        "first_blank_rows": formulations.filter(_BLANK_ROW_PREDICATE)
        .orderBy("id")
        .limit(PREVIEW_ROWS),
        "api_results": formulations.filter(col("api") == api).select(
            "api", "ee_mean", "ee_std"
        ),
    }


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count and null rate of every column, with one scan per table."""

    def count_nulls(table_name: str, df: DataFrame) -> DataFrame:
        count_exprs = ", ".join(
            f"count(*) - count(`{column}`)" for column in df.columns
        )
        totals_df = df.selectExpr(
            "count(*) AS n_rows", f"array({count_exprs}) AS n_null"
        )
        column_counts = arrays_zip(lit(df.columns).alias("column_name"), "n_null")
        return totals_df.select(
            lit(table_name).alias("table_name"), inline(column_counts), "n_rows"
        )

    counts_df = reduce(
        DataFrame.unionByName, [count_nulls(*item) for item in tables.items()]
    )
    return counts_df.selectExpr(
        "table_name",
        "column_name",
        "n_rows",
        "n_null",
        "try_divide(n_null, n_rows) AS null_share",
    )


def examples_by_lipid_count(formulations: DataFrame) -> DataFrame:
    """Return the number of labelled mixtures and the first example for each lipid count (1-3)."""
    labelled_df = filter_labelled(formulations).withColumn("n_lipids", F.expr(N_LIPIDS))
    group_stats = labelled_df.groupBy("n_lipids").agg(count("*"), F.min("id")).collect()
    stats_by_count = {
        n_lipids: (n_rows, first_id) for n_lipids, n_rows, first_id in group_stats
    }
    count_rows = [
        (n_lipids, *stats_by_count.get(n_lipids, (0, None))) for n_lipids in LIPID_SLOTS
    ]
    examples_df = labelled_df.filter(
        col("id").isin([first_id for _, _, first_id in count_rows])
    ).selectExpr(
        "id",
        *LIPID_COLUMNS,
        *[f"{expr} AS {name}" for name, expr in SLOT_FRACTIONS.items()],
    )
    schema = "n_lipids int, n_rows bigint, id bigint"
    counts_df = create_local_table(formulations.sparkSession, count_rows, schema)
    return join_on(counts_df, examples_df, ["id"], "left")


def best_combinations(formulations: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` lipid combinations per API, ranked by highest measured efficiency."""
    lipid_cols = ", ".join(LIPID_COLUMNS)
    labelled_df = filter_labelled(formulations).filter(
        f"api IS NOT NULL AND coalesce({lipid_cols}) IS NOT NULL"
    )
    lipid_names = F.expr(
        f"sort_array(array_distinct(array_compact(array({lipid_cols})))) AS names"
    )
    combinations_df = labelled_df.groupBy("api", lipid_names).agg(
        count("*").alias("n_rows"),
        avg("ee_mean").alias("mean_ee"),
        F.max("ee_mean").alias("best_ee"),
        F.expr("min(struct(-ee_mean, id)).id AS best_id"),
    )
    return top_per_group(
        combinations_df, "api", [desc("best_ee"), "best_id"], k
    ).select(
        "api",
        "rank_no",
        sort_by_role(col("names"), lipid_of=lambda name: name).alias("lipids"),
        *combinations_df.columns[2:],
    )
