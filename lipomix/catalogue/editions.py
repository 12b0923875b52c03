"""Diff a new catalogue edition against the stored version before overwriting it.

Experiments join to the catalogues on ingredient name. If an edition drops or respells a name, or
has an invalid numeric value, the affected features silently become null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    expr,
    struct,
    when,
)

from lipomix.features.mixture import explode_distinct_lipids, filter_labelled
from lipomix.operators.ranking import first_per_key
from lipomix.sources.tables import add_missing_columns


def compare_editions(stored: DataFrame, edition: DataFrame, key_col: str) -> DataFrame:
    """Classify the ``change`` for each key in either table: added, removed, changed or unchanged.

    Duplicate keys use their first row, and null keys are dropped. For keys in both tables,
    ``changed_columns`` lists the columns that differ and ``lost_columns`` the subset that become
    null. A column missing from one table is treated as null there.
    """
    stored, edition = add_missing_columns(stored, edition.schema), add_missing_columns(
        edition, stored.schema
    )
    value_cols = [
        column for column in stored.columns if column not in ("row_id", key_col)
    ]

    def to_keyed_structs(df: DataFrame, alias: str) -> DataFrame:
        deduplicated_df = first_per_key(
            df.filter(col(key_col).isNotNull()), key_col, "row_id"
        )
        return deduplicated_df.select(
            key_col, struct(*[f"`{column}`" for column in value_cols]).alias(alias)
        )

    old, new = col("_old"), col("_new")
    in_both = old.isNotNull() & new.isNotNull()
    changed_cols = _matching_condition_names(
        {c: in_both & ~old[c].eqNullSafe(new[c]) for c in value_cols}
    )
    nulled_cols = _matching_condition_names(
        {c: in_both & old[c].isNotNull() & new[c].isNull() for c in value_cols}
    )
    change_sql = """CASE WHEN _old IS NULL THEN 'added' WHEN _new IS NULL THEN 'removed'
        WHEN size(changed_columns) > 0 THEN 'changed' ELSE 'unchanged' END AS change"""
    return (
        to_keyed_structs(stored, "_old")
        .join(to_keyed_structs(edition, "_new"), key_col, "full")
        .withColumns({"changed_columns": changed_cols, "lost_columns": nulled_cols})
        .select(key_col, expr(change_sql), "changed_columns", "lost_columns")
    )


def lipid_changes(
    stored: DataFrame, edition: DataFrame, formulations: DataFrame
) -> DataFrame:
    """Diff the lipid catalogue and add ``n_labelled``, the labelled experiment count per lipid."""
    usage_df = explode_distinct_lipids(filter_labelled(formulations)).selectExpr(
        "lipid AS lipid_name"
    )
    return _with_usage_counts(compare_editions(stored, edition, "lipid_name"), usage_df)


def api_changes(
    stored: DataFrame, edition: DataFrame, formulations: DataFrame
) -> DataFrame:
    """Diff the API catalogue and add ``n_labelled``, the labelled experiment count per API."""
    usage_df = filter_labelled(formulations).select("api")
    return _with_usage_counts(compare_editions(stored, edition, "api"), usage_df)


def get_lossy_changes(changes_df: DataFrame) -> DataFrame:
    """Return changes that remove values used by labelled experiments, most used entries first."""
    lossy_df = changes_df.filter(
        "n_labelled > 0 AND (change = 'removed' OR size(lost_columns) > 0)"
    )
    return lossy_df.orderBy(desc("n_labelled"), changes_df.columns[0])


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    return array_compact(
        array([when(condition, name) for name, condition in conditions.items()])
    )


def _with_usage_counts(changes_df: DataFrame, usage_df: DataFrame) -> DataFrame:
    counts_df = usage_df.groupBy(usage_df.columns).agg(count("*").alias("n_labelled"))
    return changes_df.join(counts_df, usage_df.columns, "left").fillna(
        0, ["n_labelled"]
    )
