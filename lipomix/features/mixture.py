"""Features derived from a mixture's lipid names and quantities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, get, posexplode, struct

from lipomix.functions.recipes import (
    UNAVAILABLE_LIPIDS,
    fraction_column,
    sort_by_role,
    role_priority,
)
from lipomix.operators.joins import SizedTable
from lipomix.operators.ordering import add_row_numbers
from lipomix.operators.scaling import sql_double
from lipomix.schemas import LIPID_COLUMNS, QUANTITY_COLUMNS, LIPID_SLOTS
from lipomix.sources.scratch import materialize

N_LIPIDS = " + ".join(f"int({name} IS NOT NULL)" for name in LIPID_COLUMNS)
TOTAL_QTY = " + ".join(f"coalesce({qty}, 0D)" for qty in QUANTITY_COLUMNS)
SLOT_FRACTIONS = {
    "lipid_1_fraction": f"try_divide(lipid_1_qty, {TOTAL_QTY})",
    "lipid_2_fraction": f"coalesce(try_divide(lipid_2_qty, {TOTAL_QTY}), 0D)",
    "lipid_3_fraction": f"coalesce(try_divide(lipid_3_qty, {TOTAL_QTY}), 0D)",
}


def filter_labelled(formulations: DataFrame) -> DataFrame:
    """Return the formulations with a measured encapsulation efficiency."""
    return formulations.filter("ee_mean IS NOT NULL")


def with_mixture_features(
    mixtures: DataFrame, median_api_qty: float | None
) -> DataFrame:
    """Add the lipid count, total quantity, slot fractions and API-to-lipid ratio.

    A null ``api_qty`` is flagged and imputed with the given median. Ratios are null when the
    total is zero, except that the fractions of optional slots 2 and 3 default to 0.
    """
    api_qty = f"coalesce(api_qty, {sql_double(median_api_qty)})"
    return mixtures.selectExpr(
        "* EXCEPT (api_qty)",
        f"{N_LIPIDS} AS n_lipids",
        f"{TOTAL_QTY} AS total_lipid_qty",
        "int(api_qty IS NULL) AS api_qty_missing",
        f"{api_qty} AS api_qty",
        f"try_divide({api_qty}, {TOTAL_QTY}) AS api_to_lipid_ratio",
        *[f"{expr} AS {name}" for name, expr in SLOT_FRACTIONS.items()],
    )


def deduplicated_lipid_sql(slot: int) -> str:
    """Build SQL for the slot's lipid, or null if it duplicates an earlier slot."""
    duplicate_checks = [
        f"lipid_{slot} = lipid_{other}" for other in LIPID_SLOTS if other < slot
    ]
    return (
        f"IF({' OR '.join(duplicate_checks)}, NULL, lipid_{slot})"
        if duplicate_checks
        else f"lipid_{slot}"
    )


def lipid_share_sql(lipid: str) -> str:
    """Build SQL for a lipid's share of the mixture, summed across slots."""
    return f"try_divide({_lipid_quantity_sql(lipid)}, {TOTAL_QTY})"


def explode_distinct_lipids(mixtures: DataFrame) -> DataFrame:
    """Return one row per mixture and distinct ``lipid``, with the first ``slot`` it appears in."""
    stack_args = ", ".join(
        f"{slot}, {deduplicated_lipid_sql(slot)}" for slot in LIPID_SLOTS
    )
    stack_expr = f"stack({len(LIPID_SLOTS)}, {stack_args}) AS (slot, lipid)"
    return mixtures.selectExpr("*", stack_expr).filter("lipid IS NOT NULL")


def compute_lipid_shares(mixtures: DataFrame) -> DataFrame:
    """Compute each lipid's quantity and share per mixture, in long format and without a shuffle."""
    return explode_distinct_lipids(mixtures).selectExpr(
        "id",
        "lipid",
        f"{_lipid_quantity_sql('lipid')} AS qty",
        f"{lipid_share_sql('lipid')} AS fraction",
    )


def with_shares(mixtures: DataFrame, vocabulary: DataFrame, id_col: str) -> DataFrame:
    """Add ``shares``, a sparse array of ``struct<axis, value>`` sorted by axis.

    Out-of-vocabulary lipids are omitted. The array is null when the total quantity is zero.
    """
    df = mixtures
    entries = []
    lookup_table = SizedTable.of(vocabulary)
    for slot in LIPID_SLOTS:
        slot_table = lookup_table.named(f"lipid_{slot}", f"_axis_{slot}")
        df = slot_table.lookup(df, f"lipid_{slot}", spread_by=id_col)
        entries.append(
            _share_entry_sql(
                f"_axis_{slot}",
                f"nullif({lipid_share_sql(deduplicated_lipid_sql(slot))}, 0D)",
            )
        )
    shares = f"IF({TOTAL_QTY} = 0, NULL, sort_array(concat({', '.join(entries)})))"
    return df.select(*mixtures.columns, F.expr(shares).alias("shares"))


def with_weights(
    candidates: DataFrame,
    vocabulary: DataFrame,
    id_col: str,
    max_lipids: int = len(LIPID_SLOTS),
) -> DataFrame:
    """Like :func:`with_shares`, using the raw weights of up to ``max_lipids`` ``lipids`` entries."""
    df = candidates
    entries = []
    lookup_table = SizedTable.of(vocabulary)
    for pos in range(max_lipids):
        keyed_df = df.withColumn("_lipid", get("lipids", pos).lipid)
        df = lookup_table.named("_lipid", f"_axis_{pos}").lookup(
            keyed_df, "_lipid", spread_by=id_col
        )
        entries.append(_share_entry_sql(f"_axis_{pos}", f"get(lipids, {pos}).weight"))
    shares = f"sort_array(concat({', '.join(entries)}))"
    return df.select(*candidates.columns, F.expr(shares).alias("shares"))


def dense_fractions(n_axes: int | str, shares_col: str = "shares") -> Column:
    """Convert sparse shares to a zero-filled dense array; null shares give an array of nulls."""
    dense_expr = f"""aggregate(
        {shares_col},
        CAST(array() AS array<double>),
        (so_far, s) -> concat(so_far, array_repeat(0D, s.axis - size(so_far)), array(s.value)),
        so_far -> concat(so_far, array_repeat(0D, {n_axes} - size(so_far)))
    )"""
    return F.expr(
        f"nvl({dense_expr}, array_repeat(double(NULL), {n_axes})) AS fractions"
    )


def build_vocabulary_table(
    mixtures: DataFrame, unavailable: Sequence[str] = UNAVAILABLE_LIPIDS
) -> DataFrame:
    """Return the distinct lipids with their feature column, usage count, role and availability."""
    lipid = col("lipid")
    return add_row_numbers(
        materialize(_aggregate_lipid_usage(mixtures)), ["first_seen"], "column_no"
    ).select(
        lipid,
        col("column_no").cast("int"),
        format_string(fraction_column("%s"), lipid).alias("column_name"),
        "n_formulations",
        role_priority(lipid).alias("priority"),
        (~lipid.isin(*unavailable)).alias("available"),
    )


def build_lipid_index(mixtures: DataFrame) -> DataFrame:
    """Map each distinct ``lipid`` to its ``axis``, a zero-based index into the fractions array."""
    return materialize(
        build_vocabulary_table(mixtures).selectExpr("lipid", "column_no - 1 AS axis")
    )


def recipes_by_role(mixtures: DataFrame) -> DataFrame:
    """Return one row per non-null lipid slot, in role order, with weights normalized per mixture."""
    slot_structs = ", ".join(
        f"struct({slot} AS slot, lipid_{slot} AS lipid, coalesce(lipid_{slot}_qty, 0D) AS qty)"
        for slot in LIPID_SLOTS
    )
    populated_total = " + ".join(
        f"IF(lipid_{slot} IS NULL, 0D, coalesce(lipid_{slot}_qty, 0D))"
        for slot in LIPID_SLOTS
    )
    populated_slots = F.expr(
        f"filter(array({slot_structs}), entry -> entry.lipid IS NOT NULL)"
    )
    return mixtures.select(
        "id",
        F.expr(populated_total).alias("total"),
        posexplode(sort_by_role(populated_slots)),
    ).select(
        "id",
        F.expr("pos + 1 AS place"),
        "col.slot",
        "col.lipid",
        role_priority(col("col.lipid")).alias("priority"),
        F.expr("try_divide(col.qty, total) AS weight"),
    )


def _aggregate_lipid_usage(mixtures: DataFrame) -> DataFrame:
    """Compute each lipid's usage count and its first occurrence by slot, then id."""
    return (
        explode_distinct_lipids(mixtures)
        .groupBy("lipid", "slot")
        .agg(F.min("id").alias("id"), count("*").alias("n"))
        .groupBy("lipid")
        .agg(
            F.min(struct("slot", "id")).alias("first_seen"),
            F.sum("n").alias("n_formulations"),
        )
    )


def _lipid_quantity_sql(lipid: str) -> str:
    """Build SQL for the total quantity of ``lipid`` across slots."""
    return " + ".join(
        f"IF(lipid_{slot} = {lipid}, coalesce(lipid_{slot}_qty, 0D), 0D)"
        for slot in LIPID_SLOTS
    )


def _share_entry_sql(axis: str, value: str) -> str:
    """Build SQL for a single-entry shares array, empty if the axis or value is null."""
    entry = f"struct({axis} AS axis, {value} AS value)"
    return f"IF({axis} IS NULL OR {value} IS NULL, array(), array({entry}))"
