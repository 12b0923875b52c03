"""Summary statistics for arrays of ensemble member predictions."""

from pyspark.sql import DataFrame


def with_mean_and_uncertainty(
    df: DataFrame, predictions_col: str = "member_preds"
) -> DataFrame:
    """Add ``n_members``, ``mean_ee`` and ``uncertainty``, the population standard deviation.

    Null predictions are skipped, and both statistics are null if none remain. Predictions are
    summed in sorted order, so the result is independent of member order. Identical predictions
    have an uncertainty of exactly 0.
    """
    all_equal = "_preds[0] = _preds[n_members - 1]"
    total = "aggregate(_preds, 0D, (total, p) -> total + p)"
    sum_of_squares = (
        "aggregate(_preds, 0D, (total, p) -> total + (p - mean_ee) * (p - mean_ee))"
    )
    return (
        df.selectExpr("*", f"sort_array(array_compact({predictions_col})) AS _preds")
        .selectExpr("*", "coalesce(array_size(_preds), 0) AS n_members")
        .selectExpr(
            "*",
            f"""CASE WHEN n_members = 0 THEN NULL WHEN {all_equal} THEN _preds[0]
                ELSE {total} / n_members END AS mean_ee""",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN n_members = 0 THEN NULL WHEN {all_equal} THEN 0D
                ELSE sqrt({sum_of_squares} / n_members) END AS uncertainty""",
        )
        .drop("_preds")
    )


def summarize_predictions(
    df: DataFrame, predictions_col: str = "member_preds"
) -> DataFrame:
    """Keep rows with at least one non-null prediction and add their mean and uncertainty."""
    return with_mean_and_uncertainty(
        df.filter(f"array_max({predictions_col}) IS NOT NULL"), predictions_col
    )
