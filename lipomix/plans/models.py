"""Train/test splits, cross-validation, baselines, hyperparameter tuning and the boosted ensemble.

Analyses that fit models accept model settings as an optional third argument. Within a Spark
application, a fitted model is reused by analyses that need the same model and training data.
"""

from pyspark.sql import DataFrame, SparkSession

from lipomix.features.dataset import LABEL, LabTables
from lipomix.features.mixture import filter_labelled
from lipomix.functions.predictions import summarize_predictions
from lipomix.lab.sheets import distinct_experiments
from lipomix.models import baselines, retraining
from lipomix.models.boosting import BoostingSettings, out_of_fold_predictions
from lipomix.models.calibration import Calibration, coverage_by
from lipomix.models.ensemble import Ensemble, evaluate, fit_ensemble
from lipomix.models.forest import ForestSettings
from lipomix.models.importance import permutation_importance
from lipomix.models.matrix import double_literal, split_experiments, build_split_matrix
from lipomix.models.response import ratio_curves
from lipomix.models.tuning import Tuner, TuningPlan
from lipomix.operators.folds import assign_folds
from lipomix.operators.splits import split_counts
from lipomix.sources.reuse import SavedResults
from lipomix.sources.tables import load_table
from lipomix.workspace import Workspace


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign 20% of the labelled experiments to the test set."""
    return split_experiments(_load_experiments(spark, data_dir).select("id"), "random")


def split_by_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out all experiments for 20% of the APIs to evaluate on unseen drugs."""
    return split_experiments(
        _load_experiments(spark, data_dir).select("id", "api"), "api"
    )


def split_within_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 30% of the rows for each API with at least four experiments."""
    return split_experiments(
        _load_experiments(spark, data_dir).select("id", "api"), "within_api"
    )


def split_counts_by_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train and test rows per API in the default split, largest first."""
    return split_counts(split_within_api(spark, data_dir), "api")


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign experiments to five balanced folds, keeping each API in a single fold."""
    return assign_folds(
        _load_experiments(spark, data_dir).select("id", "api"), "id", "api"
    )


def group_cv_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validation error of a baseline that predicts the training mean."""
    return baselines.mean_baseline(_load_experiments(spark, data_dir))


def train_baseline_forest(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train a random forest and return predictions for all rows, with test MAE and R2."""
    report = baselines.train_forest(LabTables.load(spark, data_dir), settings)
    return report.predictions.drop("api").withColumns(
        {
            "test_mae": double_literal(report.test_mae),
            "test_r2": double_literal(report.test_r2),
        }
    )


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, plan: TuningPlan = TuningPlan()
) -> DataFrame:
    """Tune boosted trees using cross-validation grouped by API (100 trials by default)."""
    feature_matrix, _ = build_split_matrix(LabTables.load(spark, data_dir))
    return Tuner(
        feature_matrix, plan, saved=SavedResults.of_application(spark)
    ).report()


def train_ensemble(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Train, save and reload a five-member ensemble, then predict all rows with uncertainty."""
    ensemble, feature_matrix = _get_or_fit_ensemble(
        LabTables.load(spark, data_dir), settings
    )
    return evaluate(_save_and_reload(spark, ensemble), feature_matrix).predictions


def ensemble_feature_importance(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the ensemble's top 20 features by importance."""
    ensemble, _ = _get_or_fit_ensemble(LabTables.load(spark, data_dir), settings)
    return ensemble.top_features(spark)


def held_out_feature_importance(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Compute the ensemble's permutation importance per feature group on the test set."""
    ensemble, feature_matrix = _get_or_fit_ensemble(
        LabTables.load(spark, data_dir), settings
    )
    return permutation_importance(ensemble, feature_matrix.filter("split = 'test'"))


def ratio_response_curves(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Predict efficiency at ten API-to-lipid ratios per API, alongside the measured values."""
    return ratio_curves(
        *_get_or_fit_ensemble(LabTables.load(spark, data_dir), settings)
    )


def evaluate_unseen_apis(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return out-of-fold boosted-tree predictions for all rows, with folds grouped by API."""
    return out_of_fold_predictions(LabTables.load(spark, data_dir), settings)


def predict_sheet_rows(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the saved ensemble's prediction and uncertainty for each new lab sheet mixture."""
    tables = LabTables.load(spark, data_dir)
    ensemble = _save_and_reload(spark, _get_or_fit_ensemble(tables, settings)[0])
    mixtures = distinct_experiments(load_table(spark, data_dir, "formulation_sheet"))
    predictions = ensemble.predict_mixtures(mixtures, "row_id", tables)
    return predictions.select(
        "row_id", "api", LABEL, "member_preds", "mean_ee", "uncertainty"
    )


def retrain_after_import(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Import new lab results and return them with predictions from before and after retraining."""
    tables = LabTables.load(spark, data_dir)
    workspace = Workspace.temporary(spark)
    retraining.fit_on_everything(tables, settings).save(
        spark, workspace.ensemble_folder
    )
    return retraining.retrain_with_sheet(
        load_table(spark, data_dir, "formulation_sheet"),
        workspace.adopt(data_dir, "formulations"),
        tables.api_catalogue,
        tables.lipid_catalogue,
        workspace.ensemble_folder,
    )


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored predictions against subsequent lab results, overall and per API."""
    return retraining.track_record(load_table(spark, data_dir, "candidate_pool"))


def calibrate_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% interval for each candidate prediction and flag measurements outside it."""
    metric_cols = (
        "mean_ee",
        "uncertainty",
        "error_ratio",
        "n_calibration",
        "spread_factor",
    )
    intervals = _calibrate_pool(spark, data_dir)
    return intervals.select(
        "candidate_id", *metric_cols, "lower_ee", "upper_ee", "outside"
    )


def interval_coverage_by_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 90% prediction interval coverage per API, with counts below and above the bounds."""
    return coverage_by(_calibrate_pool(spark, data_dir), "api")


def _calibrate_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = summarize_predictions(load_table(spark, data_dir, "candidate_pool"))
    return Calibration.fit(predictions).with_verdicts(predictions)


def _get_or_fit_ensemble(
    tables: LabTables, settings: BoostingSettings
) -> tuple[Ensemble, DataFrame]:
    return fit_ensemble(
        tables, settings, saved=SavedResults.of_application(tables.spark)
    )


def _load_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(load_table(spark, data_dir, "formulations"))


def _save_and_reload(spark: SparkSession, ensemble: Ensemble) -> Ensemble:
    model_dir = Workspace.temporary(spark).ensemble_folder
    ensemble.save(spark, model_dir)
    return Ensemble.load(spark, model_dir)
