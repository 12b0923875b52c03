"""Candidate sampling, scoring and selection, and reports on previous searches.

Within a Spark application, analyses reuse models and indexes built from the same data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lipomix.catalogue.space import fit_lipid_space
from lipomix.features.apis import API_FEATURES, API_MISSING_FLAGS, get_most_studied_api
from lipomix.features.dataset import FeatureLayout, LabTables
from lipomix.features.mixture import filter_labelled, build_lipid_index
from lipomix.functions.predictions import (
    summarize_predictions,
    with_mean_and_uncertainty,
)
from lipomix.functions.recipes import slot_columns
from lipomix.lab.sheets import distinct_experiments
from lipomix.models.boosting import BoostingSettings
from lipomix.models.ensemble import N_MEMBERS, Ensemble, fit_ensemble
from lipomix.models.tuning import TuningPlan
from lipomix.operators.diversity import select_diverse
from lipomix.operators.joins import join_on
from lipomix.operators.slack import Accuracy
from lipomix.schemas import LIPID_SLOTS
from lipomix.search import acquisition, candidates, trials
from lipomix.search.advisor import Advisor, screen_apis, suggest_experiments
from lipomix.search.campaign import Campaign, replay
from lipomix.search.config import PRESETS, SearchConfig
from lipomix.search.cycle import Inbox, run_cycle, save_models
from lipomix.search.novelty import RecipeNovelty, pool_novelty
from lipomix.search.picking import (
    Picker,
    SpacePicker,
    StockPicker,
    available_lipids,
    snap_points,
)
from lipomix.search.training_run import run_training
from lipomix.session import run_concurrently
from lipomix.sources.reuse import SavedResults
from lipomix.sources.scratch import materialize
from lipomix.sources.tables import load_table, load_tables, table_path
from lipomix.workspace import Workspace

_USUAL = SearchConfig()


def generate_candidates_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 5000 candidates per target API, sampling available lipids uniformly."""
    return _sample_candidates(
        spark, data_dir, StockPicker(_load_available_lipids(spark, data_dir))
    )


def generate_candidates_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 5000 candidates per target API from lipids nearest to random points in PCA space."""
    return _sample_candidates(spark, data_dir, _build_space_picker(spark, data_dir))


def generate_search_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 500 independent trials per target API from the optimiser's search space."""
    targets = _load_targets(spark, data_dir)
    picker = _build_space_picker(spark, data_dir)
    return trials.trial_table(trials.draw_trials(targets, picker, _USUAL.n_trials))


def nearest_lipids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the PCA coordinates of logged trials to the nearest catalogue lipids."""
    trial_log, catalogue = load_tables(
        spark, data_dir, "search_trials", "lipid_properties"
    )
    return snap_points(trial_log, fit_lipid_space(catalogue))


def candidate_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the composition and API features of valid pool candidates."""
    tables = LabTables.load(spark, data_dir)
    pool = load_table(spark, data_dir, "candidate_pool")
    layout = FeatureLayout.fit(tables)
    features, _ = candidates.prepare_for_scoring(pool, "candidate_id", tables, layout)
    columns = (
        "n_lipids",
        "api_to_lipid_ratio",
        "fractions",
        *API_FEATURES,
        *API_MISSING_FLAGS,
    )
    return layout.written_out(features).selectExpr("candidate_id", *columns)


def invalid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pool candidates that cannot be scored, with their validation errors."""
    pool, experiments, catalogue = _load_pool_and_experiments(spark, data_dir)
    validated = candidates.with_problems(
        pool, "candidate_id", catalogue, build_lipid_index(experiments)
    )
    return validated.filter("problem IS NOT NULL").select(
        "candidate_id", "round_id", "api", "problem"
    )


def ensemble_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ensemble member predictions into a mean and uncertainty per candidate."""
    predictions = with_mean_and_uncertainty(
        load_table(spark, data_dir, "candidate_pool")
    )
    return predictions.select("candidate_id", "n_members", "mean_ee", "uncertainty")


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five candidates by predicted efficiency in each suggestion round."""
    scored = candidates.with_predicted_efficiency(
        load_table(spark, data_dir, "candidate_pool")
    )
    best = candidates.best_predicted(scored, "round_id", "candidate_id")
    return best.select(
        "round_id", "rank_no", "candidate_id", "api", "api_ratio", "predicted_ee"
    )


def format_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each candidate as a lab recipe."""
    predictions = with_mean_and_uncertainty(
        load_table(spark, data_dir, "candidate_pool")
    )
    return candidates.for_the_bench(predictions, "candidate_id")


def candidate_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distance from each candidate to its nearest labelled experiment."""
    inputs = _load_pool_and_experiments(spark, data_dir)
    return pool_novelty(*inputs, saved=SavedResults.of_application(spark)).drop(
        "nearest_id"
    )


def approx_candidate_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each candidate's approximate nearest neighbour among the labelled experiments.

    The accuracy target is a distance within 1.1 times the exact minimum for 95% of candidates.
    """
    inputs = _load_pool_and_experiments(spark, data_dir)
    return pool_novelty(
        *inputs, Accuracy(1.1, 0.95), SavedResults.of_application(spark)
    )


def sheet_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each new lab sheet mixture to its nearest labelled experiment.

    A mixture that duplicates a labelled experiment has a novelty of 0.
    """
    _, experiments, catalogue = _load_pool_and_experiments(spark, data_dir)
    index = RecipeNovelty.of(
        experiments, catalogue, saved=SavedResults.of_application(spark)
    )
    sheet = load_table(spark, data_dir, "formulation_sheet")
    mixtures = materialize(distinct_experiments(sheet, "sheet_id"))
    novelty = index.of_mixtures(mixtures, "row_id").drop("nearest_id")
    return join_on(
        mixtures.select("row_id", "sheet_id", "api"), novelty, ["row_id"], "inner"
    )


def acquisition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each preset's acquisition score for every candidate with a prediction."""
    score_weights = {f"score_{preset}": weights for preset, weights in PRESETS.items()}
    pool = _score_pool(spark, data_dir)
    return acquisition.with_scores(
        pool, "candidate_id", "round_id", score_weights
    ).select(
        "candidate_id",
        "round_id",
        "mean_norm",
        "uncertainty_norm",
        "novelty_norm",
        *score_weights,
    )


def diverse_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten diverse mixtures from the whole pool by max-min distance."""
    pool = summarize_predictions(load_table(spark, data_dir, "candidate_pool"))
    coordinates = acquisition.mixture_coordinates(["mean_ee", "uncertainty"])
    return select_diverse(pool, "candidate_id", coordinates, n_picks=10)


def shortlist_per_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and format five diverse suggestions per round using stored predictions."""
    pool = _score_pool(spark, data_dir)
    scored = acquisition.with_scores(
        pool, "candidate_id", "round_id", {"score": _USUAL.weights}
    )
    selected = acquisition.shortlist(
        scored, "candidate_id", "round_id", _USUAL.n_suggestions
    )
    return candidates.for_the_bench(selected, "round_id", "pick_no", "candidate_id")


def penalized_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's penalized objective and flag the best in each round."""
    return trials.rate_pool_by_objective(
        load_table(spark, data_dir, "candidate_pool")
    ).select(
        "candidate_id", "round_id", "rejected", "penalty", "objective", "best_in_round"
    )


def trial_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged trials into mixtures."""
    return trials.logged_recipes(load_table(spark, data_dir, "search_trials"))


def best_trial_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's best trial, with trial counts by number of lipids and outcome."""
    return trials.study_summaries(load_table(spark, data_dir, "search_trials"))


def search_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running maximum of the objective over each study's valid trials."""
    trial_log = load_table(spark, data_dir, "search_trials")
    curves = trials.convergence(trial_log, "study_id", "trial_no", "trial_id")
    return curves.select("trial_id", "study_id", "valid_no", "objective", "best_so_far")


def optimize_all_targets(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Run a 500-trial adaptive search for the best mixture for each catalogued target API."""
    tables = LabTables.load(spark, data_dir)
    ensemble, lipid_space = run_concurrently(
        spark,
        lambda: _get_or_fit_ensemble(tables, settings),
        lambda: fit_lipid_space(tables.lipid_catalogue),
    )
    advisor = Advisor.create(tables, ensemble, lipid_space)
    return advisor.optimize(_load_catalogued_targets(spark, data_dir)).drop(
        *trials.DRAWS
    )


def optimize_by_lipid_name(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Run the adaptive search, sampling by name from all available lipids, catalogued or not."""
    tables = LabTables.load(spark, data_dir)
    config = SearchConfig(selection_mode="RANDOM")
    advisor = Advisor.create(
        tables, _get_or_fit_ensemble(tables, settings), None, config
    )
    trial_results = advisor.optimize(_load_catalogued_targets(spark, data_dir))
    leading_cols = (
        "api",
        "trial_no",
        "n_lipids",
        "lipid_names",
        "rejected",
        "u1",
        "u2",
    )
    return trial_results.select(
        *leading_cols, *trial_results.drop(*leading_cols).columns
    )


def suggest_next_experiments(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Suggest the next five experiments for the most studied API using the saved models."""
    tables = LabTables.load(spark, data_dir)
    workspace = Workspace.temporary(spark)
    api = get_most_studied_api(tables.experiments, tables.api_catalogue)
    _, feature_matrix = save_models(tables, workspace, settings)
    model_dirs = workspace.ensemble_folder, workspace.lipid_space_folder
    return suggest_experiments(
        tables, api, *model_dirs, dataset=feature_matrix, saved=workspace.saved
    )


def screen_unstudied_apis(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the top five of 5000 candidates for each catalogued API with no measurements."""
    tables = LabTables.load(spark, data_dir)
    workspace = Workspace.temporary(spark)
    save_models(tables, workspace, settings)
    model_dirs = workspace.ensemble_folder, workspace.lipid_space_folder
    return screen_apis(tables, *model_dirs, SearchConfig(n_members=N_MEMBERS))


def run_lab_cycle(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Import all sheets and suggest the next five experiments, with a summary of each stage."""
    workspace = Workspace.temporary(spark)
    for table_name in ("formulations", "api_properties"):
        workspace.adopt(data_dir, table_name)
    inbox = Inbox(
        lab_sheets=table_path(data_dir, "formulation_sheet"),
        lipid_sheet=table_path(data_dir, "lipid_sheet"),
        backup_sheet=table_path(data_dir, "api_backup_sheet"),
        requests=table_path(data_dir, "api_requests"),
        registry=table_path(data_dir, "compound_registry"),
    )
    return run_cycle(workspace, inbox, settings=settings)


def train_and_optimize(
    spark: SparkSession, data_dir: str, plan: TuningPlan = TuningPlan()
) -> DataFrame:
    """Run the full training pipeline for the most studied API and return the logged result."""
    tables = LabTables.load(spark, data_dir)
    workspace = Workspace.temporary(spark)
    fit_lipid_space(tables.lipid_catalogue).save(workspace.lipid_space_folder)
    api = get_most_studied_api(tables.experiments, tables.api_catalogue)
    run = run_training(
        tables, workspace, api, "Training run for the most studied api", tuning=plan
    )
    return run.entry.select(
        col("api_name").alias("api"),
        lit(run.n_train).cast("long").alias("n_train"),
        lit(run.n_test).cast("long").alias("n_test"),
        col("training_mae").alias("test_mae"),
        col("training_r2").alias("test_r2"),
        "best_predicted_ee",
        "n_lipids",
        "api_ratio",
        *[f"{prefix}_{slot}" for slot in LIPID_SLOTS for prefix in ("lipid", "w")],
    )


def replay_learning_campaign(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Backtest each acquisition mode on past experiments, starting from 100 labelled rows."""
    return replay(LabTables.load(spark, data_dir), campaign)


def _get_or_fit_ensemble(tables: LabTables, settings: BoostingSettings) -> Ensemble:
    return fit_ensemble(
        tables, settings, saved=SavedResults.of_application(tables.spark)
    )[0]


def _score_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _load_pool_and_experiments(spark, data_dir)
    return acquisition.rate_pool(*inputs, SavedResults.of_application(spark))


def _load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates.target_apis(load_table(spark, data_dir, "run_records"))


def _load_catalogued_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    catalogued_apis = (
        load_table(spark, data_dir, "api_properties").select("api").distinct()
    )
    return _load_targets(spark, data_dir).join(catalogued_apis, "api")


def _load_available_lipids(spark: SparkSession, data_dir: str) -> DataFrame:
    return available_lipids(
        filter_labelled(load_table(spark, data_dir, "formulations"))
    )


def _build_space_picker(spark: SparkSession, data_dir: str) -> SpacePicker:
    lipid_space = fit_lipid_space(load_table(spark, data_dir, "lipid_properties"))
    return SpacePicker(_load_available_lipids(spark, data_dir), lipid_space)


def _sample_candidates(spark: SparkSession, data_dir: str, picker: Picker) -> DataFrame:
    sampled = candidates.draw_candidates(
        _load_targets(spark, data_dir), picker, _USUAL.n_candidates
    )
    return sampled.select(
        "api", "candidate_no", "n_lipids", *slot_columns("lipids"), "api_ratio"
    )


def _load_pool_and_experiments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    table_names = ("candidate_pool", "formulations", "api_properties")
    pool, formulations, catalogue = load_tables(spark, data_dir, *table_names)
    return pool, filter_labelled(formulations), catalogue
