"""Run the laboratory's jobs on a workspace: ``python -m lipomix WORKSPACE COMMAND ...``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from lipomix import schemas
from lipomix.catalogue import apis, editions, space
from lipomix.catalogue.enrichment import descriptors_by_structure
from lipomix.catalogue.lipids import clean_lipid_sheet, rebuild_lipid_catalogue
from lipomix.chemistry.descriptors import describe_structures
from lipomix.features.apis import get_api_profile, compute_training_medians
from lipomix.features.dataset import build_training_dataset
from lipomix.features.export import export_matrix
from lipomix.features.lipids import get_lipid_profiles
from lipomix.functions.predictions import summarize_predictions
from lipomix.lab import runs, sheets, summaries
from lipomix.models.baselines import train_forest
from lipomix.models.boosting import BoostingSettings
from lipomix.models.calibration import COVERAGE, Calibration, coverage_by
from lipomix.models.ensemble import Ensemble
from lipomix.models.forest import ForestSettings
from lipomix.models.matrix import SPLIT_MODES
from lipomix.models.response import RATIO_STEPS, ratio_curves
from lipomix.models.retraining import retrain_with_sheet
from lipomix.models.tuning import TuningPlan
from lipomix.operators.slack import Accuracy
from lipomix.plans import catalogue, features, lab, models, search, streams
from lipomix.search import campaign
from lipomix.search.advisor import screen_apis, suggest_experiments
from lipomix.search.config import PRESETS, SELECTION_MODES, SearchConfig
from lipomix.search.cycle import Inbox, run_cycle
from lipomix.search.novelty import RecipeNovelty
from lipomix.search.training_run import run_training
from lipomix.session import get_session
from lipomix.sources.scratch import materialize
from lipomix.sources.sheets import SUPPORTED_FORMATS, read_sheet
from lipomix.sources.stored import StoredTable, publish_reports
from lipomix.streaming import searches as search_streams
from lipomix.streaming import sheets as sheet_streams
from lipomix.streaming.catalogue import follow_corrections
from lipomix.streaming.feeds import Feed
from lipomix.workspace import Workspace

Arguments = argparse.Namespace
Option = tuple[str, dict]

COMMANDS: dict[str, tuple[Callable, Sequence[Option]]] = {}

ANALYSES = {
    name: function
    for module in (lab, catalogue, features, models, search, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "sheet-experiments": lambda ws, feed: sheet_streams.follow_experiments(
        feed, ws.table("sheet_experiments")
    ),
    "sheet-days": lambda ws, feed: sheet_streams.follow_daily_stats(
        feed, ws.table("sheet_days")
    ),
    "sheet-features": lambda ws, feed: sheet_streams.start_feature_enrichment(
        feed, ws.table("sheet_features"), ws.lab_tables()
    ),
    "corrections": lambda ws, feed: follow_corrections(feed, ws.api_catalogue),
    "studies": lambda ws, feed: search_streams.follow_studies(
        feed, ws.table("study_progress")
    ),
    "leaders": lambda ws, feed: search_streams.follow_leaderboard(
        feed, ws.table("leaderboard")
    ),
    "run-trend": lambda ws, feed: search_streams.follow_run_trend(
        feed, ws.table("run_trend")
    ),
}


def option(name: str, help_text: str, **kwargs) -> Option:
    return name, {"help": help_text, **kwargs}


def command(*options: Option) -> Callable:
    """Register a ``(ws, args)`` handler as a CLI subcommand named after the function."""

    def register(handler: Callable) -> Callable:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


DATE_OPTION = option("--date", "YYYY-MM-DD, today by default", type=date.fromisoformat)
COMMENT_OPTION = option(
    "--comment", "what has changed since the last time", required=True
)
TARGET_API_OPTION = option("--api", "name of the target api", required=True)
FORMAT_OPTION = option(
    "--format",
    "file format of the sheets",
    choices=SUPPORTED_FORMATS,
    default="parquet",
)
SHEET_OPTIONS = (option("sheets", "file or folder of exported sheets"), FORMAT_OPTION)
REQUESTS_OPTION = option(
    "--requests", "Parquet table of api names and synonyms", required=True
)
REGISTRY_OPTION = option(
    "--registry", "Parquet table of registry compounds", required=True
)
POOL_OPTION = option("pool", "Parquet table of candidates")
PREVIEW_OPTION = option(
    "--preview", "only report what would change", action="store_true"
)
N_MEMBERS_OPTION = option("--n-members", "size of the ensemble", type=int)
SEED_OPTION = option("--seed", "seed of all random draws", type=int)
SEARCH_OPTIONS = (
    option("--selection-mode", "how lipids are drawn", choices=SELECTION_MODES),
    option("--n-components", "axes of the lipid space to use", type=int),
    option("--n-candidates", "candidates to draw", type=int),
    option("--unavailable", "lipids never to suggest", nargs="*"),
    option(
        "--describe-lipids", "give candidates all lipid features", action="store_true"
    ),
    N_MEMBERS_OPTION,
    SEED_OPTION,
)
BACKUP_OPTION = option("--backup", "hand-typed descriptors", required=True)
SPLIT_MODE_OPTION = option(
    "--split-mode", "what is held out", choices=SPLIT_MODES, default=SPLIT_MODES[0]
)
ACQUISITION_MODE_OPTION = option(
    "--acquisition-mode", "how bold to be", choices=PRESETS
)
MAX_DEPTH_OPTION = option("--max-depth", "most levels of a tree", type=int)
BOOSTING_OPTIONS = (
    option("--n-estimators", "trees of an untuned member", type=int),
    MAX_DEPTH_OPTION,
    option("--learning-rate", "weight of each tree", type=float),
    option("--subsample", "share of rows per tree", type=float),
    option("--colsample", "share of features per split", type=float),
    option("--min-child-weight", "fewest rows in a leaf", type=int),
)


@command(
    option("data_dir", "folder of Parquet tables"),
    option("tables", "which of them", nargs="+", choices=schemas.TABLE_SCHEMAS),
)
def adopt(ws: Workspace, args: Arguments) -> None:
    """Register existing Parquet tables in the workspace without copying them."""
    for name in args.tables:
        ws.adopt(args.data_dir, name)


@command(DATE_OPTION)
def create_master(ws: Workspace, args: Arguments) -> None:
    """Create the initial, empty master snapshot of the formulations table."""
    print("Created", ws.store.create_master(args.date or date.today()))


@command()
def checkout(ws: Workspace, _: Arguments) -> None:
    """Overwrite the work table with the latest master snapshot."""
    print("Checked out", ws.store.checkout())


@command(*SHEET_OPTIONS)
def import_sheets(ws: Workspace, args: Arguments) -> None:
    """Append the valid rows of lab sheets to the work table."""
    print(
        "Appended",
        sheets.import_sheets(args.sheets, ws.store.work, args.format).count(),
        "rows",
    )


@command(COMMENT_OPTION, DATE_OPTION)
def promote(ws: Workspace, args: Arguments) -> None:
    """Publish the work table as a new master snapshot."""
    entry = ws.store.promote(args.date or date.today(), args.comment)
    print(f"Published {entry.snapshot_name} with {entry.n_formulations} rows")


@command(TARGET_API_OPTION)
def inspect_work(ws: Workspace, args: Arguments) -> None:
    """Report statistics, a histogram and sample rows of the work table."""
    work_df = ws.store.work.read()
    reports = summaries.inspect_work_table(work_df, args.api)
    _write_reports(
        ws, args, **reports, histogram=summaries.efficiency_histogram(work_df)
    )


@command(*SHEET_OPTIONS, PREVIEW_OPTION)
def import_lipids(ws: Workspace, args: Arguments) -> None:
    """Rebuild the lipid catalogue from its sheet."""
    if args.preview:
        sheet_df = read_sheet(
            ws.spark, args.sheets, schemas.LIPID_SHEET_SCHEMA, args.format
        )
        _preview_changes(
            ws,
            args,
            editions.lipid_changes,
            ws.lipid_catalogue,
            clean_lipid_sheet(sheet_df),
        )
    else:
        rebuild_lipid_catalogue(args.sheets, ws.lipid_catalogue, args.format)


@command(REQUESTS_OPTION, REGISTRY_OPTION, BACKUP_OPTION, FORMAT_OPTION, PREVIEW_OPTION)
def build_apis(ws: Workspace, args: Arguments) -> None:
    """Rebuild the API catalogue from a list of names."""
    sources = (
        _read_api_requests(ws, args),
        _read_compound_registry(ws, args),
        args.backup,
    )
    target_table = (Workspace.temporary(ws.spark) if args.preview else ws).api_catalogue
    unmatched_df = apis.build_catalogue(*sources, target_table, args.format)
    if args.preview:
        _preview_changes(
            ws, args, editions.api_changes, ws.api_catalogue, target_table.read()
        )
    else:
        _write_reports(ws, args, not_found=unmatched_df)


@command(REQUESTS_OPTION, REGISTRY_OPTION)
def fetch_structures(ws: Workspace, args: Arguments) -> None:
    """Backfill missing structures in the API catalogue from the registry."""
    apis.fetch_structures(
        ws.api_catalogue,
        _read_api_requests(ws, args),
        _read_compound_registry(ws, args),
    )


@command()
def compute_descriptors(ws: Workspace, _: Arguments) -> None:
    """Compute descriptors from catalogued structures and merge them into the API catalogue."""
    apis.merge_descriptors(
        ws.api_catalogue, describe_structures(ws.api_catalogue.read())
    )


@command(REGISTRY_OPTION)
def merge_descriptors(ws: Workspace, args: Arguments) -> None:
    """Merge registry descriptors into the API catalogue, joining on structure."""
    apis.merge_descriptors(
        ws.api_catalogue, descriptors_by_structure(_read_compound_registry(ws, args))
    )


@command(*SHEET_OPTIONS)
def import_backup(ws: Workspace, args: Arguments) -> None:
    """Import manually entered descriptors for APIs without a structure."""
    apis.import_backup(ws.api_catalogue, args.sheets, args.format)


@command(*SHEET_OPTIONS)
def add_sheet_apis(ws: Workspace, args: Arguments) -> None:
    """Insert placeholder catalogue rows for new APIs found in lab sheets."""
    apis.add_sheet_apis(ws.api_catalogue, _read_formulation_sheet(ws, args))


@command(
    TARGET_API_OPTION, option("--lipids", "names of lipids", nargs="*", default=[])
)
def profile(ws: Workspace, args: Arguments) -> None:
    """Print the model input features for an API and any given lipids."""
    tables = ws.lab_tables()
    medians = compute_training_medians(tables.experiments, tables.api_catalogue)
    api_profiles = [get_api_profile(args.api, tables.api_catalogue, medians)]
    print(
        json.dumps(
            api_profiles + get_lipid_profiles(args.lipids, tables.lipid_catalogue),
            indent=2,
        )
    )


@command()
def lipid_space(ws: Workspace, _: Arguments) -> None:
    """Fit PCA on the lipid catalogue and save the resulting chemical space."""
    fitted_space = space.analyse_lipid_space(
        ws.lipid_catalogue.read(), ws.lipid_space_folder
    )
    fitted_space.model.variance_table(ws.spark).show()


@command()
def api_space(ws: Workspace, _: Arguments) -> None:
    """Fit PCA on the API catalogue and save the resulting chemical space."""
    fitted_space = space.analyse_api_space(ws.api_catalogue.read(), ws.api_space_folder)
    fitted_space.model.variance_table(ws.spark).show()


@command()
def dataset(ws: Workspace, args: Arguments) -> None:
    """Export the feature matrix and the labels as CSV."""
    print(
        "Written to",
        export_matrix(ws.lab_tables(), ws.reports_folder(args.command)).folder,
    )


@command(
    option("--n-trees", "size of the forest", type=int),
    MAX_DEPTH_OPTION,
    option("--min-leaf-rows", "fewest rows in a leaf", type=int),
)
def baseline(ws: Workspace, args: Arguments) -> None:
    """Train the random-forest baseline and report its error and feature importances."""
    report = train_forest(
        ws.lab_tables(), _build_settings(ForestSettings, args), saved=ws.saved
    )
    _write_reports(ws, args, importances=report.importances)


@command(
    TARGET_API_OPTION,
    COMMENT_OPTION,
    SPLIT_MODE_OPTION,
    option("--tuning-trials", "0 takes the settings as given", type=int, default=100),
    option("--n-trials", "mixtures to try", type=int),
    *BOOSTING_OPTIONS,
    *SEARCH_OPTIONS,
)
def train(ws: Workspace, args: Arguments) -> None:
    """Tune, fit and save the ensemble, search for the target API's best mixture and log the run."""
    boosting_settings = _build_settings(BoostingSettings, args)
    if args.tuning_trials and boosting_settings != BoostingSettings():
        raise ValueError(
            "Tuning chooses the settings; give your own with --tuning-trials 0"
        )
    run = run_training(
        ws.lab_tables(),
        ws,
        args.api,
        args.comment,
        split_mode=args.split_mode,
        config=_build_settings(SearchConfig, args),
        tuning=(
            TuningPlan(args.tuning_trials) if args.tuning_trials else boosting_settings
        ),
    )
    run.entry.show(vertical=True, truncate=False)
    print("Written to", run.reports_folder)


@command(
    TARGET_API_OPTION,
    ACQUISITION_MODE_OPTION,
    option("--beta", "weight of uncertainty, instead of the mode's", type=float),
    option("--gamma", "weight of novelty, instead of the mode's", type=float),
    option("--n-suggestions", "experiments to propose", type=int),
    option("--among-best", "pick only from this many best-scored candidates", type=int),
    option(
        "--start-from-best", "make the best score the first pick", action="store_true"
    ),
    *SEARCH_OPTIONS,
)
def suggest(ws: Workspace, args: Arguments) -> None:
    """Suggest the next experiments using the saved ensemble."""
    folders = (ws.ensemble_folder, ws.lipid_space_folder)
    config = _build_settings(SearchConfig, args)
    suggestions_df = suggest_experiments(
        ws.lab_tables(), args.api, *folders, config, saved=ws.saved
    )
    _write_reports(ws, args, suggestions=suggestions_df)


@command(
    option("--n-suggestions", "mixtures to keep per api", type=int), *SEARCH_OPTIONS
)
def screen(ws: Workspace, args: Arguments) -> None:
    """Suggest initial mixtures for every catalogued API without measurements."""
    folders = ws.ensemble_folder, ws.lipid_space_folder
    top_mixtures_df = screen_apis(
        ws.lab_tables(), *folders, _build_settings(SearchConfig, args)
    )
    _write_reports(ws, args, mixtures=top_mixtures_df)


@command(
    *SHEET_OPTIONS,
    option("--lipids", "sheet of the lipid catalogue", required=True),
    BACKUP_OPTION,
    REQUESTS_OPTION,
    REGISTRY_OPTION,
    option("--api", "name of the target api; the most studied by default"),
    SPLIT_MODE_OPTION,
    ACQUISITION_MODE_OPTION,
    *BOOSTING_OPTIONS,
    *SEARCH_OPTIONS,
)
def cycle(ws: Workspace, args: Arguments) -> None:
    """Import all sheets, refresh both catalogues, train, and suggest the next experiments."""
    inputs = Inbox(
        args.sheets, args.lipids, args.backup, args.requests, args.registry, args.format
    )
    suggestions_df = run_cycle(
        ws,
        inputs,
        args.api,
        split_mode=args.split_mode,
        config=_build_settings(SearchConfig, args),
        settings=_build_settings(BoostingSettings, args),
    )
    _write_reports(ws, args, suggestions=suggestions_df)


@command(*SHEET_OPTIONS)
def predict(ws: Workspace, args: Arguments) -> None:
    """Score the mixtures in lab sheets with the saved ensemble."""
    mixtures_df = sheets.distinct_experiments(_read_formulation_sheet(ws, args))
    ensemble = Ensemble.load(ws.spark, ws.ensemble_folder)
    predictions_df = ensemble.predict_mixtures(mixtures_df, "row_id", ws.lab_tables())
    _write_reports(
        ws,
        args,
        predictions=predictions_df.select(
            "row_id", "api", "ee_mean", "mean_ee", "uncertainty"
        ),
    )


@command(*SHEET_OPTIONS)
def retrain(ws: Workspace, args: Arguments) -> None:
    """Import new results, replace the saved ensemble and compare it with the old one."""
    catalogues = ws.api_catalogue.read(), ws.lipid_catalogue.read()
    comparison_df = retrain_with_sheet(
        _read_formulation_sheet(ws, args),
        ws.store.work,
        *catalogues,
        ws.ensemble_folder,
    )
    _write_reports(ws, args, comparison=comparison_df)


@command(
    POOL_OPTION,
    option("--within", "approximate, for 95%% within this factor", type=float),
)
def novelty(ws: Workspace, args: Arguments) -> None:
    """Find each candidate's nearest experiment using an index that is persisted for reuse."""
    tables = ws.lab_tables()
    tolerance = Accuracy(args.within) if args.within else 1.0
    novelty_index = RecipeNovelty.of(
        tables.experiments, tables.api_catalogue, tolerance, ws.saved
    )
    _write_reports(
        ws, args, candidates=novelty_index.of_candidates(_read_candidate_pool(ws, args))
    )


@command(
    POOL_OPTION,
    option("--coverage", "share of results to cover", type=float, default=COVERAGE),
)
def calibrate(ws: Workspace, args: Arguments) -> None:
    """Compute prediction intervals for candidates, calibrated on their measured results."""
    predictions_df = summarize_predictions(_read_candidate_pool(ws, args))
    intervals_df = Calibration.fit(predictions_df, args.coverage).with_verdicts(
        predictions_df
    )
    _write_reports(
        ws, args, intervals=intervals_df, coverage=coverage_by(intervals_df, "api")
    )


@command(
    option(
        "--ratios", "rising ratios to try", type=float, nargs="+", default=RATIO_STEPS
    )
)
def response(ws: Workspace, args: Arguments) -> None:
    """Report how the saved ensemble's prediction varies with the API-to-lipid ratio, per API."""
    ensemble = Ensemble.load(ws.spark, ws.ensemble_folder)
    training_df = build_training_dataset(ws.lab_tables(), ensemble.layout)
    features_df = materialize(
        training_df.select("api", "ee_mean", ensemble.layout.packed())
    )
    _write_reports(ws, args, curves=ratio_curves(ensemble, features_df, args.ratios))


@command(
    option("--modes", "acquisition modes to compare", nargs="+", choices=PRESETS),
    option("--start-size", "experiments known at first", type=int),
    option("--n-rounds", "times to train and pick", type=int),
    option("--picks-per-round", "experiments revealed each time", type=int),
    N_MEMBERS_OPTION,
    SEED_OPTION,
)
def replay(ws: Workspace, args: Arguments) -> None:
    """Backtest the acquisition modes on past experiments with their results withheld."""
    selected_df = campaign.replay(
        ws.lab_tables(), _build_settings(campaign.Campaign, args)
    )
    _write_reports(ws, args, picks=selected_df, progress=campaign.progress(selected_df))


@command(option("records", "Parquet table of finished runs"))
def save_runs(ws: Workspace, args: Arguments) -> None:
    """Append finished runs to the run log."""
    records_df = read_sheet(ws.spark, args.records, schemas.RUN_RECORDS_SCHEMA)
    _write_reports(ws, args, rejected=runs.save_runs(records_df, ws.run_log))


@command()
def history(ws: Workspace, args: Arguments) -> None:
    """Report the best predicted efficiency over time."""
    _write_reports(ws, args, trend=runs.run_history(ws.run_log))


@command(
    option("stream", "the table to keep current", choices=STREAMS),
    option("folder", "where Parquet files arrive"),
    option(
        "--interval", "keep running and look for files this often, such as '1 minute'"
    ),
    option("--files-per-batch", "most files to read at a time", type=int),
)
def follow(ws: Workspace, args: Arguments) -> None:
    """Process the files that have arrived since the last checkpoint."""
    feed = Feed(
        args.folder,
        ws.checkpoint_folder(args.stream),
        args.files_per_batch,
        args.interval,
    )
    STREAMS[args.stream](ws, feed).awaitTermination()


@command(option("table", "name of a stored table, such as run_log"))
def compact(ws: Workspace, args: Arguments) -> None:
    """Compact a table into a single version and list the superseded folders."""
    table = ws.table(args.table)
    table.compact()
    print(*table.superseded(), sep="\n")


@command(
    option("name", "one of: %(choices)s", choices=ANALYSES, metavar="name"),
    option("data_dir", "folder of Parquet tables"),
)
def analyse(ws: Workspace, args: Arguments) -> None:
    """Run a built-in analysis on a folder of tables and save the result as a report."""
    _write_reports(
        ws, args, **{args.name: ANALYSES[args.name](ws.spark, args.data_dir)}
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lipomix", description="Run the laboratory's jobs."
    )
    parser.add_argument(
        "--report-format", choices=("parquet", "csv"), default="parquet"
    )
    parser.add_argument(
        "workspace", help="folder of the stored tables, models and reports"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lipomix").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    try:
        handler(Workspace(get_session(), args.workspace), args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"{args.command}: {error}") from error


def _write_reports(ws: Workspace, args: Arguments, **reports: DataFrame) -> None:
    """Write the reports in full and print the first rows of each."""
    materialized_reports = {
        name: materialize(report) for name, report in reports.items()
    }
    folder = publish_reports(
        ws.reports_folder(args.command), materialized_reports, args.report_format
    )
    for name, report in materialized_reports.items():
        print(f"{folder}/{name}")
        report.show(truncate=80)


def _preview_changes(
    ws: Workspace,
    args: Arguments,
    diff_fn: Callable,
    stored_table: StoredTable,
    edition: DataFrame,
) -> None:
    work_df = ws.store.work.read_or_empty(schemas.FORMULATIONS_SCHEMA)
    changes_df = materialize(
        diff_fn(stored_table.read_or_empty(edition.schema), edition, work_df)
    )
    _write_reports(
        ws, args, changes=changes_df, losses=editions.get_lossy_changes(changes_df)
    )


def _build_settings[T](settings_cls: type[T], args: Arguments) -> T:
    """Build a settings dataclass, overriding its defaults with any CLI arguments provided."""
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(settings_cls)
    }
    return settings_cls(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _read_formulation_sheet(ws: Workspace, args: Arguments) -> DataFrame:
    return read_sheet(
        ws.spark, args.sheets, schemas.FORMULATION_SHEET_SCHEMA, args.format
    )


def _read_candidate_pool(ws: Workspace, args: Arguments) -> DataFrame:
    return read_sheet(ws.spark, args.pool, schemas.CANDIDATE_POOL_SCHEMA)


def _read_api_requests(ws: Workspace, args: Arguments) -> DataFrame:
    return read_sheet(ws.spark, args.requests, schemas.API_REQUESTS_SCHEMA)


def _read_compound_registry(ws: Workspace, args: Arguments) -> DataFrame:
    return read_sheet(ws.spark, args.registry, schemas.COMPOUND_REGISTRY_SCHEMA)
