"""Command-line interface. Each job function is a subcommand, and its parameters are the options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.ml.sample_fits import SAMPLE_ROWS
from riskloom.ml.tuning import NUM_TRIALS, Search
from riskloom.operators.columns import lowercase_column_names
from riskloom.operators.evaluation import DECISION_THRESHOLD
from riskloom.plans import (
    associations,
    exploration,
    forms,
    history_levels,
    profiles,
    scoring,
)
from riskloom.plans.deliveries import BureauStore
from riskloom.plans.feature_tables import build_feature_table
from riskloom.plans.final_model import run_final_model
from riskloom.plans.ingest import history_coverage, ingest_sources, read_sources
from riskloom.plans.model import DefaultModel
from riskloom.plans.recipes import FEATURE_SETS
from riskloom.plans.roles import SEED
from riskloom.plans.selection import history_uplift, run_selection, selected_inputs
from riskloom.plans.training import Experiment, union_train_test, cross_validate_model
from riskloom.session import start_session
from riskloom.sources.csv_files import read_csv
from riskloom.sources.schemas import CSV_LINES, FORM_REQUESTS, NEW_APPLICATIONS
from riskloom.sources.tables import read_path, read_table, write_table
from riskloom.streaming import history, requests
from riskloom.streaming.runner import read_file_stream

REPORTS = {
    report_fn.__name__: report_fn
    for report_fn in (
        history_coverage,
        profiles.column_profile,
        profiles.approx_column_profile,
        profiles.missing_report,
        profiles.anomaly_report,
        profiles.value_frequencies,
        profiles.category_entropy,
        profiles.columns_to_drop,
        profiles.history_histograms,
        profiles.histogram_by_target,
        profiles.target_rate_by_value,
        profiles.largest_bureau_amounts,
        associations.application_hypothesis_tests,
        associations.chi_square_vs_target,
        associations.cramers_v_matrix,
        associations.correlated_category_pairs,
        associations.application_kendall_matrix,
        associations.approx_kendall_matrix,
        associations.correlated_feature_pairs,
        associations.wide_feature_target_ranking,
        associations.mean_confidence_intervals,
        cross_validate_model,
        history_uplift,
    )
}

_CHOICES = {
    "table": exploration.EXPLORATION_CONFIGS,
    "name": REPORTS,
    "feature_set": FEATURE_SETS,
}
_HELP = {
    "application_dir": "folder for the train and test tables",
    "applications": "an application table, as Parquet or as a path ending in .csv",
    "arrivals": "folder in which Parquet files arrive",
    "buckets": "how many buckets the stored loans are dealt into, fixed by the first batch",
    "data_dir": "folder that holds the applications and the six history tables",
    "feature_set": "which history features to add",
    "form_requests": "Parquet table of raw loan forms",
    "history_dir": "folder of the history tables",
    "interval": "keep running, with a batch this often, such as '30 seconds'",
    "levels_dir": "folder of the category levels that the wide features count",
    "lines": "Parquet table of delivered CSV lines",
    "model_dir": "folder of the model and its reports",
    "name": "the report to write",
    "output_dir": "folder for the results",
    "sample_dir": "folder for the seven sample tables",
    "sample_rows": "the most labelled rows that one fit of a search sees",
    "seed": "seed of all random draws",
    "selection_dir": "folder written by select-features; the model then uses just its inputs",
    "single_line": "no text holds a line break, which saves the pass that looks for them",
    "source_dir": "folder that holds <table>.csv for the seven sources",
    "table": "the history table to explore",
    "test": "labelled applications to hold out",
    "threshold": "reject above this probability of default",
    "train": "labelled applications to learn from",
    "trials": "how many settings to try",
}


def ingest(
    spark: SparkSession,
    source_dir: str,
    application_dir: str,
    history_dir: str,
    sample_dir: str,
    seed: int = SEED,
    single_line: bool = False,
) -> None:
    """Ingest the seven CSV sources into compact train, test, history and sample tables."""
    sources = read_sources(spark, source_dir, single_line)
    ingest_sources(sources, application_dir, history_dir, sample_dir, seed).show(
        truncate=False
    )


def screen(spark: SparkSession, applications: str, output_dir: str) -> None:
    """Profile each application column: missing values, diversity and association with default."""
    exploration.write_screening_report(
        _read_applications(spark, applications), output_dir
    )


def explore(
    spark: SparkSession,
    table: str,
    applications: str,
    history_dir: str,
    output_dir: str,
) -> None:
    """Profile one history table, full or sampled, and its features' association with default."""
    exploration.write_history_reports(
        table, _read_applications(spark, applications), history_dir, output_dir
    )


def report(spark: SparkSession, name: str, data_dir: str, output_dir: str) -> None:
    """Write one data-quality or statistical report and show its first rows."""
    write_table(REPORTS[name](spark, data_dir), output_dir, name).show()


def features(
    spark: SparkSession,
    applications: str,
    history_dir: str,
    output_dir: str,
    feature_set: str = "final",
    levels_dir: str = "",
) -> None:
    """Join history features onto any application table and write the result."""
    applications_df = _read_applications(spark, applications)
    if not levels_dir:
        build_feature_table(applications_df, history_dir, output_dir, feature_set)
    elif feature_set == "wide":
        levels = history_levels.load_levels(spark, levels_dir)
        features_df = history_levels.with_wide_history_features(
            applications_df, history_dir, levels
        )
        write_table(features_df, output_dir, "feature_table_wide")
    else:
        raise ValueError("only the wide features count category levels")


def learn_levels(
    spark: SparkSession, train: str, history_dir: str, levels_dir: str
) -> None:
    """Fit and save the category levels of the labelled applicants' history."""
    history_levels.fit_levels(_read_applications(spark, train), history_dir, levels_dir)


def select_features(
    spark: SparkSession,
    train: str,
    history_dir: str,
    model_dir: str,
    seed: int = SEED,
    sample_rows: int = SAMPLE_ROWS,
) -> None:
    """Compare estimators and encodings, eliminate weak features and save the resulting model."""
    train_df = _read_applications(spark, train)
    run_selection(train_df, history_dir, model_dir, seed, sample_rows=sample_rows)
    read_table(spark, model_dir, "leaderboard").orderBy("model_rank").show()


def train_model(
    spark: SparkSession, train: str, history_dir: str, model_dir: str, seed: int = SEED
) -> None:
    """Train and save the loan-default classifier without hyperparameter tuning."""
    Experiment.build(
        union_train_test(_read_applications(spark, train)), history_dir, seed=seed
    ).fit(model_dir)


def final_model(
    spark: SparkSession,
    train: str,
    test: str,
    history_dir: str,
    model_dir: str,
    seed: int = SEED,
    trials: int = NUM_TRIALS,
    sample_rows: int = SAMPLE_ROWS,
    selection_dir: str = "",
) -> None:
    """Tune and save the loan-default classifier; report holdout metrics, explanations and costs."""
    applications_df = union_train_test(
        _read_applications(spark, train), _read_applications(spark, test)
    )
    selected_features = selected_inputs(spark, selection_dir) if selection_dir else None
    search_config = Search(trials=trials, sample_rows=sample_rows)
    run_final_model(
        applications_df, history_dir, model_dir, seed, search_config, selected_features
    )
    read_table(spark, model_dir, "roc_auc").show(truncate=False)


def score(
    spark: SparkSession,
    model_dir: str,
    applications: str,
    history_dir: str,
    output_dir: str,
) -> None:
    """Write each application's probability of default and predicted class."""
    model = DefaultModel.load(spark, model_dir)
    scoring.score_applications(
        model, _read_applications(spark, applications), history_dir, output_dir
    )


def explain(
    spark: SparkSession,
    model_dir: str,
    applications: str,
    history_dir: str,
    output_dir: str,
) -> None:
    """Write the per-feature contributions to each application's score."""
    model = DefaultModel.load(spark, model_dir)
    scoring.explain_applications(
        model, _read_applications(spark, applications), history_dir, output_dir
    )


def decide(
    spark: SparkSession,
    form_requests: str,
    model_dir: str,
    history_dir: str,
    output_dir: str,
    threshold: float = DECISION_THRESHOLD,
) -> None:
    """Validate loan forms and write a decision and explanation for each."""
    requests_df = read_path(spark, form_requests, FORM_REQUESTS)
    model = DefaultModel.load(spark, model_dir)
    forms.decide_requests(requests_df, model, history_dir, output_dir, threshold)


def merge_bureau(spark: SparkSession, lines: str, history_dir: str) -> None:
    """Merge incoming CSV lines into the stored bureau history and refresh its features."""
    store = BureauStore(spark, history_dir).start(
        read_table(spark, history_dir, "bureau")
    )
    store.merge(read_path(spark, lines, CSV_LINES))


def stream_payments(
    spark: SparkSession,
    arrivals: str,
    output_dir: str,
    interval: str = "",
    buckets: int = history.LOAN_BUCKETS,
) -> None:
    """Incrementally update the repayment features from a file stream of payments."""
    payments_df = read_file_stream(spark, arrivals, "installments_payments")
    history.track_installment_features(
        payments_df, output_dir, interval, buckets
    ).awaitTermination()


def stream_snapshots(
    spark: SparkSession, arrivals: str, output_dir: str, interval: str = ""
) -> None:
    """Track each loan's latest status from a file stream of snapshots."""
    snapshots_df = read_file_stream(spark, arrivals, "pos_cash_balance")
    history.track_loan_status(snapshots_df, output_dir, interval).awaitTermination()


def stream_features(
    spark: SparkSession,
    arrivals: str,
    history_dir: str,
    output_dir: str,
    interval: str = "",
) -> None:
    """Enrich a stream of loan forms with history features."""
    requests_df = read_file_stream(spark, arrivals, "form_requests")
    requests.enrich_requests(
        requests_df, history_dir, output_dir, interval
    ).awaitTermination()


def stream_decisions(
    spark: SparkSession,
    arrivals: str,
    model_dir: str,
    history_dir: str,
    output_dir: str,
    threshold: float = DECISION_THRESHOLD,
    interval: str = "",
) -> None:
    """Accept or reject loan forms as they arrive."""
    requests_df = read_file_stream(spark, arrivals, "form_requests")
    model = DefaultModel.load(spark, model_dir)
    requests.decide_requests(
        requests_df, model, history_dir, output_dir, threshold, interval
    ).awaitTermination()


JOBS = (
    ingest,
    screen,
    explore,
    report,
    features,
    learn_levels,
    select_features,
    train_model,
    final_model,
    score,
    explain,
    decide,
    merge_bureau,
    stream_payments,
    stream_snapshots,
    stream_features,
    stream_decisions,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        "riskloom", description="Credit-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        _add_job_arguments(
            subparsers.add_parser(name, help=job.__doc__, description=job.__doc__), job
        )
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    options.pop("job")(start_session(), **options)


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., None]
) -> None:
    subparser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        kwargs = {"help": _HELP[parameter.name]}
        if parameter.annotation is bool:
            kwargs["action"] = "store_true"
        else:
            kwargs |= {
                "type": parameter.annotation,
                "choices": _CHOICES.get(parameter.name),
            }
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default:
            kwargs |= {
                "default": parameter.default,
                "help": f"{kwargs['help']} (%(default)s)",
            }
        subparser.add_argument(flag, **kwargs)


def _read_applications(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled or unlabelled applications from CSV or Parquet, keeping all columns."""
    if path.rstrip("/").endswith(".csv"):
        return read_csv(spark, path, NEW_APPLICATIONS)
    return lowercase_column_names(read_path(spark, path))
