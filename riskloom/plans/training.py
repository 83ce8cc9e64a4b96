"""Train, cross-validate and tune the loan default classifier on the deployed features."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.ml.examples import PreparedDataset
from riskloom.ml.learners import BoostingSettings, build_gbt_classifier
from riskloom.ml.sample_fits import SampledFolds
from riskloom.ml.tuning import Search, Trial, get_best_trial, with_score_cache
from riskloom.ml.validation import FoldScore, cross_validate, mean_auc, prepare_folds
from riskloom.operators.sampling import stratified_split
from riskloom.plans.feature_tables import HistoryJoiner, build_feature_table
from riskloom.plans.model import PREDICTION, PROBABILITY, DefaultModel
from riskloom.plans.origin import describe_origin
from riskloom.plans.preprocessing import (
    get_required_history_features,
    build_preprocessor,
)
from riskloom.plans.roles import SEED
from riskloom.session import run_concurrently
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.sources.storage import join_path, resolve_work_dir
from riskloom.sources.tables import read_table, create_small_df, write_table

DEFAULT_BOOSTING_SETTINGS = BoostingSettings()
DEFAULT_SEARCH = Search()
PREDICTION_COLUMNS = (APPLICANT_ID, LABEL, "split", PROBABILITY, PREDICTION)


@dataclass(frozen=True)
class Experiment:
    """A materialized feature table with a train/test ``split`` column, and a random seed.

    If ``inputs`` is set, models use only those features, and the table includes only the history
    features they require.
    """

    table: DataFrame
    feature_set: str
    seed: int
    inputs: Sequence[str] | None = None

    @classmethod
    def build(
        cls,
        applications: DataFrame,
        history_dir: str,
        feature_set: str = "final",
        seed: int = SEED,
        inputs: Sequence[str] | None = None,
    ) -> "Experiment":
        """Build an experiment by joining history features to applications with a ``split`` column.

        Features are computed independently per applicant, so all folds can share one table
        without leakage.
        """
        work_dir = resolve_work_dir(applications.sparkSession)
        history_features = get_required_history_features(inputs)
        table = build_feature_table(
            applications, history_dir, work_dir, feature_set, history_features
        )
        return cls(table, feature_set, seed, inputs)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        feature_set: str = "final",
        seed: int = SEED,
    ) -> "Experiment":
        """Build an experiment from the tables in ``data_dir``, with an 80/20 train/test split."""
        return cls.build(
            split_applications(spark, data_dir, seed), data_dir, feature_set, seed
        )

    @property
    def train(self) -> DataFrame:
        """The training set: the only rows to use for preprocessing statistics, tuning and fitting."""
        return self.table.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The holdout set."""
        return self.table.filter("split = 'test'")

    def folds(
        self, encoding: str = "target", cross_fit: bool = False
    ) -> list[PreparedDataset]:
        """Split the training set into three folds and fit the preprocessing separately for each."""
        preprocessor = build_preprocessor(
            encoding, cross_fit, self.seed, inputs=self.inputs
        )
        return prepare_folds(self.train, preprocessor)

    def examples(self, cross_fit: bool = False) -> PreparedDataset:
        """Fit the preprocessing on the full training set and return the prepared dataset."""
        preprocessor = build_preprocessor(
            cross_fit=cross_fit, seed=self.seed, inputs=self.inputs
        )
        dataset = preprocessor.examples(self.train)
        if unknown_inputs := sorted(set(self.inputs or ()) - set(dataset.inputs)):
            raise ValueError(f"unknown inputs: {', '.join(unknown_inputs)}")
        return dataset

    def fit(
        self, model_dir: str, settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS
    ) -> DefaultModel:
        """Fit preprocessing and classifier on the training set, then save and reload the model."""
        return self._fit(self.examples(), model_dir, settings)

    def tune(
        self,
        folds: Sequence[PreparedDataset],
        model_dir: str,
        origin: str,
        search: Search = DEFAULT_SEARCH,
        concurrent_actions: Sequence[Callable[[], object]] = (),
    ) -> DefaultModel:
        """Tune hyperparameters on ``folds``, write ``tuning_trials``, then fit and save the best model.

        An interrupted search resumes after its last completed trial if ``origin`` is unchanged.
        A trial uses one core per fold, so ``concurrent_actions`` run on the remaining cores and
        all finish before the model is saved. If none are given, the idle cores speculatively fit
        the hyperparameters that are likely to be tried next.
        """
        spark = self.table.sparkSession
        run_id = hashlib.sha256(f"{origin} {search.sample_rows}".encode()).hexdigest()[
            :16
        ]

        def run_trials() -> list[Trial]:
            sampled_folds = SampledFolds(folds, search.sample_rows)
            evaluate = with_score_cache(
                spark,
                join_path(model_dir, "tuning_progress", run_id),
                lambda settings: sampled_folds.validation_auc(settings, self.seed),
            )
            try:
                return search.run(
                    evaluate,
                    self.seed,
                    None if concurrent_actions else sampled_folds.expect,
                )
            finally:
                sampled_folds.finish()

        trials, dataset, *_ = run_concurrently(
            run_trials, self.examples, *concurrent_actions
        )
        write_table(build_trial_report(spark, trials), model_dir, "tuning_trials")
        return self._fit(dataset, model_dir, get_best_trial(trials).settings, origin)

    def _fit(
        self,
        dataset: PreparedDataset,
        model_dir: str,
        settings: BoostingSettings,
        origin: str = "",
    ) -> DefaultModel:
        classifier = build_gbt_classifier(settings, self.seed).fit(dataset.training)
        history_joiner = HistoryJoiner(
            featureSet=self.feature_set,
            features=get_required_history_features(self.inputs),
        )
        DefaultModel.save(
            model_dir, history_joiner, dataset.preprocessing, classifier, origin
        )
        return DefaultModel.load(self.table.sparkSession, model_dir)


def split_applications(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Read the labelled applications and add a stratified train/test ``split`` column."""
    applications = read_table(spark, data_dir, "applications")
    return stratified_split(applications, APPLICANT_ID, LABEL, seed).drop("in_sample")


def build_fold_report(spark: SparkSession, scores: Sequence[FoldScore]) -> DataFrame:
    """Return the row counts and AUCs of each fold, with the mean AUCs across folds."""
    mean_aucs = [mean_auc(split_scores) for split_scores in zip(*scores)]
    rows = (
        (
            fold,
            train.rows + validation.rows,
            train.rows,
            validation.rows,
            train.auc,
            validation.auc,
            *mean_aucs,
        )
        for fold, (train, validation) in enumerate(scores)
    )
    schema = (
        "fold int, total_rows bigint, fit_rows bigint, validation_rows bigint, train_auc double,"
        " validation_auc double, mean_train_auc double, mean_validation_auc double"
    )
    return create_small_df(spark, rows, schema)


def build_trial_report(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per tuning trial, with its hyperparameters and score.

    MLlib trees have no leaf limit or L1/L2 penalties, so those columns are null.
    """
    best_trial = get_best_trial(trials)
    rows = (
        (
            trial_number,
            *astuple(trial.settings),
            None,
            None,
            None,
            trial.score,
            trial is best_trial,
        )
        for trial_number, trial in enumerate(trials, start=1)
    )
    schema = (
        "trial int, max_depth int, learning_rate double, tree_count int, min_leaf_rows int,"
        " row_fraction double, column_fraction double, max_leaves int, l1_penalty double,"
        " l2_penalty double, mean_validation_auc double, is_best boolean"
    )
    return create_small_df(spark, rows, schema)


def train_default_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[Experiment, DefaultModel]:
    """Train the untuned model on the tables in ``data_dir`` and save it to ``<output_dir>/model``."""
    experiment = Experiment.from_folder(spark, data_dir)
    return experiment, experiment.fit(join_path(output_dir, "model"))


def train_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the untuned model, then reload it and score every application."""
    experiment, model = train_default_model(
        spark, data_dir, resolve_work_dir(spark, output_dir)
    )
    return model.score(experiment.table).select(*PREDICTION_COLUMNS)


def cross_validate_model(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Run 3-fold cross-validation on the training set to estimate model quality and overfitting."""
    folds = Experiment.from_folder(spark, data_dir).folds()
    return build_fold_report(
        spark, cross_validate(folds, build_gbt_classifier(settings, SEED))
    )


def tune_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: Search = DEFAULT_SEARCH,
) -> DataFrame:
    """Cross-validate hyperparameter sets (30 by default), save the best model and return the trials."""
    model_dir = join_path(resolve_work_dir(spark, output_dir), "model")
    applications = split_applications(spark, data_dir)
    train_df = applications.filter("split = 'train'")
    experiment, origin = run_concurrently(
        lambda: Experiment.build(applications, data_dir),
        lambda: describe_origin("tuning", train_df, data_dir, "final", seed=SEED),
    )
    experiment.tune(experiment.folds(), model_dir, origin, search)
    return read_table(spark, model_dir, "tuning_trials")


def union_train_test(
    train_df: DataFrame, test_df: DataFrame | None = None
) -> DataFrame:
    """Union the training and test sets into one DataFrame with a ``split`` column."""
    tagged_df = train_df.withColumn("split", F.lit("train"))
    return (
        tagged_df
        if test_df is None
        else tagged_df.unionByName(test_df.withColumn("split", F.lit("test")))
    )
