"""Preprocessing stages that turn applications and their history features into model inputs.

Every stage is fitted on labelled applications only. The reports in this module save the fitted
model, reload it, and apply it to both labelled and new applications.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.ml.encoders import OrdinalEncoder, TargetEncoder
from riskloom.ml.examples import CODE_FOLD, CODE_FOLDS, InputAssembler, Preprocessor
from riskloom.ml.imputers import FillModel, ModeImputer, NumericImputer
from riskloom.ml.numeric import PolynomialProducts, PrincipalComponents, Standardizer
from riskloom.ml.stage import Stage, load_model, save_model
from riskloom.operators.quantiles import approximate_medians
from riskloom.operators.reshape import melt_by_position, melt, union_with_label
from riskloom.operators.sampling import stratified_folds
from riskloom.plans import rules
from riskloom.plans.feature_tables import build_feature_table
from riskloom.plans.roles import CATEGORY, HOUSING, NUMERIC, EXTERNAL_SCORES, SEED
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.sources.storage import join_path, resolve_work_dir
from riskloom.sources.tables import (
    read_table,
    read_tables,
    create_small_df,
    write_table,
)

SOURCE = "source_table"

# The strongest predictors, which are also expanded into squares and pairwise interaction terms.
POLYNOMIAL_INPUTS = (
    *EXTERNAL_SCORES,
    "credit_income_ratio",
    "annuity_income_ratio",
    "credit_annuity_ratio",
)


class ApplicationCleaner(Transformer, Stage):
    """Pipeline stage that applies ``rules.clean_application_rows``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return rules.clean_application_rows(dataset)


class ApplicationRatios(Transformer, Stage):
    """Pipeline stage that applies ``rules.add_application_ratios``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return rules.add_application_ratios(dataset)


def build_categorical_stages(encoding: str, fold: str | None = None) -> list[Estimator]:
    """Return the stages for the ``target``, ``mode_target`` or ``mode_ordinal`` encoding."""
    target_encoder = TargetEncoder(
        inputCols=CATEGORY, keyCol=APPLICANT_ID, labelCol=LABEL, foldCol=fold
    )
    match encoding:
        case "target":
            return [target_encoder]
        case "mode_target":
            return [ModeImputer(inputCols=CATEGORY), target_encoder]
        case "mode_ordinal":
            ordinal_encoder = OrdinalEncoder(inputCols=CATEGORY, keyCol=APPLICANT_ID)
            return [ModeImputer(inputCols=CATEGORY), ordinal_encoder]
    raise ValueError(f"unknown encoding {encoding!r}")


def build_housing_stages(filled: Sequence[str] = HOUSING) -> list[Estimator]:
    """Return stages that impute ``filled``, then standardise the housing columns and apply PCA."""
    return [
        NumericImputer(inputCols=filled),
        Standardizer(inputCols=HOUSING),
        PrincipalComponents(
            inputCols=HOUSING, outputPrefix="pca_housing", isCentred=True
        ),
    ]


def build_numeric_stages() -> list[Estimator | Transformer]:
    """Return all stages that run before categorical encoding."""
    return [
        ApplicationCleaner(),
        *build_housing_stages(filled=NUMERIC + HOUSING),
        ApplicationRatios(),
        PolynomialProducts(inputCols=POLYNOMIAL_INPUTS),
    ]


def build_preprocessor(
    encoding: str | None = "target",
    cross_fit: bool = False,
    seed: int = SEED,
    numeric_model: PipelineModel | None = None,
    inputs: Sequence[str] | None = None,
) -> Preprocessor:
    """Build the full preprocessor for applications already joined with their history features.

    ``numeric_model`` holds the stages from ``build_numeric_stages``, already fitted on the same
    training rows. ``inputs`` restricts the model inputs to the given columns. If ``encoding`` is
    ``None``, categorical encoding is deferred to ``Preprocessor.examples_per_encoding``.
    """
    stages = [
        *(numeric_model.stages if numeric_model else build_numeric_stages()),
        *(
            build_categorical_stages(encoding, CODE_FOLD if cross_fit else None)
            if encoding
            else ()
        ),
        InputAssembler(skipCols=[APPLICANT_ID, LABEL], keepCols=inputs),
    ]
    return Preprocessor(Pipeline(stages=stages), APPLICANT_ID, LABEL, seed, cross_fit)


def get_required_history_features(inputs: Sequence[str] | None) -> list[str] | None:
    """Return the features that the model inputs may depend on; ``None`` means all features."""
    if inputs is None:
        return None
    return [
        *inputs,
        *(rules.TOTAL_CREDIT_FEATURES if "ratio_total_credit_income" in inputs else ()),
    ]


def impute_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute numeric and housing columns with exact training medians; return one row per value."""
    output_dir = resolve_work_dir(spark, output_dir)
    columns = NUMERIC + HOUSING
    cleaned_df = rules.clean_application_rows(_read_all_applications(spark, data_dir))
    model = _fit_and_reload(NumericImputer(inputCols=columns), cleaned_df, output_dir)
    imputed_df = model.transform(cleaned_df).select(SOURCE, APPLICANT_ID, *columns)
    stored_df = write_table(imputed_df, output_dir, "filled_applications")
    return melt(stored_df, columns, [SOURCE, APPLICANT_ID], value="filled_value")


def approx_median_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the numeric imputation values in a single pass, using approximate medians."""
    cleaned_df = rules.clean_application_rows(
        read_table(spark, data_dir, "applications")
    )
    medians = approximate_medians(cleaned_df, NUMERIC + HOUSING).collect()
    model = FillModel(fillValues={row.column_name: row.median for row in medians})
    save_model(model, join_path(resolve_work_dir(spark, output_dir), "fitted"))
    schema = "column_name string, value_count bigint, missing_count bigint, fill_value double"
    return create_small_df(spark, medians, schema)


def impute_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute the categorical columns with their most frequent training value."""
    return _fit_transform(
        spark, data_dir, output_dir, ModeImputer(inputCols=CATEGORY), CATEGORY
    )


def scale_housing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and standardise the housing columns using training statistics."""
    return _fit_transform(
        spark,
        data_dir,
        output_dir,
        Pipeline(stages=build_housing_stages()[:2]),
        HOUSING,
    )


def housing_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a PCA that explains over 90% of the housing variance; return the loadings."""
    housing_df = read_table(spark, data_dir, "applications").select(*HOUSING)
    model = Pipeline(stages=build_housing_stages()).fit(housing_df)
    save_model(model, join_path(resolve_work_dir(spark, output_dir), "fitted"))
    components = zip(model.stages[-1]["loadings"], model.stages[-1]["explainedRatios"])
    rows = (
        (component, column, loading, explained_ratio)
        for component, (loadings, explained_ratio) in enumerate(components, start=1)
        for column, loading in zip(HOUSING, loadings)
    )
    schema = "component int, column_name string, loading double, explained_ratio double"
    return create_small_df(spark, rows, schema)


def housing_component_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the applications with their housing PCA scores; return one row per score."""
    output_dir = resolve_work_dir(spark, output_dir)
    applications_df = _read_all_applications(spark, data_dir)
    model = _fit_and_reload(
        Pipeline(stages=build_housing_stages()), applications_df, output_dir
    )
    stored_df = write_table(
        model.transform(applications_df), output_dir, "compressed_applications"
    )
    return melt_by_position(
        stored_df, model.stages[-1].output_columns, [SOURCE, APPLICANT_ID]
    ).selectExpr(SOURCE, APPLICANT_ID, "position + 1 AS component", "value AS score")


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external scores and three ratios with all their squares and pairwise products."""
    ratios_df = rules.add_application_ratios(
        read_table(spark, data_dir, "applications")
    )
    inputs_df = ratios_df.select(APPLICANT_ID, *POLYNOMIAL_INPUTS)
    return PolynomialProducts(inputCols=POLYNOMIAL_INPUTS).transform(inputs_df)


def ordinal_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute the categorical columns and encode them by index in the sorted training levels."""
    encoder = Pipeline(stages=build_categorical_stages("mode_ordinal"))
    return _fit_transform(spark, data_dir, output_dir, encoder, CATEGORY)


def target_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode the categorical columns with their smoothed training default rates."""
    (encoder,) = build_categorical_stages("target")
    return _fit_transform(spark, data_dir, output_dir, encoder, CATEGORY)


def target_encode_crossfit(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Target-encode the training rows with out-of-fold statistics, using five folds."""
    applications_df = read_table(spark, data_dir, "applications").select(
        APPLICANT_ID, LABEL, *CATEGORY
    )
    folds_df = stratified_folds(applications_df, APPLICANT_ID, LABEL, seed, CODE_FOLDS)
    (encoder,) = build_categorical_stages("target", fold="fold")
    return (
        encoder.fit(folds_df)
        .transform(folds_df)
        .select(APPLICANT_ID, LABEL, "fold", *CATEGORY)
    )


def model_input_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deployed model's inputs for all applications and return them in long format."""
    output_dir = resolve_work_dir(spark, output_dir)
    features_df = build_feature_table(
        _read_all_applications(spark, data_dir), data_dir, output_dir
    )
    model = _fit_and_reload(build_preprocessor().pipeline, features_df, output_dir)
    id_cols = [SOURCE, APPLICANT_ID, LABEL]
    input_cols = model.stages[-1]["inputCols"]
    stored_df = write_table(
        model.transform(features_df).select(*id_cols, *input_cols),
        output_dir,
        "model_inputs",
    )
    return melt(stored_df, input_cols, id_cols, "feature", "feature_value")


def _read_all_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_with_label(
        read_tables(spark, data_dir, ["applications", "new_applications"]), SOURCE
    )


def _fit_and_reload(
    estimator: Estimator, applications_df: DataFrame, output_dir: str
) -> Transformer:
    model_dir = join_path(output_dir, "fitted")
    save_model(
        estimator.fit(applications_df.filter(F.col(SOURCE) == "applications")),
        model_dir,
    )
    return load_model(applications_df.sparkSession, model_dir)


def _fit_transform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    estimator: Estimator,
    columns: Sequence[str],
) -> DataFrame:
    applications_df = _read_all_applications(spark, data_dir).select(
        SOURCE, APPLICANT_ID, LABEL, *columns
    )
    model = _fit_and_reload(
        estimator, applications_df, resolve_work_dir(spark, output_dir)
    )
    return model.transform(applications_df.drop(LABEL))
