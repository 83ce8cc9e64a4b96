"""Validate, score and explain loan form requests. The streaming jobs share these steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.parsing import parse_typed_number
from riskloom.operators.cleaning import fill_constant
from riskloom.operators.evaluation import DECISION_THRESHOLD
from riskloom.operators.joins import SkewAwareLookup
from riskloom.plans.feature_tables import applicant_features
from riskloom.plans.model import PROBABILITY, DefaultModel
from riskloom.plans.roles import EXTERNAL_SCORES
from riskloom.plans.scoring import (
    explode_contributions,
    compute_contributions,
    sort_by_abs_contribution,
    build_waterfall,
)
from riskloom.plans.training import train_default_model
from riskloom.sources.schemas import APPLICANT_ID, NEW_APPLICATIONS, REQUEST_ID
from riskloom.sources.storage import checkpoint, resolve_work_dir
from riskloom.sources.tables import read_table, write_table, write_tables

REQUIRED_NUMERIC_FIELDS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_birth",
)
OPTIONAL_NUMERIC_FIELDS = (
    "amt_goods_price",
    "cnt_children",
    "days_employed",
    *EXTERNAL_SCORES,
)
REQUEST_KEYS = (REQUEST_ID, "submitted_at", APPLICANT_ID)


class HistoryFeatureLookup:
    """Materialized per-applicant history features for many-to-one joins on applicant ID."""

    def __init__(
        self,
        spark: SparkSession,
        history_dir: str,
        feature_set: str,
        batch: DataFrame | None = None,
    ):
        features_df = applicant_features(spark, history_dir, feature_set, batch)
        materialized_df = write_table(
            features_df, resolve_work_dir(spark), "applicant_features"
        )
        self.lookup = SkewAwareLookup(materialized_df, APPLICANT_ID)
        self.names = materialized_df.drop(APPLICANT_ID).columns

    def extend(self, df: DataFrame) -> DataFrame:
        """Join history features to each row, filling with 0 for applicants without history."""
        enriched_df = fill_constant(self.lookup.extend(df), 0, self.names)
        return enriched_df.select(*df.columns, *self.names)


def validate_requests(raw_requests: DataFrame) -> DataFrame:
    """Deduplicate by request ID and add ``is_valid`` and ``bad_fields``, keeping raw values."""
    required_fields = {APPLICANT_ID: F.col(APPLICANT_ID)}
    required_fields |= {
        name: parse_typed_number(F.col(name)) for name in REQUIRED_NUMERIC_FIELDS
    }
    bad_fields = F.concat_ws(
        ",", *(F.when(value.isNull(), name) for name, value in required_fields.items())
    )
    validated_df = raw_requests.dropDuplicates([REQUEST_ID]).withColumn(
        "_lacking", bad_fields
    )
    return validated_df.selectExpr(
        *raw_requests.columns,
        "_lacking = '' AS is_valid",
        "nullif(_lacking, '') AS bad_fields",
    )


def parse_numeric_fields(validated_df: DataFrame) -> DataFrame:
    """Parse user-entered numeric fields as doubles; unparseable values become null."""
    numeric_fields = REQUIRED_NUMERIC_FIELDS + OPTIONAL_NUMERIC_FIELDS
    return validated_df.withColumns(
        {name: parse_typed_number(F.col(name)) for name in numeric_fields}
    )


def invalid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their raw values and ``bad_fields``."""
    return validated_df.filter("NOT is_valid").drop("is_valid")


def to_applications(validated_df: DataFrame) -> DataFrame:
    """Conform valid requests to the application schema, adding missing columns as nulls."""
    select_exprs = [
        (
            field.name
            if field.name in validated_df.columns
            else f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        )
        for field in NEW_APPLICATIONS
    ]
    return parse_numeric_fields(validated_df.filter("is_valid")).selectExpr(
        REQUEST_ID, "submitted_at", *select_exprs
    )


def decisions(
    validated_df: DataFrame, scored_df: DataFrame, threshold: float
) -> DataFrame:
    """Reject requests scored above ``threshold``, accept the rest, and union with invalid ones."""
    decision = F.when(F.col(PROBABILITY) > threshold, "reject").otherwise("accept")
    decisions_df = scored_df.withColumns(
        {"is_valid": F.lit(True), "decision": decision}
    )
    invalid_df = validated_df.filter("NOT is_valid").select(
        *REQUEST_KEYS,
        "is_valid",
        F.lit(None).cast("double").alias(PROBABILITY),
        F.lit("invalid").alias("decision"),
    )
    return invalid_df.unionByName(decisions_df, allowMissingColumns=True)


def decide_requests(
    raw_requests: DataFrame,
    model: DefaultModel,
    history_dir: str,
    output_dir: str,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Validate and score requests, then write the decisions, explanations and invalid requests.

    In the returned decisions, ``top_feature`` has the largest absolute contribution to the score.
    """
    validated_df = checkpoint(validate_requests(raw_requests))
    applicant_ids_df = checkpoint(
        validated_df.filter("is_valid").select(APPLICANT_ID).distinct()
    )
    feature_lookup = HistoryFeatureLookup(
        raw_requests.sparkSession, history_dir, model.feature_set, applicant_ids_df
    )
    features_df = feature_lookup.extend(to_applications(validated_df))
    contributions_df = checkpoint(
        compute_contributions(model, features_df, REQUEST_KEYS)
    )
    top_feature = sort_by_abs_contribution(model)[0].feature.alias("top_feature")
    scored_df = contributions_df.select(*REQUEST_KEYS, PROBABILITY, top_feature)
    outputs = {
        "decisions": decisions(validated_df, scored_df, threshold),
        "decision_contributions": explode_contributions(
            model, contributions_df, [REQUEST_ID, APPLICANT_ID]
        ),
        "decision_waterfall": build_waterfall(model, contributions_df, [REQUEST_ID]),
        "invalid_requests": invalid_requests(validated_df),
    }
    return write_tables(outputs, output_dir)["decisions"]


def validate_form_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid requests separately and return both with numeric fields parsed."""
    validated_df = checkpoint(
        validate_requests(read_table(spark, data_dir, "form_requests"))
    )
    outputs = {
        "valid_requests": to_applications(validated_df),
        "invalid_requests": invalid_requests(validated_df),
    }
    write_tables(outputs, resolve_work_dir(spark, output_dir))
    return parse_numeric_fields(validated_df)


def decide_form_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the untuned model, then use it to accept or reject each request."""
    output_dir = resolve_work_dir(spark, output_dir)
    _, model = train_default_model(spark, data_dir, output_dir)
    raw_requests = read_table(spark, data_dir, "form_requests")
    return decide_requests(raw_requests, model, data_dir, output_dir).drop(
        "submitted_at"
    )


def decision_waterfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the decision job and return a ten-step contribution waterfall per valid request."""
    output_dir = resolve_work_dir(spark, output_dir)
    decide_form_requests(spark, data_dir, output_dir)
    return read_table(spark, output_dir, "decision_waterfall")
