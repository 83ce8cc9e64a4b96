"""Evaluate risk scores by classification performance and by profit per approval threshold."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.formulas import number
from riskloom.functions.sql import literal
from riskloom.operators import evaluation
from riskloom.plans.roles import EXTERNAL_SCORES
from riskloom.sources.schemas import LABEL
from riskloom.sources.tables import read_table

NO_SKILL = "no_skill"


class LoanTerms(NamedTuple):
    """The interest rate on a repaid loan and the recovery rate on a defaulted one."""

    rate: float
    recovery: float


# Typical terms per contract type. Any other type has zero interest and zero recovery.
LOAN_TERMS = {
    "Cash loans": LoanTerms(rate=0.12, recovery=0.5),
    "Revolving loans": LoanTerms(rate=0.2, recovery=0.95),
}


def loan_profit(terms: dict[str, LoanTerms] = LOAN_TERMS) -> Column:
    """Return the profit or loss from approving a raw application; null if ``amt_credit`` is null."""
    contract_terms = F.expr(
        f"coalesce({literal(terms)}[name_contract_type], array(0D, 0D))"
    )
    rate = contract_terms[0]
    recovery = contract_terms[1]
    credit = number("amt_credit")
    return F.when(F.col(LABEL) == 0, credit * rate).otherwise(-credit * (1 - recovery))


def auc_with_baseline(scored_df: DataFrame, score_cols: list[str]) -> DataFrame:
    """Return the ROC AUC of each score and of a constant no-skill baseline."""
    return evaluation.roc_auc(
        scored_df.withColumn(NO_SKILL, F.lit(0.0)), [*score_cols, NO_SKILL], LABEL
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC of each external score and of a no-skill baseline."""
    return auc_with_baseline(
        _read_external_risk_scores(spark, data_dir), list(EXTERNAL_SCORES)
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve of each external score."""
    return evaluation.roc_curve(
        _read_external_risk_scores(spark, data_dir), EXTERNAL_SCORES, LABEL
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of each external score at a risk threshold of 0.5."""
    return evaluation.confusion_matrix(
        _read_external_risk_scores(spark, data_dir), EXTERNAL_SCORES, LABEL
    )


def profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit at 100 approval thresholds on ``ext_source_2``, the most complete score."""
    return evaluation.profit_curve(
        _read_external_risk_scores(spark, data_dir), "ext_source_2", loan_profit()
    )


def _read_external_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read applications with the external scores inverted, so higher values mean higher risk."""
    risk_scores = {name: 1 - number(name) for name in EXTERNAL_SCORES}
    return read_table(spark, data_dir, "applications").withColumns(risk_scores)
