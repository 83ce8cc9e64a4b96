"""Impute missing values from training statistics. Columns that are entirely null stay null."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quote
from riskloom.ml.stage import ColumnsStage, Stage, param
from riskloom.operators.cleaning import fill_values
from riskloom.operators.quantiles import approximate_medians, exact_medians
from riskloom.operators.reshape import melt_by_position, column_name_at


class FillModel(Model, Stage):
    """Replaces the nulls in each column with its fitted fill value."""

    fillValues = param(
        "fillValues", "the fill value of each column, or None to leave it"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_values(dataset, self["fillValues"])


class NumericImputer(Estimator, ColumnsStage):
    """Computes a ``median``, ``approximate_median`` or ``mean`` fill value per column.

    ``median`` is exact and averages the two middle values for an even count, whereas MLlib's
    ``Imputer`` only offers an approximate median. Imputed columns become doubles.
    """

    strategy = param("strategy", "median, approximate_median or mean")
    DEFAULTS = {"strategy": "median"}

    def _fit(self, dataset: DataFrame) -> FillModel:
        columns = self["inputCols"]
        match self["strategy"]:
            case "median":
                values = exact_medians(dataset, columns)
            case "approximate_median":
                medians_df = approximate_medians(dataset, columns)
                values = dict(medians_df.select("column_name", "median").collect())
            case "mean":
                means_df = dataset.selectExpr(
                    *(f"avg({quote(name)})" for name in columns)
                )
                values = dict(zip(columns, means_df.first()))
            case other:
                raise ValueError(f"unknown strategy {other!r}")
        return FillModel(fillValues=values)


class ModeImputer(Estimator, ColumnsStage):
    """Computes the mode of each string column, breaking ties by ascending code point order."""

    def _fit(self, dataset: DataFrame) -> FillModel:
        columns = self["inputCols"]
        modes_df = (
            melt_by_position(dataset, columns, dtype="string")
            .dropna()
            .groupBy("position", "value")
            .count()
            .groupBy("position")
            .agg(F.expr("min(struct(-count AS rarity, value)).value AS mode"))
            .select(column_name_at(columns), "mode")
        )
        return FillModel(fillValues=dict(modes_df.collect()))
