"""Standardisation, PCA and polynomial features for named numeric columns."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.naming import build_product_name, require_unique_names
from riskloom.functions.sql import literal, quote, exclude_from_codegen
from riskloom.ml.stage import ColumnsStage, param
from riskloom.operators.columns import with_expressions
from riskloom.operators.reshape import to_matrix, melt_by_position, pack_columns


class StandardizerModel(Model, ColumnsStage):
    """Replaces each column with ``(value - centre) / scale``, or 0 if all null in training."""

    centres = param(
        "centres", "the training mean of each column, or None without values"
    )
    scales = param(
        "scales", "the training standard deviation of each column, or 1 if constant"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def standardize_expr(name: str, centre: float | None, scale: float) -> str:
            if centre is None:
                return "0D"
            return f"({quote(name)} - {literal(centre)}) / {literal(scale)}"

        columns = self["inputCols"]
        exprs = map(standardize_expr, columns, self["centres"], self["scales"])
        return with_expressions(dataset, dict(zip(columns, exprs)))


class Standardizer(Estimator, ColumnsStage):
    """Computes each column's mean and population standard deviation."""

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        moments = _compute_moments(dataset, self["inputCols"])
        return StandardizerModel(
            inputCols=self["inputCols"],
            centres=[stats.centre for stats in moments],
            scales=[stats.deviation or 1.0 for stats in moments],
        )


class PrincipalComponentsModel(Model, ColumnsStage):
    """Replaces the input columns with component scores, named ``<outputPrefix>_1`` onwards."""

    outputPrefix = param("outputPrefix", "the start of the score columns' names")
    centres = param("centres", "the training mean of each column")
    loadings = param(
        "loadings", "one unit vector over the input columns per kept component"
    )
    explainedRatios = param(
        "explainedRatios", "each kept component's share of the variance"
    )

    @property
    def output_columns(self) -> list[str]:
        """The names of the component score columns."""
        return [
            f"{self['outputPrefix']}_{index + 1}"
            for index in range(len(self["loadings"]))
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self["inputCols"]

        def score_expr(loading: Sequence[float]) -> str:
            terms = (
                f"{literal(weight)} * {quote(name)}"
                for weight, name in zip(loading, columns)
            )
            offset = float(np.dot(loading, self["centres"]))
            return exclude_from_codegen(f"{' + '.join(terms)} - {literal(offset)}")

        exprs = dict(zip(self.output_columns, map(score_expr, self["loadings"])))
        return with_expressions(dataset, exprs).drop(*columns)


class PrincipalComponents(Estimator, ColumnsStage):
    """Fits PCA on imputed columns, keeping the fewest components that exceed ``varianceShare``.

    Each component's sign is chosen so that its largest absolute loading is positive. Spark
    aggregates the scatter matrix and NumPy decomposes it, because the LAPACK port behind MLlib's
    ``PCA`` can fail to converge when several folds are fitted concurrently.
    """

    outputPrefix = param("outputPrefix", "the start of the score columns' names")
    varianceShare = param("varianceShare", "the share of the variance to exceed")
    isCentred = param("isCentred", "whether the columns are known to have the mean 0")
    DEFAULTS = {"outputPrefix": "pca", "varianceShare": 0.9, "isCentred": False}

    def _fit(self, dataset: DataFrame) -> PrincipalComponentsModel:
        columns = self["inputCols"]
        centres = [0.0] * len(columns)
        if not self["isCentred"]:
            centres = [
                stats.centre or 0.0 for stats in _compute_moments(dataset, columns)
            ]
        eigenvalues, eigenvectors = np.linalg.eigh(
            _compute_scatter_matrix(dataset, columns, centres)
        )
        loadings, explained_ratios = [], []
        for eigenvalue, eigenvector in zip(eigenvalues[::-1], eigenvectors.T[::-1]):
            if eigenvalue > 0 and sum(explained_ratios) <= self["varianceShare"]:
                loadings.append(
                    (eigenvector * np.sign(max(eigenvector, key=abs))).tolist()
                )
                explained_ratios.append(float(eigenvalue / eigenvalues.sum()))
        return PrincipalComponentsModel(
            inputCols=columns,
            outputPrefix=self["outputPrefix"],
            centres=centres,
            loadings=loadings,
            explainedRatios=explained_ratios,
        )


class PolynomialProducts(Transformer, ColumnsStage):
    """Adds a named column for every polynomial term of degree 2 through ``degree``."""

    degree = param("degree", "the most factors in one product")
    DEFAULTS = {"degree": 2}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        products = [
            (
                build_product_name(factors),
                " * ".join(f"double({quote(name)})" for name in factors),
            )
            for degree in range(2, self["degree"] + 1)
            for factors in combinations_with_replacement(self["inputCols"], degree)
        ]
        require_unique_names([*dataset.columns, *(name for name, _ in products)])
        return with_expressions(dataset, dict(products))


def _compute_moments(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Return each column's ``centre`` and ``deviation``, which are exact for a constant column."""
    is_constant = "min(value) = max(value)"
    moments_df = (
        melt_by_position(df, columns)
        .groupBy("position")
        .agg(
            F.expr(f"if({is_constant}, min(value), avg(value)) AS centre"),
            F.expr(f"if({is_constant}, 0, stddev_pop(value)) AS deviation"),
        )
    )
    by_position = {row.position: row for row in moments_df.collect()}
    return [
        by_position.get(i, Row(centre=None, deviation=None))
        for i in range(len(columns))
    ]


def _compute_scatter_matrix(
    df: DataFrame, columns: Sequence[str], centres: Sequence[float]
) -> np.ndarray:
    """Compute the scatter matrix of the centred columns, treating nulls as the column's centre."""
    num_cols = len(columns)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_cols, num_cols))
        for batch in batches:
            centred = np.nan_to_num(to_matrix(batch.column(0), num_cols) - centres)
            sums += centred.T @ centred
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    partial_sums_df = df.select(pack_columns(columns)).mapInArrow(
        sum_products, "cell long, total double"
    )
    matrix = np.zeros((num_cols, num_cols))
    for cell, total in partial_sums_df.groupBy("cell").sum("total").collect():
        matrix.flat[cell] = total
    return matrix
