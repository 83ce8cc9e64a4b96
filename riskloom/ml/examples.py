"""Convert labelled rows into weighted feature vectors for training MLlib estimators."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import array_expr, literal, quote, exclude_from_codegen
from riskloom.ml.stage import ColumnsStage, Stage, param
from riskloom.operators.columns import column_names, with_expressions
from riskloom.operators.sampling import count_classes, assign_fold, with_class_weights
from riskloom.session import map_concurrently
from riskloom.sources.storage import checkpoint

FEATURES = "features"
EXAMPLE_LABEL = "label"
WEIGHT = "balanced_weight"
CODE_FOLD, CODE_FOLDS = "_code_fold", 5

# MLlib trees do not support missing values. Nulls are replaced with a sentinel below all other
# values, so a split can isolate them.
MISSING_INPUT_SENTINEL = float(np.float32(-3e38))
MAX_INPUT_VALUE = float(np.float32(1e38))

# Feature values per training task: the minimum that justifies the task overhead, and the maximum.
SMALL_TASK_VALUES = 500_000
LARGE_TASK_VALUES = 32_000_000
# Maximum partition count for small tables. Random sampling in the trees depends on partitioning,
# so the partition count must be derived from the data alone, never from the cluster size.
SMALL_TABLE_TASKS = 8


class InputAssemblerModel(Model, ColumnsStage):
    """Assembles ``inputCols``, in order, into the ``features`` vector.

    Values are rounded to float32 precision, so Spark's summation order when aggregating a feature
    cannot change a tree or a score.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def sanitize_expr(name: str) -> str:
            value = f"nanvl(double(float({quote(name)})), NULL)"
            return f"least(greatest({value}, {literal(MISSING_INPUT_SENTINEL)}), {literal(MAX_INPUT_VALUE)})"

        values = F.expr(
            exclude_from_codegen(array_expr(map(sanitize_expr, self["inputCols"])))
        )
        return dataset.withColumn(FEATURES, array_to_vector(values))


class InputAssembler(Estimator, Stage):
    """Selects numeric columns as features, except ``skipCols`` and names starting with ``_``."""

    skipCols = param(
        "skipCols", "numeric columns that are not inputs, such as key and label"
    )
    keepCols = param("keepCols", "the only columns that may be inputs, or None for all")
    DEFAULTS = {"keepCols": None}

    def _fit(self, dataset: DataFrame) -> InputAssemblerModel:
        numeric_cols = column_names(
            dataset, "numeric", skip_prefix="_", skip=self["skipCols"]
        )
        allowed = set(self["keepCols"] or numeric_cols)
        return InputAssemblerModel(
            inputCols=[name for name in numeric_cols if name in allowed]
        )


class PreparedDataset(NamedTuple):
    """A pipeline fitted on ``size`` training rows, with the training and held-out vectors."""

    preprocessing: PipelineModel
    training: DataFrame
    held_out: DataFrame
    size: int

    @property
    def inputs(self) -> list[str]:
        """The feature names, in vector order."""
        return self.preprocessing.stages[-1]["inputCols"]


@dataclass(frozen=True)
class Preprocessor:
    """A pipeline that ends in an ``InputAssembler``, for rows with a unique key and a 0/1 label.

    With ``cross_fit``, training rows get a ``CODE_FOLD`` column for out-of-fold target encoding.
    The column is null for held-out rows and absent at inference time.
    """

    pipeline: Pipeline
    key: str
    label: str
    seed: int
    cross_fit: bool = False

    def examples(
        self, df: DataFrame, is_training: Column | None = None
    ) -> PreparedDataset:
        """Fit on the training rows only (all by default) and checkpoint every row's vector."""
        df = self._marked(df, is_training)
        preprocessing = self.pipeline.fit(df.filter("_training"))
        return self._stored(df, preprocessing, preprocessing.transform(df))

    def examples_per_encoding(
        self,
        df: DataFrame,
        is_training: Column,
        categorical_cols: Sequence[str],
        encodings: Sequence[Sequence[Estimator]],
    ) -> list[PreparedDataset]:
        """Return one dataset per encoding, with its stages inserted before the assembler.

        An encoding is a list of stages that modify only ``categorical_cols``. All other features
        are fitted, computed and checkpointed once, alongside the output of every encoding.
        """
        df = self._marked(df, is_training)
        *shared_stages, assembler = self.pipeline.getStages()
        shared_model = Pipeline(stages=shared_stages).fit(df.filter("_training"))
        features_df = shared_model.transform(df)
        train_df = features_df.filter("_training")
        fitted_encodings = map_concurrently(
            lambda stages: Pipeline(stages=[*stages, assembler]).fit(train_df).stages,
            encodings,
        )
        features_df = features_df.withColumn(
            "_levels", F.struct(*map(quote, categorical_cols))
        )
        feature_lists = []
        restore_exprs = {name: f"_levels.{quote(name)}" for name in categorical_cols}
        for index, (*encoders, assembler_model) in enumerate(fitted_encodings):
            aliases = {name: f"_code_{index}_{name}" for name in categorical_cols}
            encoded_exprs = {aliases[name]: quote(name) for name in categorical_cols}
            features_df = with_expressions(
                PipelineModel(encoders).transform(features_df),
                encoded_exprs | restore_exprs,
            )
            feature_lists.append(
                [aliases.get(name, name) for name in assembler_model["inputCols"]]
            )
        all_cols = list(dict.fromkeys(name for cols in feature_lists for name in cols))
        combined_model = PipelineModel([InputAssemblerModel(inputCols=all_cols)])
        combined = self._stored(
            df, combined_model, combined_model.transform(features_df)
        )

        def build_dataset(
            encoding_stages: list, feature_cols: list[str]
        ) -> PreparedDataset:
            indices = [all_cols.index(name) for name in feature_cols]
            splits = (
                slice_vectors(split, indices)
                for split in (combined.training, combined.held_out)
            )
            return PreparedDataset(
                PipelineModel([*shared_model.stages, *encoding_stages]),
                *splits,
                combined.size,
            )

        return list(map(build_dataset, fitted_encodings, feature_lists))

    def fitted_on(self, df: DataFrame) -> "Preprocessor":
        """Return a copy with every stage except the assembler fitted on ``df``."""
        *stages, assembler = self.pipeline.getStages()
        fitted = Pipeline(stages=stages).fit(self._marked(df, None))
        return replace(self, pipeline=Pipeline(stages=[*fitted.stages, assembler]))

    def folds(self, df: DataFrame, num_folds: int = 3) -> list[Column]:
        """Return the predicate that selects the training rows of each cross-validation fold."""
        fold = assign_fold(df, self.key, self.label, self.seed, num_folds)
        return [fold != index for index in range(num_folds)]

    def _marked(self, df: DataFrame, is_training: Column | None) -> DataFrame:
        df = df.withColumn(
            "_training", F.lit(True) if is_training is None else is_training
        )
        if self.cross_fit:
            fold = assign_fold(
                df.filter("_training"), self.key, self.label, self.seed, CODE_FOLDS
            )
            df = df.withColumn(CODE_FOLD, F.when(F.col("_training"), fold))
        return df

    def _stored(
        self, df: DataFrame, model: PipelineModel, vectors_df: DataFrame
    ) -> PreparedDataset:
        """Checkpoint ``vectors_df`` as float32 and split it on the ``_training`` flag.

        The values already have float32 precision. Checkpointing pins the row order, which the
        estimators' random sampling depends on.
        """
        class_counts = count_classes(df.filter("_training"), self.label)
        if not class_counts:
            raise ValueError("there are no rows to train on")
        num_rows = sum(class_counts.values())
        num_values = num_rows * max(len(model.stages[-1]["inputCols"]), 1)
        num_partitions = max(
            min(num_values / SMALL_TASK_VALUES, SMALL_TABLE_TASKS),
            num_values / LARGE_TASK_VALUES,
        )
        compact_df = vectors_df.select(
            self.key,
            F.col(self.label).alias(EXAMPLE_LABEL),
            vector_to_array(FEATURES, "float32").alias(FEATURES),
            "_training",
        )
        partitioned_df = compact_df.repartition(
            math.ceil(num_partitions), self.key
        ).sortWithinPartitions(self.key)
        checkpointed_df = checkpoint(partitioned_df).withColumn(
            FEATURES, array_to_vector(FEATURES)
        )
        weighted_df = with_class_weights(
            checkpointed_df.filter("_training"), EXAMPLE_LABEL, class_counts
        )
        held_out_df = checkpointed_df.filter("NOT _training").drop("_training")
        return PreparedDataset(
            model, weighted_df.drop("_training", "ratio_weight"), held_out_df, num_rows
        )


def slice_vectors(df: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Slice the feature vectors to the given indices."""
    slicer = VectorSlicer(inputCol=FEATURES, outputCol="_kept", indices=indices)
    return slicer.transform(df).withColumn(FEATURES, F.col("_kept")).drop("_kept")
