"""Class-weighted classifiers for the feature vectors built by ``riskloom.ml.examples``."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.ml.examples import EXAMPLE_LABEL, WEIGHT
from riskloom.ml.stage import Stage, param
from riskloom.operators.sampling import count_classes, get_majority_class

# Boosting iterations between checkpoints of the intermediate predictions to shared storage.
CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted tree hyperparameters. ``column_fraction`` subsamples features per node."""

    max_depth: int = 3
    learning_rate: float = 0.15
    tree_count: int = 30
    min_leaf_rows: int = 20
    row_fraction: float = 1.0
    column_fraction: float = 0.3


def build_gbt_classifier(settings: BoostingSettings, seed: int) -> GBTClassifier:
    """Return a gradient-boosted tree classifier that uses balanced class weights."""
    return GBTClassifier(
        weightCol=WEIGHT,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        maxIter=settings.tree_count,
        minInstancesPerNode=settings.min_leaf_rows,
        subsamplingRate=settings.row_fraction,
        featureSubsetStrategy=str(float(settings.column_fraction)),
        checkpointInterval=CHECKPOINT_INTERVAL,
        seed=seed,
    )


def build_random_forest(
    seed: int, tree_count: int = 100, max_depth: int = 7
) -> RandomForestClassifier:
    """Return a class-weighted random forest. Its trees train together in a few data passes."""
    return RandomForestClassifier(
        weightCol=WEIGHT,
        numTrees=tree_count,
        maxDepth=max_depth,
        minInstancesPerNode=20,
        seed=seed,
    )


class MajorityModel(Model, Stage):
    """Predicts the majority class with probability 1 for every row."""

    majority = param("majority", "the most frequent training class")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probabilities = F.array(*(F.lit(float(c == self["majority"])) for c in (0, 1)))
        return dataset.withColumn("probability", array_to_vector(probabilities))


class MajorityClassifier(Estimator, Stage):
    """A majority-class baseline that every model must outperform."""

    def _fit(self, dataset: DataFrame) -> MajorityModel:
        return MajorityModel(
            majority=get_majority_class(count_classes(dataset, EXAMPLE_LABEL))
        )


def with_probability(model: Transformer, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    scored_df = model.transform(df).withColumn(
        output_col, vector_to_array("probability")[1]
    )
    return scored_df.drop("rawPrediction", "probability", "prediction")
