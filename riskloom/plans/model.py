"""The persisted loan default pipeline: history join, fitted preprocessing and boosted trees."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.ml.learners import with_probability
from riskloom.ml.stage import get_latest_model_path, save_model
from riskloom.ml.trees import TreeEnsemble
from riskloom.operators.evaluation import DECISION_THRESHOLD
from riskloom.plans.feature_tables import HistoryJoiner
from riskloom.sources.storage import join_path

PROBABILITY = "default_probability"
PREDICTION = "predicted_class"


class DefaultModel:
    """A saved ``PipelineModel`` that predicts the probability of default from raw applications.

    The first stage joins the history features and the last is the classifier. The model stores
    fitted statistics and trees, but no training rows or history data.
    """

    def __init__(self, pipeline: PipelineModel, path: str):
        self.pipeline = pipeline
        self.path = path
        self.history, *preprocessing_stages, self.classifier = pipeline.stages
        self.preprocessing = PipelineModel(preprocessing_stages)

    @classmethod
    def save(
        cls,
        model_dir: str,
        history_joiner: HistoryJoiner,
        preprocessing: PipelineModel,
        classifier: Transformer,
        origin: str = "",
    ) -> "DefaultModel":
        """Combine the fitted stages and save them as the latest model in ``model_dir``."""
        pipeline = PipelineModel([history_joiner, *preprocessing.stages, classifier])
        return cls(pipeline, save_model(pipeline, model_dir, origin))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DefaultModel":
        """Load the latest fully written model in ``model_dir``."""
        path = get_latest_model_path(spark, model_dir)
        return cls(PipelineModel.load(path), path)

    @property
    def feature_set(self) -> str:
        """The name of the history feature set that the model requires."""
        return self.history["featureSet"]

    @property
    def inputs(self) -> list[str]:
        """The classifier's input columns, in order."""
        return self.preprocessing.stages[-1]["inputCols"]

    def add_history(self, applications_df: DataFrame, history_dir: str) -> DataFrame:
        """Compute the model's history features for a batch of applications."""
        return self.history.transform(
            applications_df, {self.history.historyDir: history_dir}
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Preprocess applications with history features and add probability and predicted class."""
        scored_df = with_probability(
            self.classifier, self.preprocessing.transform(features_df), PROBABILITY
        )
        return scored_df.withColumn(
            PREDICTION, (F.col(PROBABILITY) > DECISION_THRESHOLD).cast("int")
        )

    def trees(self, spark: SparkSession) -> TreeEnsemble:
        """Return the saved tree ensemble, for feature importances and score explanations."""
        num_stages = len(self.pipeline.stages)
        path = PipelineSharedReadWrite.getStagePath(
            self.classifier.uid,
            num_stages - 1,
            num_stages,
            join_path(self.path, "stages"),
        )
        return TreeEnsemble(spark, self.classifier, path, self.inputs)
