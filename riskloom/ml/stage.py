"""Base classes for pipeline stages, and versioned persistence for fitted models."""

import json
from typing import Any, ClassVar

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import SparkSession

from riskloom.sources.storage import (
    join_path,
    get_latest_version,
    commit_version,
    read_text,
    write_text,
)

_ORIGIN_FILE = "origin.json"


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its value must be JSON-serialisable."""
    return Param(Params._dummy(), name, doc)


class StageWriter(MLWriter):
    """Writes parameters in MLlib's format without launching a Spark job per stage."""

    def __init__(self, stage: Params):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        """Write the metadata file that ``DefaultParamsReader`` expects."""
        metadata = {
            "class": f"{type(self.stage).__module__}.{type(self.stage).__name__}",
            "uid": self.stage.uid,
            "sparkVersion": self.sparkSession.version,
            "paramMap": {
                key.name: value for key, value in self.stage.extractParamMap().items()
            },
            "defaultParamMap": {},
        }
        write_text(
            self.sparkSession,
            join_path(path, "metadata", "part-0"),
            json.dumps(metadata),
        )


class Stage(Params, DefaultParamsReadable, MLWritable):
    """A pipeline stage whose parameters are passed as keyword arguments and persisted with it."""

    DEFAULTS: ClassVar[dict[str, Any]] = {}

    def __init__(self, **values: Any):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(**values)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def write(self) -> StageWriter:
        """Return the writer used by ``save`` and by pipeline persistence."""
        return StageWriter(self)


class ColumnsStage(Stage):
    """A stage that operates on ``inputCols`` and passes all other columns through."""

    inputCols = param("inputCols", "the columns to work on")


def save_model(model: Transformer, model_dir: str, origin: str = "") -> str:
    """Save a fitted stage or pipeline as a new version in ``model_dir`` and return its path.

    ``origin`` records the model's provenance, which ``has_model_with_origin`` checks.
    """
    spark = SparkSession.active()

    def write(path: str) -> None:
        model.save(path)
        write_text(spark, join_path(path, _ORIGIN_FILE), origin)

    return commit_version(spark, model_dir, write).path


def has_model_with_origin(spark: SparkSession, model_dir: str, origin: str) -> bool:
    """Return whether the latest model in ``model_dir`` was saved with the given origin."""
    version = get_latest_version(spark, model_dir)
    return (
        version is not None
        and read_text(spark, join_path(version.path, _ORIGIN_FILE)) == origin
    )


def get_latest_model_path(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the latest committed model in ``model_dir``."""
    version = get_latest_version(spark, model_dir)
    if version is None:
        raise FileNotFoundError(f"no model has been saved in {model_dir}")
    return version.path


def load_model(spark: SparkSession, model_dir: str) -> Transformer:
    """Load the latest committed model in ``model_dir``."""
    return DefaultParamsReader.loadParamsInstance(
        get_latest_model_path(spark, model_dir), spark
    )
