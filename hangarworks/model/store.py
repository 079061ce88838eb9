"""File-based storage for model artifacts and metadata.

Each training run writes its model to a new folder and then publishes the next sequential
`metadata-<n>.json`, which points to that folder. The highest number identifies the current model.
This makes model replacement atomic and leaves the files used by running scoring jobs intact.
"""

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hangarworks.model.boosted import BoostedModel
from hangarworks.model.linear import TERMS_TABLE, LinearModel
from hangarworks.sources import files

MODEL_VERSION = 1

type RiskModel = LinearModel | BoostedModel

_MODEL_CLASSES = {
    model_class.name: model_class for model_class in (LinearModel, BoostedModel)
}
_METADATA_FILE_PATTERN = re.compile(r"metadata-(\d+)\.json")


class NoModelError(FileNotFoundError):
    """Raised when scoring is requested before any model has been saved."""


@dataclass(frozen=True)
class StoredModel:
    """A loaded model and the version used to tag its scores."""

    model: RiskModel
    version: int


class ModelFolder:
    """Saves and loads the current model and its metadata."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def save(self, model: RiskModel, extra_metadata: dict) -> None:
        """Save and publish `model` as the current model, adding `extra_metadata` to its metadata."""
        artifact = f"{model.name}-{uuid.uuid4().hex}"
        model.save(f"{self.folder}/{artifact}")
        metadata = {
            "version": MODEL_VERSION,
            "selected_model": model.name,
            "artifact": artifact,
        }
        metadata_json = json.dumps(metadata | extra_metadata, indent=2, default=str)
        files.publish_text(
            self.spark, self._metadata_path(self._latest_number() + 1), metadata_json
        )

    def metadata(self) -> dict:
        """Return the current model's metadata, or an empty dict if there is none."""
        if sequence_number := self._latest_number():
            return json.loads(
                files.read_text(self.spark, self._metadata_path(sequence_number))
            )
        return {}

    def load(self) -> StoredModel:
        """Load the current model, falling back to linear model tables copied into the root folder."""
        if metadata := self.metadata():
            model_class = _MODEL_CLASSES[metadata["selected_model"]]
            model = model_class.load(
                self.spark, f"{self.folder}/{metadata['artifact']}"
            )
            return StoredModel(model, metadata["version"])
        if files.exists(self.spark, f"{self.folder}/{TERMS_TABLE}"):
            return StoredModel(LinearModel.load(self.spark, self.folder), MODEL_VERSION)
        raise NoModelError(
            f"There is no model in {self.folder}. Train one before scoring."
        )

    def _latest_number(self) -> int:
        matches = map(
            _METADATA_FILE_PATTERN.fullmatch, files.children(self.spark, self.folder)
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def _metadata_path(self, sequence_number: int) -> str:
        return f"{self.folder}/metadata-{sequence_number:06d}.json"
