"""A versioned registry that tracks the current production model."""

import uuid

from framelens.models.saved import ModelSet
from framelens.sources.results import ResultFolder
from framelens.sources.versions import VersionLog


class ModelRegistry:
    """Stores published models in a folder and serves the latest committed version."""

    def __init__(self, folder: ResultFolder):
        self._folder = folder
        self._log = VersionLog(folder.spark, folder.path_of("versions"))

    def publish(self, models: ModelSet) -> None:
        """Publish atomically: save to a new folder, then commit it to the version log."""
        version, _ = self._log.latest()
        folder_name = f"model-{version + 1:06d}-{uuid.uuid4().hex}"
        models.save(self._folder.subfolder(folder_name))
        self._log.add(version + 1, {"folder": folder_name})

    def load(self) -> ModelSet:
        """Load the latest published models for scoring."""
        _, record = self._log.latest()
        if record is None:
            raise FileNotFoundError(
                f"no model has been published in {self._folder.path}"
            )
        return ModelSet.load(self._folder.spark, self._folder.path_of(record["folder"]))
