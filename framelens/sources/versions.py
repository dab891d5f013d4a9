"""A file-based version log for updating a small record atomically."""

import json
import uuid
from bisect import bisect

from pyspark.sql import SparkSession

from framelens.runtime import get_file_system


class VersionLog:
    """An append-only log of JSON files numbered from 1. The highest version is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files, self._folder = get_file_system(spark, folder)

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest version and its record, using binary search to avoid listing files."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        version = bisect(range(1, upper_bound), False, key=lambda v: not self._has(v))
        if not version:
            return 0, None
        stream = self._files.open(self._path(version))
        try:
            return version, json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, version: int, record: dict) -> None:
        """Commit the version after ``latest`` atomically by renaming a temporary file."""
        temp_path = self._folder.suffix(f"/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self._has(version) or not self._files.rename(temp_path, self._path(version)):
            raise FileExistsError(
                f"another job has written version {version} of {self._folder}"
            )

    def _has(self, version: int) -> bool:
        return self._files.exists(self._path(version))

    def _path(self, version: int):
        return self._folder.suffix(f"/{version:06d}.json")
