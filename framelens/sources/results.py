"""Storage of named results under a single output folder."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from framelens.runtime import run_parallel, new_work_folder_path

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.=-]*")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The (write, read) options that make each format round-trip. With a custom null marker, the CSV
# reader still parses an unquoted empty cell as null, but parses a quoted one as "".
# CSV files are kept splittable, so string values must not contain line breaks.
FORMATS = {
    "parquet": ({}, {}),
    "csv": (_CSV_OPTIONS, _CSV_OPTIONS | {"nullValue": "\0"}),
}


@dataclass(frozen=True)
class ResultFolder:
    """A folder of named datasets. Writing to an existing name overwrites only that dataset."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, purpose: str) -> Self:
        """Return the folder at ``path``, defaulting to a new one in the shared work directory."""
        return cls(spark, path or new_work_folder_path(spark, purpose))

    def subfolder(self, name: str) -> "ResultFolder":
        """Return a nested result folder."""
        return ResultFolder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the path for ``name``, rejecting names that could allow path traversal."""
        if not _VALID_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"not a valid result name: {name!r}")
        return f"{self.path.rstrip('/')}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df``, optionally partitioned by ``partition_by``, and read it back."""
        path, (write_options, read_options) = self.path_of(name), FORMATS[file_format]
        # If the session used dynamic overwrite, stale partitions from an earlier run would remain.
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.save(
            path, file_format, "overwrite", list(partition_by) or None, **write_options
        )
        stored = self.spark.read.load(path, file_format, df.schema, **read_options)
        return stored.select(*df.columns) if partition_by else stored

    def write_results(
        self, results: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write several results in parallel and read each one back.

        Pass a callable if building a result triggers Spark jobs, so those also run in parallel.
        """

        def write_result(name: str) -> DataFrame:
            result = results[name]
            return self.write(
                name, result if isinstance(result, DataFrame) else result()
            )

        written = run_parallel(
            self.spark, [partial(write_result, name) for name in results]
        )
        return dict(zip(results, written, strict=True))
