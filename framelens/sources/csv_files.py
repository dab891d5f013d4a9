"""Read CSV files as a typed DataFrame or as numbered lines for per-line validation.

Large files are read in blocks by parallel tasks. A line number is the line's position in its block
plus the line counts of the file's preceding blocks, which avoids sorting or shuffling the lines.

A parallel exporter may split a file into parts. Each part repeats the header and is the only file
in a folder named ``part=<URL-encoded file name>@<first data line number>``, as written by Spark's
``partitionBy``. Its lines are assigned the original file's name and line numbers.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from framelens.functions.cells import inferred_type, is_null_marker
from framelens.functions.columns import cumulative_window
from framelens.operators.lookup import LookupTable
from framelens.runtime import get_file_system, scratch_tables

_PART_FOLDER_PATTERN = r"/part=([^/]*)@(\d+)/[^/]+$"
FIRST_DATA_LINE = 2


class NumberedLines(NamedTuple):
    """All ``lines``, keyed by ``file_name`` and ``line_no``, and one ``headers`` row per file."""

    lines: DataFrame
    headers: DataFrame


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed CSV files with a common header, inferring the schema from all values.

    Spark's built-in inference would type a numeric column as string if any value is ``NA``.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    positional_df = raw_df.toDF(*(f"cell{i}" for i in range(len(raw_df.columns))))
    cells = [F.trim(F.coalesce(name, F.lit(""))) for name in positional_df.columns]
    stacked_df = positional_df.select(
        F.posexplode(F.array(*cells)).alias("place", "cell")
    )
    column_types = dict(
        stacked_df.groupBy("place").agg(inferred_type(F.col("cell"))).collect()
    )
    typed_columns = [
        F.when(~is_null_marker(cell), cell).cast(column_types.get(index, "string"))
        for index, cell in enumerate(cells)
    ]
    return positional_df.select(*typed_columns).toDF(*raw_df.columns)


def scan_blocks(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively read each ``line`` under ``folder`` with its file ``path`` and ``block`` offset."""
    return reader.text(folder, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


@contextmanager
def numbered_lines(blocks: DataFrame, folder: str) -> Iterator[NumberedLines]:
    """Number the lines from ``scan_blocks``. The result is valid only inside the ``with`` block.

    The input is scanned once and materialised in the shared folder. This also pins the block
    boundaries, which otherwise depend on the number of active executors.
    """
    with scratch_tables(blocks.sparkSession, "lines") as store:
        # The generated IDs are consecutive within a block.
        indexed_df = blocks.withColumn("position", F.monotonically_increasing_id())
        scanned_df = store(
            indexed_df.withColumn("block_id", F.xxhash64("path", "block"))
        )
        n_preceding_lines = F.sum("size").over(
            cumulative_window(["path"], "block")
        ) - F.col("size")
        part_start_line = F.regexp_extract("path", _PART_FOLDER_PATTERN, 2).try_cast(
            "bigint"
        )
        block_offsets = (
            scanned_df.groupBy("path", "block", "block_id")
            .agg(F.count("*").alias("size"), F.min("position").alias("start"))
            .select(
                "block_id",
                _file_name(blocks.sparkSession, folder).alias("file_name"),
                (n_preceding_lines + 1 - F.col("start")).alias("shift"),
                F.coalesce(part_start_line - FIRST_DATA_LINE, F.lit(0)).alias(
                    "in_earlier_parts"
                ),
            )
        )
        joined_df = LookupTable.of(block_offsets).join(scanned_df, ["block_id"])
        part_line_no = F.col("position") + F.col("shift")
        part_offset = F.col("in_earlier_parts")
        lines = joined_df.where((part_line_no > 1) | (part_offset == 0))
        yield NumberedLines(
            lines.select(
                "file_name", (part_line_no + part_offset).alias("line_no"), "line"
            ),
            joined_df.where(part_line_no == 1).select("file_name", "line").distinct(),
        )


def _file_name(spark: SparkSession, folder: str) -> Column:
    """Resolve the file name from the part folder, relative path or base name, in that order."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    fs, path = get_file_system(spark, folder)
    relative_path_pattern = (
        re.escape(fs.makeQualified(path).toUri().getRawPath()) + "/(.+)"
    )
    relative_path = F.nullif(
        F.regexp_extract("path", relative_path_pattern, 1), F.lit("")
    )
    name_from_path = percent_decode(
        F.coalesce(relative_path, F.substring_index("path", "/", -1))
    )
    # Spark escapes the URL-encoded name twice: for the partition folder and for the reported path.
    name_from_part = F.url_decode(
        percent_decode(
            percent_decode(F.regexp_extract("path", _PART_FOLDER_PATTERN, 1))
        )
    )
    return F.when(F.col("path").rlike(_PART_FOLDER_PATTERN), name_from_part).otherwise(
        name_from_path
    )
