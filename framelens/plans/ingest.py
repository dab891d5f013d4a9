"""Ingest CSV exports into a typed frame table and quarantine the lines that fail validation.

Each line is parsed once and written once, partitioned by status. The ``status=accepted`` partition
is the frame table and ``status=rejected`` is the quarantine, so every line is in exactly one.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.runtime import default_settings
from framelens.sources.csv_files import numbered_lines, scan_blocks
from framelens.sources.csv_lines import (
    ACCEPTED,
    REJECTED,
    REJECTED_COLUMNS,
    CsvLayout,
    validate_lines,
    to_typed_lines,
)
from framelens.sources.results import ResultFolder
from framelens.telemetry import BOTH_LABELS, LABEL_A, LABEL_B, MEASUREMENTS

EXPORT_LAYOUT = CsvLayout(numbers=MEASUREMENTS, labels=BOTH_LABELS)

# An exported frame is uniquely identified by its source file and line number.
LINE_KEY = ("file_name", "line_no")

LEDGER_COUNTS = ("n_accepted", "n_rejected", "n_pos_a", "n_pos_b")
LEDGER_SCHEMA = ", ".join(
    ["file_name string", *(f"{name} bigint" for name in LEDGER_COUNTS)]
)

# Keep one writer open per status partition so tasks can skip the sort before writing.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class IngestResult(NamedTuple):
    """Typed ``frames``, rejected lines in ``quarantine`` and per-file counts in ``ledger``."""

    frames: DataFrame
    quarantine: DataFrame
    ledger: DataFrame


def ingest_exports(input_folder: str, output: ResultFolder) -> IngestResult:
    """Parse each CSV file using its own header, and overwrite ``lines`` and ``ledger``."""
    result = load_lines(
        scan_blocks(output.spark.read, input_folder), input_folder, output
    )
    return result._replace(ledger=output.write("ledger", result.ledger))


def load_lines(
    blocks: DataFrame, input_folder: str, output: ResultFolder, name: str = "lines"
) -> IngestResult:
    """Validate the scanned lines, write them to table ``name`` and return views of that table."""
    with numbered_lines(blocks, input_folder) as (lines, headers):
        typed_df = to_typed_lines(
            validate_lines(lines, headers, EXPORT_LAYOUT), EXPORT_LAYOUT
        )
        with default_settings(typed_df.sparkSession, _CONCURRENT_WRITER_CONF):
            stored_df = output.write(name, typed_df, partition_by=["status"])
    is_accepted = F.col("status") == ACCEPTED
    is_rejected = F.col("status") == REJECTED
    positive_conditions = [
        is_accepted & (F.col(label) == 1) for label in (LABEL_A, LABEL_B)
    ]
    count_exprs = map(F.count_if, [is_accepted, is_rejected, *positive_conditions])
    return IngestResult(
        stored_df.where(is_accepted).select(*LINE_KEY, *EXPORT_LAYOUT.columns),
        stored_df.where(is_rejected).select(*REJECTED_COLUMNS),
        stored_df.groupBy("file_name")
        .agg(*count_exprs)
        .toDF("file_name", *LEDGER_COUNTS),
    )
