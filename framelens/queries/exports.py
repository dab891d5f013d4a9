"""Queries on raw CSV exports stored in the ``csv_lines`` table, one row per line."""

from pyspark.sql import DataFrame, SparkSession

from framelens.plans.ingest import EXPORT_LAYOUT
from framelens.sources.csv_lines import (
    validate_lines,
    select_header_lines,
    infer_schemas,
    select_rejected_lines,
)
from framelens.sources.tables import read_table


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that fails validation, with the reason, so that exports can be repaired.

    The reason is the first failed check among 'missing_column', 'cell_count', 'bad_number' and
    'bad_label'. Headers and empty lines are excluded.
    """
    lines = read_table(spark, data_dir, "csv_lines")
    return select_rejected_lines(
        validate_lines(lines, select_header_lines(lines), EXPORT_LAYOUT)
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types, shape and missing-value counts from a full scan.

    One row per file and header column. Use it to detect schema drift in an exporter.
    """
    return infer_schemas(read_table(spark, data_dir, "csv_lines"))
