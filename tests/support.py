"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from framelens.queries.definitions import load_sql_definition

# Spark config that splits even a small file into multiple blocks.
SMALL_BLOCKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "10",
}


def table(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from equal-length columns. None becomes null and NaN stays NaN."""
    return spark.createDataFrame(pa.table(columns))


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of a DataFrame as tuples, sorted deterministically by value."""
    return _sorted_rows(df.toArrow())


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_export_texts(data_dir: str) -> dict[str, str]:
    """Return the text of each file in the ``csv_lines`` table, keyed by file name."""
    lines = pd.read_parquet(f"{data_dir}/csv_lines.parquet").sort_values("line_no")
    return {
        name: "\n".join(group.line) + "\n" for name, group in lines.groupby("file_name")
    }


def write_exports(texts: dict[str, str], folder: Path) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in texts.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run a query's SQL definition in DuckDB against the tables in ``data_dir``."""
    return run_duckdb_sql(load_sql_definition(name), data_dir)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and comparing doubles to 9 digits."""
    assert actual.columns == expected.column_names
    assert_same_rows(rows(actual), _sorted_rows(expected))


def assert_stored_lines(lines: DataFrame, data_dir: str) -> None:
    """Assert that accepted and rejected lines match the reference SQL results for ``csv_lines``."""
    for status, name in {
        "accepted": "typed_export_rows",
        "rejected": "csv_rejected_lines",
    }.items():
        expected = run_sql_definition(name, data_dir)
        assert_same_table(
            lines.where(lines.status == status)[expected.column_names], expected
        )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config. On exit, keys reset to defaults, not their previous values."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def _sorted_rows(result: pa.Table) -> list[tuple]:
    """Sort rows by non-double columns first, so floating-point error does not affect the order."""
    order = sorted(
        range(result.num_columns), key=lambda i: result.schema.types[i] == pa.float64()
    )
    records = zip(*(column.to_pylist() for column in result.columns))
    return sorted(records, key=lambda row: [(row[i] is None, row[i]) for i in order])


def _is_close(a, b) -> bool:
    if isinstance(a, tuple | list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return type(a) is type(b) and a == b
