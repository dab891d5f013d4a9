"""Ingest CSV exports into an archive, preserving columns outside the required schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.functions.cells import inferred_type, is_null_marker, split_cells
from framelens.operators.lookup import LookupTable
from framelens.plans.ingest import EXPORT_LAYOUT, LINE_KEY
from framelens.runtime import collect_at_most, create_local_df, scratch_tables
from framelens.sources.csv_files import numbered_lines, scan_blocks
from framelens.sources.csv_lines import (
    ACCEPTED,
    validate_lines,
    select_rejected_lines,
    to_typed_lines,
)
from framelens.sources.results import ResultFolder

MAX_EXTRA_COLUMNS = 10_000
TYPES = ("bigint", "double", "string")

_COLUMN_METADATA_SCHEMA = "column_name string, column_type string, stored_as string"
_VALUE_FIELDS = ", ".join(f"{dtype}_value: {dtype}" for dtype in TYPES)
_CELL_SCHEMA = f"struct<column_name: string, column_type: string, {_VALUE_FIELDS}>"


@dataclass(frozen=True)
class ArchiveTables:
    """The archive tables. ``columns`` describes the extra columns; ``files`` lists them by file."""

    frames: DataFrame
    quarantine: DataFrame
    columns: DataFrame
    files: DataFrame

    def extra_cells(self) -> DataFrame:
        """Unpivot the extra columns of each frame's source file, with one value column per type."""
        columns = collect_at_most(self.columns, MAX_EXTRA_COLUMNS, "extra columns")
        cells = [_typed_cell(*column) for column in columns]
        cells_df = self.frames.select(
            *LINE_KEY, F.array(*cells).cast(f"array<{_CELL_SCHEMA}>").alias("cells")
        )
        file_cells = F.filter(
            "cells", lambda cell: F.array_contains("column_names", cell.column_name)
        )
        return (
            LookupTable.of(self.files)
            .join(cells_df, ["file_name"])
            .select(*LINE_KEY, F.inline(file_cells))
        )


def ingest_with_extra_columns(input_folder: str, output: ResultFolder) -> ArchiveTables:
    """Ingest like ``ingest_exports``, keeping extra columns. A rerun overwrites all four tables.

    Column names are case-insensitive. Each extra column's type is inferred from all accepted lines,
    and it is null for frames from files that lack it. Names that are empty or collide with a key
    column are prefixed with ``extra_``.
    """
    spark = output.spark
    blocks = scan_blocks(spark.read, input_folder)
    with scratch_tables(spark, "extra-columns") as write_scratch:
        with numbered_lines(blocks, input_folder) as (lines, headers):
            files = LookupTable.of(_extra_column_positions(headers))
            validated = files.join(
                validate_lines(lines, headers, EXPORT_LAYOUT), ["file_name"], "left"
            )
            cells = F.transform("places", lambda pos: F.get("cells", pos))
            validated = validated.withColumn(
                "extras", F.map_from_arrays("column_names", cells)
            )
            typed = write_scratch(
                to_typed_lines(validated, EXPORT_LAYOUT, keep=["extras"])
            )

        accepted = typed.where(F.col("status") == ACCEPTED)
        column_metadata = _describe_columns(files.table, accepted)
        extra_cols = []
        for name, dtype, stored_as in column_metadata:
            cell = F.col("extras")[name]
            extra_cols.append(
                F.when(~is_null_marker(cell), cell).cast(dtype).alias(stored_as)
            )
        tables = {
            "frames": accepted.select(*LINE_KEY, *EXPORT_LAYOUT.columns, *extra_cols),
            "quarantine": select_rejected_lines(typed),
            "columns": create_local_df(spark, column_metadata, _COLUMN_METADATA_SCHEMA),
            "files": files.table.drop("places"),
        }
        return ArchiveTables(**output.write_results(tables))


def _extra_column_positions(headers: DataFrame) -> DataFrame:
    """Return ``column_names`` and zero-based positions (``places``) per file with extra columns."""
    header_cells = headers.select(
        "file_name", F.posexplode(split_cells(F.lower("line")))
    )
    extras = header_cells.where(~F.col("col").isin(EXPORT_LAYOUT.columns))
    first_positions = extras.groupBy("file_name", "col").agg(F.min("pos").alias("pos"))
    sorted_cols = F.sort_array(F.collect_list(F.struct("pos", "col")))
    return first_positions.groupBy("file_name").agg(
        sorted_cols["col"].alias("column_names"), sorted_cols["pos"].alias("places")
    )


def _describe_columns(
    files: DataFrame, accepted: DataFrame
) -> list[tuple[str, str, str]]:
    cells = accepted.select(F.explode("extras").alias("name", "cell"))
    inferred = cells.groupBy("name").agg(inferred_type(F.col("cell")))
    names = files.select(F.explode("column_names").alias("name")).distinct()
    types = dict(
        collect_at_most(
            names.join(inferred, "name", "left"), MAX_EXTRA_COLUMNS, "columns"
        )
    )

    def resolve_stored_name(name: str) -> str:
        candidate = name
        while candidate in ("", *LINE_KEY) or (
            candidate != name and candidate in types
        ):
            candidate = f"extra_{candidate}"
        return candidate

    return [
        (name, types[name] or "string", resolve_stored_name(name))
        for name in sorted(types)
    ]


def _typed_cell(name: str, column_type: str, stored_as: str) -> Column:
    stored_col = F.col("`" + stored_as.replace("`", "``") + "`")
    values = [stored_col if dtype == column_type else F.lit(None) for dtype in TYPES]
    return F.struct(F.lit(name), F.lit(column_type), *values).cast(_CELL_SCHEMA)
