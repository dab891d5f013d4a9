"""Validation and type inference for lines of CSV files with different headers.

Spark's CSV reader applies one header to all files, does not expose line numbers and parses
``12.5f`` or ``inf`` as numbers, so it cannot report which line of which export is invalid. These
functions instead take a DataFrame of ``file_name``, ``line_no`` and ``line``, where line 1 is the
file's header and no cell spans multiple lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.functions.cells import (
    inferred_type,
    is_invalid_number,
    is_null_marker,
    line_type_signature,
    has_unsafe_cast_chars,
    parse_number,
    split_cells,
)
from framelens.functions.columns import array_literal
from framelens.functions.labels import is_binary
from framelens.operators.lookup import LookupTable
from framelens.operators.projection import compute_once
from framelens.runtime import cached, get_shuffle_partitions

# Line statuses. Headers and empty lines are skipped.
ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
REJECTED_COLUMNS = ("file_name", "line_no", "reason", "bad_column", "line")


@dataclass(frozen=True)
class CsvLayout:
    """The numeric and 0/1 label columns required in every file, named in lowercase ASCII."""

    numbers: Sequence[str]
    labels: Sequence[str]

    @property
    def columns(self) -> list[str]:
        """All required columns, in the order of the typed table."""
        return [*self.numbers, *self.labels]

    def number(self, name: str) -> Column:
        """Return the parsed value of a required column in the output of ``validate_lines``."""
        return F.get("numbers", self.columns.index(name))


def select_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file."""
    return lines.where(F.col("line_no") == 1)


def validate_lines(
    lines: DataFrame, headers: DataFrame, layout: CsvLayout
) -> DataFrame:
    """Validate each line against its file's header in ``headers``.

    Adds ``cells``, the parsed ``numbers`` of the layout's columns, the rejection ``reason`` and
    the alphabetically first ``bad_column``. Sets ``line`` to null for valid lines.
    """
    line, cells = F.col("line"), F.col("cells")
    matches_header = (
        F.isnull("absent") & (F.size(cells) == F.col("n_cols")) & (line != "")
    )
    numbers = F.transform(
        "places",
        lambda pos: parse_number(F.element_at(cells, pos), F.col("is_suspect")),
    )
    return (
        _join_header_metadata(lines, headers, layout)
        .withColumn("is_suspect", has_unsafe_cast_chars(line))
        .transform(compute_once, "cells", split_cells(line))
        .transform(compute_once, "numbers", F.when(matches_header, numbers))
        .transform(compute_once, "fault", _first_validation_error(layout))
        .withColumn("line", F.when(F.isnotnull("fault"), line))
        .select(*lines.columns, "cells", "numbers", "fault.*")
    )


def to_typed_lines(
    validated: DataFrame, layout: CsvLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert the output of ``validate_lines`` to typed columns with a ``status`` per line."""
    status = (
        F.when(F.isnull("reason"), ACCEPTED)
        .when(_is_data_line(), REJECTED)
        .otherwise(SKIPPED)
    )
    return validated.select(
        *REJECTED_COLUMNS,
        *(layout.number(name).alias(name) for name in layout.numbers),
        *(layout.number(name).try_cast("int").alias(name) for name in layout.labels),
        *keep,
        status.alias("status"),
    )


def select_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw lines rejected by ``validate_lines``, with their rejection reasons."""
    return validated.where(F.isnotnull("reason") & _is_data_line()).select(
        *REJECTED_COLUMNS
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the type and count the missing values of each file's columns, using all data lines.

    A data line is a non-empty line after the header with the same number of cells. Lines that
    differ only in their digits are aggregated first, so far fewer need to be split into cells.
    """
    line = F.col("line")
    cell = F.col("cell")
    n_lines = F.col("n_lines")
    headers = select_header_lines(lines).select(
        "file_name", split_cells(line).alias("names")
    )
    n_cols = F.size("names").alias("n_cols")
    signatures = (
        lines.where(_is_data_line())
        .groupBy("file_name", line_type_signature(line).alias("line"))
        .agg(F.count("*").alias("n_lines"))
        # Signatures compress so well that Spark would otherwise parse them in very few tasks.
        .repartition(get_shuffle_partitions(lines.sparkSession))
    )
    column_stats = (
        LookupTable.of(headers.select("file_name", n_cols))
        .join(compute_once(signatures, "cells", split_cells(line)), ["file_name"])
        .where(F.size("cells") == F.col("n_cols"))
        .select("file_name", n_lines, F.posexplode("cells").alias("place", "cell"))
        .groupBy("file_name", "place")
        .agg(
            inferred_type(cell).alias("inferred_type"),
            F.sum(n_lines).alias("n_rows"),
            F.sum(F.when(is_null_marker(cell), n_lines)).alias("n_missing"),
        )
    )
    return (
        headers.select(
            "file_name", n_cols, F.posexplode("names").alias("place", "column_name")
        )
        .join(column_stats, ["file_name", "place"], "left")
        .fillna({"inferred_type": "string", "n_rows": 0, "n_missing": 0})
        .select(
            "file_name",
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            "inferred_type",
            "n_cols",
            "n_rows",
            "n_missing",
        )
    )


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.col("line") != "")


def _join_header_metadata(
    lines: DataFrame, headers: DataFrame, layout: CsvLayout
) -> DataFrame:
    """Join via two lookups. With few distinct headers, both stay small even for a million files."""
    with cached(headers.withColumn("header_id", F.unhex(F.md5("line")))) as hashed:
        header_ids = LookupTable.of(hashed.select("file_name", "header_id"))
        metadata = LookupTable.of(
            _parse_header_metadata(
                hashed.select("header_id", "line").distinct(), layout
            )
        )
    return metadata.join(header_ids.join(lines, ["file_name"]), ["header_id"])


def _parse_header_metadata(headers: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each header's column count, required column positions and first missing column."""
    required = array_literal(layout.columns, "string")
    positions = F.transform(
        required, lambda name: F.array_position("names", name).cast("int")
    )
    # Avoid ``F.lower``, which takes seconds to load Unicode tables in every JVM.
    lower_case = F.translate("line", ascii_uppercase, ascii_lowercase)
    return compute_once(headers, "names", split_cells(lower_case)).select(
        "header_id",
        F.size("names").alias("n_cols"),
        positions.alias("places"),
        F.array_min(F.array_except(required, "names")).alias("absent"),
    )


def _first_validation_error(layout: CsvLayout) -> Column:
    def build_error(reason: str, column: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), column.alias("bad_column"))

    numbers = F.col("numbers")
    names = array_literal(layout.columns, "string")
    has_invalid = is_invalid_number(F.array_max(numbers)) | is_invalid_number(
        F.array_min(numbers)
    )
    invalid_column = F.array_min(
        F.filter(names, lambda _, i: is_invalid_number(numbers[i]))
    )
    error = (
        F.when(F.isnotnull("absent"), build_error("missing_column", F.col("absent")))
        .when(numbers.isNull(), build_error("cell_count", F.lit(None)))
        .when(has_invalid, build_error("bad_number", invalid_column))
    )
    for name in sorted(layout.labels):
        label = layout.number(name)
        error = error.when(
            label.isNull() | ~is_binary(label), build_error("bad_label", F.lit(name))
        )
    return error
