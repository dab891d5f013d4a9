"""Column functions for parsing raw CSV lines and cells.

A valid number is a finite decimal with an optional sign, decimal point and exponent. This is
stricter than a cast, which also accepts ``12.5f``, ``0x1p3`` and ``inf``.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that are treated as null.
NULL_MARKERS = ("", "NA", "NaN", "nan")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long cells.
_CELL_PATTERN = r'( *+"(?:[^"]++|"")*+" *+|[^,]*+),'
_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_INTEGER_PATTERN = r"[+-]?+\d++"
_UNSAFE_CAST_PATTERN = r"[dDfFxX\x00-\x1f]"
_SHORT_NUMBER_PATTERN = r"(?<![^,])-?+\d{1,18}+(?!\d)(\.?)\d*+(?![^,])"


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, stripping surrounding spaces and quotes.

    Most lines contain neither, so they take a fast path that simply splits on commas.
    """
    raw_cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN))
    cleaned = F.transform(raw_cells, lambda cell: _unquote(F.trim(cell)))
    return F.when(line.contains('"') | line.contains(" "), cleaned).otherwise(
        F.split(line, ",")
    )


def line_type_signature(line: Column) -> Column:
    """Replace plain numbers in a line with ``0`` or ``0.``, preserving each cell's type."""
    return F.regexp_replace(line, _SHORT_NUMBER_PATTERN, "0$1")


def is_null_marker(cell: Column) -> Column:
    """Check whether a cell is one of ``NULL_MARKERS``."""
    return cell.isin(*NULL_MARKERS)


def has_unsafe_cast_chars(text: Column) -> Column:
    """Check for characters that could let malformed text cast to a finite number."""
    return text.rlike(_UNSAFE_CAST_PATTERN)


def parse_number(cell: Column, needs_validation: Column | bool = True) -> Column:
    """Parse a cell as a double: null if missing, NaN or infinite if malformed or out of range.

    Pass ``has_unsafe_cast_chars`` of the whole line as ``needs_validation`` to skip the regex
    match for most cells.
    """
    is_malformed = F.lit(needs_validation) & ~_full_match(cell, _NUMBER_PATTERN)
    number = F.coalesce(cell.try_cast("double"), F.lit(math.nan))
    return (
        F.when(is_null_marker(cell), None)
        .when(is_malformed, math.nan)
        .otherwise(number)
    )


def is_invalid_number(number: Column) -> Column:
    """Check whether a ``parse_number`` result came from a malformed or out-of-range cell."""
    return F.abs(number) >= math.inf


def inferred_type(cell: Column) -> Column:
    """Infer a column's type as an aggregate expression.

    Returns 'bigint' if all cells are 64-bit integers, 'double' if all are numbers or nulls, and
    'string' otherwise.
    """
    is_integer = F.when(
        _full_match(cell, _INTEGER_PATTERN), cell.try_cast("bigint")
    ).isNotNull()
    is_numeric = ~F.coalesce(is_invalid_number(parse_number(cell)), F.lit(False))
    numeric_type = F.when(F.every(is_integer), "bigint").when(
        F.every(is_numeric), "double"
    )
    return numeric_type.otherwise("string")


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    content = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        is_quoted, F.trim(F.replace(content, F.lit('""'), F.lit('"')))
    ).otherwise(cell)
