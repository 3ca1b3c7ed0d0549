"""Strict parsers for numbers and TSV text. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"

# CSV quoting: only a quote at the start of a cell opens a quoted section, in which "" is an escaped quote.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+[^\t\r\n]*+'
TSV_LINE = rf"{_CELL}(?:\t{_CELL})*+"
_NEXT_LINE = rf"\G(?:\A\uFEFF)?+(?!\z)({TSV_LINE})(?:\r\n|\n|\r|\z)"


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def to_integer(text: Column, integer_type: str) -> Column:
    """Parse optionally signed ASCII digits, allowing surrounding spaces; null if invalid or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast(integer_type))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def to_finite_double(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing an exponent and surrounding whitespace."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def split_tsv_lines(text: Column) -> Column:
    """Split TSV text into lines, skipping a leading byte-order mark and preserving line breaks in quoted cells."""
    return regexp_extract_all(text, lit(_NEXT_LINE), 1)


def split_tsv_cells(line: Column) -> Column:
    """Split a line from `split_tsv_lines` into cells and unquote them."""
    quoted_cells = regexp_extract_all(
        concat(lit("\t"), line), lit(rf"\G\t({_CELL})"), 1
    )
    return when(line.contains('"'), transform(quoted_cells, _unquote)).otherwise(
        split(line, "\t")
    )


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A(?:"({_QUOTED_TEXT})"?+)?+(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    return concat(unescaped, regexp_extract(cell, pattern, 2))
