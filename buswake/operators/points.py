"""Parse points from TSV files, detecting each file's column layout from its header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, struct

from buswake.functions import text
from buswake.functions.planning import with_pushdown_barrier
from buswake.operators.geojson import OPTIONAL_PROPERTIES

_NUMERIC_FIELDS = ("latitude", "longitude", "speed")
_FIELDS = (*_NUMERIC_FIELDS, *OPTIONAL_PROPERTIES)

# Supported layouts in order of preference. Each maps a field to its column name in the header.
NAMED_LAYOUTS = (
    {name: name for name in _FIELDS},
    {"latitude": "y", "longitude": "x", "speed": "speed"},
)

# Fallback: a file with an unrecognised header and this many columns is read by position.
POSITIONAL_LAYOUT = ("latitude", "longitude", "speed", "weather")


def parse_file_lines(files: DataFrame) -> DataFrame:
    """Explode each ``body`` into one row per line, with the file's other columns, ``line_no`` and the parsed fields.

    ``is_point`` is false for the header, for lines without three finite numbers and for all lines of a
    file with an unknown layout. An empty file still yields one row, and a file's rows stay together, in order.
    """
    passthrough_cols = files.drop("body").columns
    raw_values = {name: get("cells", col(f"layout.{name}")) for name in _FIELDS}
    fields = [
        (
            text.to_finite_double(raw_values[name])
            if name in _NUMERIC_FIELDS
            else raw_values[name]
        ).alias(name)
        for name in _FIELDS
    ]
    matches_layout = expr(
        "line_no > 0 AND (size(cells) > layout.max_cells) IS NOT TRUE AS fits"
    )
    is_point = " AND ".join(
        [*[f"read.{name} IS NOT NULL" for name in _NUMERIC_FIELDS], "read.fits"]
    )
    return (
        files.select(
            *passthrough_cols, text.split_tsv_lines(col("body")).alias("lines")
        )
        .withColumn("header", text.split_tsv_cells(get("lines", 0)))
        .select(*passthrough_cols, "lines", _detect_layout().alias("layout"))
        .selectExpr(
            *passthrough_cols, "layout", "posexplode_outer(lines) AS (line_no, line)"
        )
        .withColumn("cells", text.split_tsv_cells(col("line")))
        .withColumn("read", with_pushdown_barrier(struct(*fields, matches_layout)))
        .selectExpr(
            *passthrough_cols,
            "line_no",
            *[f"read.{name}" for name in _FIELDS],
            f"{is_point} AS is_point",
        )
    )


def points(files: DataFrame) -> DataFrame:
    """Parse the files and return only the lines that are valid points."""
    return parse_file_lines(files).where("is_point").drop("is_point")


def _detect_layout() -> Column:
    """Return each field's column index in the first layout that matches ``header``, with -1 for missing fields."""

    def build_layout_expr(
        field_indexes: dict[str, str], max_cells: str = "NULL"
    ) -> str:
        index_exprs = ", ".join(
            f"int({field_indexes.get(name, -1)}) AS {name}" for name in _FIELDS
        )
        return f"struct({index_exprs}, int({max_cells}) AS max_cells)"

    cases = []
    for layout in NAMED_LAYOUTS:
        matches_header = " AND ".join(
            f"array_contains(header, '{layout[name]}')" for name in _NUMERIC_FIELDS
        )
        cases.append(
            f"WHEN {matches_header} THEN {build_layout_expr({name: _last_header_index_expr(column) for name, column in layout.items()})}"
        )
    num_columns = str(len(POSITIONAL_LAYOUT))
    positional_expr = build_layout_expr(
        {name: str(index) for index, name in enumerate(POSITIONAL_LAYOUT)}, num_columns
    )
    return expr(
        f"CASE {' '.join(cases)} WHEN size(header) = {num_columns} THEN {positional_expr} END"
    )


def _last_header_index_expr(column: str) -> str:
    """Build SQL for the index of ``column`` in the header, or -1 if missing. Duplicates use the last occurrence."""
    return f"coalesce(size(header) - nullif(array_position(reverse(header), '{column}'), 0), -1)"
