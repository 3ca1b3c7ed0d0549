"""Helpers for building small test tables and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from buswake import schemas
from buswake.sources.capture import TABLE_SCHEMAS

NAN = float("nan")
MONDAY = datetime(2023, 1, 9)
BURST_START = datetime(2023, 1, 10, 17, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds):
    """Return the naive local timestamp `seconds` after the start of Monday, 9 January 2023."""
    return MONDAY + timedelta(seconds=seconds)


def arrival(seconds):
    """Return the UTC timestamp `seconds` after the start of the burst that delivers the data for `MONDAY`."""
    return BURST_START + timedelta(seconds=seconds)


def make_arrow_table(schema, rows):
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in schemas.parse_column_types(schema).items()
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_ping(
    seq,
    act_time,
    meters=0.0,
    trip=1,
    vehicle=7,
    day="09JAN2023:00:00:00",
    lat=45.5,
    lon=-122.6,
    hdop=1.0,
):
    return (seq, arrival(seq), trip, vehicle, day, act_time, meters, lat, lon, hdop)


def write_capture(folder, **tables):
    """Write the given rows to a capture folder and return its path. Unspecified tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples in row order, converting timezone-aware timestamps to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        c.cast(pa.timestamp("us", "UTC")) if getattr(c.type, "tz", None) else c
        for c in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def sort_rows(rows):
    def sort_key(row):
        non_floats = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return (
            [value is None for value in row],
            non_floats,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(rows, key=sort_key)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to about nine significant digits."""
    actual, expected = (
        sort_rows(rows if isinstance(rows, list) else collect_rows(rows))
        for rows in (actual, expected)
    )

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert not mismatches and len(actual) == len(
        expected
    ), f"{len(actual)} rows against {len(expected)} expected; first differences: {mismatches[:3]}"
