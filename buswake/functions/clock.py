"""Column expressions for service dates and local times.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert ``TIMESTAMP_NTZ`` values through the
session time zone, which shifts them on daylight-saving transition days. These expressions avoid those functions.
"""

from datetime import time
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    try_add,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
QUARTER_HOUR_S = 900

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59, in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# Month abbreviations used in opd_date.
MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def service_date(opd_date: str = "opd_date") -> Column:
    """The date in a column of text like ``09JAN2023:00:00:00`` or ``9jan2023:x``, else null.

    Every ping passes through here, so the pieces are cut out by position and cast as an ISO date, which
    is about three times as fast as ``to_date`` with a pattern.
    """
    month_entries = ", ".join(
        f"'{name}', '-{number}-'" for number, name in enumerate(MONTHS, start=1)
    )

    def build_date_sql(day_digits: int) -> str:
        year = f"nullif(substr({opd_date}, {day_digits + 4}, 4), '0000')"
        month_name = f"substr({opd_date}, {day_digits + 1}, 3)"
        month_upper = (
            f"translate({month_name}, '{ascii_lowercase}', '{ascii_uppercase}')"
        )
        month = f"coalesce(map({month_entries})[{month_name}], map({month_entries})[{month_upper}])"
        return f"try_cast(concat({year}, {month}, substr({opd_date}, 1, {day_digits})) AS date)"

    return expr(
        f"""CASE WHEN instr({opd_date}, ':') = 10 AND substr({opd_date}, 2, 1) BETWEEN '0' AND '9' THEN {build_date_sql(2)}
                 WHEN instr({opd_date}, ':') = 9 THEN {build_date_sql(1)} END"""
    )


def service_time_to_epoch_seconds(day: Column, act_time: Column) -> Column:
    """Convert ``act_time`` seconds after midnight on ``day`` to epoch seconds; null outside years 1 to 9999."""
    epoch_seconds = try_add(unix_date(day).cast("bigint") * SECONDS_PER_DAY, act_time)
    return when(
        epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), epoch_seconds
    )


def from_epoch_seconds(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a local timestamp."""
    return expr(_EPOCH) + epoch_seconds.cast("interval second")


def to_epoch_seconds(tstamp: str) -> Column:
    """Convert a local timestamp to whole epoch seconds."""
    return expr(f"CAST({tstamp} - {_EPOCH} AS bigint)")


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds elapsed between two local timestamps."""
    return expr(f"CAST({end} - {start} AS bigint)")


def floor_to_quarter_hour(epoch_seconds: Column) -> Column:
    """Round epoch seconds down to a 15-minute boundary."""
    return epoch_seconds - pmod(epoch_seconds, lit(QUARTER_HOUR_S))


def time_of_day(tstamp: str = "tstamp") -> Column:
    """Return the interval since midnight, for comparison with `time_to_interval`."""
    return expr(f"{tstamp} - CAST(CAST({tstamp} AS date) AS timestamp_ntz)")


def time_to_interval(local_time: time) -> Column:
    """Convert a time of day to an interval since midnight."""
    return expr(f"INTERVAL '{local_time.isoformat()}' HOUR TO SECOND")


def utc_date(tstamp: str) -> Column:
    """Return the UTC calendar date of a timezone-aware timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(tstamp) / SECONDS_PER_DAY).cast("int")
    )


def day_type(tstamp: str = "tstamp") -> Column:
    """Return ``Saturday``, ``Sunday`` or ``Weekday``, a trip's default service key until its stop event arrives."""
    return expr(
        f"CASE WHEN weekday({tstamp}) < 5 THEN 'Weekday' WHEN weekday({tstamp}) = 5 THEN 'Saturday' "
        f"WHEN weekday({tstamp}) = 6 THEN 'Sunday' END"
    )
