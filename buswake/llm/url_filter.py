"""Point-in-time URL filtering of captures against blocklists and allowlists, using only built-in functions.

Each list is a change log with columns ``list_name``, ``pattern``, ``action``, ``dated_at`` and, optionally,
``expires_at``. The action is ``block``, ``allow`` or ``remove``. A pattern is a host with an optional path, such
as ``example.com/forum``, and also matches subdomains and subpaths. Paths are matched on whole segments.
Matching ignores the scheme, user, port, query, fragment and host case in both patterns and URLs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    expr,
    from_json,
    inline,
    least,
    lit,
    lower,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    unix_micros,
)

from buswake.operators.joins import join_summary
from buswake.operators.sequences import impute_null_rows, with_lag
from buswake.session import checkpoint, stage_to_parquet

# In ascending order of precedence, which is used to break ties.
ACTIONS = ("remove", "allow", "block")

VERDICT_COLUMNS = (
    "blocked",
    "list_name",
    "pattern",
    "action",
    "valid_from",
    "valid_to",
)

_URL = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_ENTRY_KEY = ["list_name", "pattern"]


def host_labels(url: Column | str) -> Column:
    """Split a URL's host into lowercase labels."""
    return array_remove(split(lower(regexp_extract(url, _URL, 1)), r"\."), "")


def path_segments(url: Column | str) -> Column:
    """Split a URL's path into segments."""
    return array_remove(split(regexp_extract(url, _URL, 2), "/"), "")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` interval of each ``block`` or ``allow`` entry per list and pattern.

    An entry is valid until it expires or the list's next entry for the pattern supersedes it. Open-ended intervals
    have a null ``valid_to``. Timestamp ties are broken by action precedence, then by latest expiry. Entries without
    a host, a date or a known action are ignored, and a null list name becomes an empty string. Long histories are
    split into slices so that they are never processed by a single task.
    """
    entries = (
        entries
        if "expires_at" in entries.columns
        else entries.withColumn("expires_at", lit(None))
    )
    parsed = entries.select(
        coalesce(col("list_name").cast("string"), lit("")).alias("list_name"),
        host_labels("pattern").alias("labels"),
        path_segments("pattern").alias("segments"),
        array_position(lit(list(ACTIONS)), lower("action"))
        .cast("int")
        .alias("strength"),
        col("dated_at").try_cast("timestamp").alias("valid_from"),
        col("expires_at").try_cast("timestamp").alias("expires_at"),
    )
    changes = checkpoint(
        parsed.where("size(labels) > 0 AND strength > 0 AND valid_from IS NOT NULL")
        .withColumn("pattern", _format_pattern(col("labels"), col("segments")))
        .groupBy(*_ENTRY_KEY, "valid_from")
        .agg(
            expr(
                "max(struct(strength, expires_at IS NULL AS lasting, expires_at)) AS change"
            )
        )
        .withColumn("age", -unix_micros("valid_from"))
    )
    return (
        with_lag(changes, _ENTRY_KEY, ["age"], ["valid_from"])
        .select(
            *_ENTRY_KEY,
            element_at(lit(list(ACTIONS)), col("change.strength")).alias("action"),
            "valid_from",
            least("change.expires_at", "prev_valid_from").alias("valid_to"),
        )
        .where("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def apply_blocklists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the best-matching interval to each capture (``url``, ``fetched_at``).

    Intervals from all lists that match the URL at fetch time are ranked by longest host, longest path, ``block``
    over ``allow``, latest start and finally greatest list name. Captures with no match, host or fetch time are not
    blocked and have null interval columns. Each input row yields one output row, including duplicates. Input
    columns are preserved unless `VERDICT_COLUMNS` overwrite them. Either input may be empty.
    """
    intervals = stage_to_parquet(build_validity_intervals(entries), "intervals")
    keyed_captures = captures.drop(*VERDICT_COLUMNS).select(
        struct("*").alias("capture"),
        host_labels("url").alias("labels"),
        path_segments("url").alias("segments"),
        col("fetched_at").try_cast("timestamp").alias("fetched_at"),
    )
    join_keys = ["labels", "segments", "fetched_at"]
    precedence = "hosts, depth, action = 'block' AS blocked, valid_from, list_name"
    best_match_sql = f"max(struct({precedence}, pattern, action, valid_to))"
    verdicts = (
        _join_as_of(
            _explode_candidate_patterns(
                keyed_captures.select(join_keys).dropna().distinct(), intervals
            ),
            intervals,
        )
        .groupBy(join_keys)
        .agg(expr(best_match_sql).alias("verdict"))
    )
    return join_summary(keyed_captures, verdicts, join_keys, "left").select(
        "capture.*",
        coalesce("verdict.blocked", lit(False)).alias("blocked"),
        *(f"verdict.{name}" for name in VERDICT_COLUMNS[1:]),
    )


def _explode_candidate_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each fetch into candidate patterns, limited to the label and segment counts that occur in the lists."""
    shape = struct(
        size(host_labels("pattern")).alias("hosts"),
        size(path_segments("pattern")).alias("depth"),
    )
    shapes_json = intervals.select(to_json(collect_set(shape))).first()[0]
    return (
        fetches.select(
            "*",
            inline(
                from_json(lit(shapes_json), "array<struct<hosts: int, depth: int>>")
            ),
        )
        .where("hosts <= size(labels) AND depth <= size(segments)")
        .withColumn(
            "pattern",
            _format_pattern(
                expr("slice(labels, -hosts, hosts)"), expr("slice(segments, 1, depth)")
            ),
        )
    )


def _join_as_of(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each fetch to the interval of its ``pattern`` that was valid at fetch time, per list.

    A range join would be quadratic for hot hosts. Instead, fetches and intervals are unioned into one timeline per
    list and pattern, and the latest interval is forward-filled onto each fetch. Long timelines are split into even
    slices, including within a single timestamp, so either input may be arbitrarily skewed towards one pattern.
    """
    matched_fetches = stage_to_parquet(
        fetches.join(intervals.select(_ENTRY_KEY).distinct(), "pattern"), "fetches"
    )
    fetch_events = matched_fetches.selectExpr(
        *_ENTRY_KEY,
        "unix_micros(fetched_at) AS instant",
        "xxhash64(labels, segments) AS turn",
        "struct(*) AS asked",
    )
    # Intervals have a null `turn`, so they sort before fetches with the same timestamp.
    interval_starts = intervals.selectExpr(
        *_ENTRY_KEY,
        "unix_micros(valid_from) AS instant",
        "struct(action, valid_from, valid_to) AS held",
    )
    return (
        impute_null_rows(
            fetch_events.unionByName(interval_starts, allowMissingColumns=True),
            _ENTRY_KEY,
            ["instant", "turn"],
            "held",
        )
        .where("origin = 'earlier'")
        .select("asked.*", "held.*")
        .where("valid_to IS NULL OR fetched_at < valid_to")
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
