"""Load batches into the store.

The loaders take rows with a ``batch`` number and process any number of batches in one pass. The result
matches loading them sequentially in ascending order: existing rows take precedence, then earlier batches.
Writes insert only missing rows, so loads are idempotent and a rerun completes a partial load.
"""

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    struct,
)

from buswake.functions.clock import from_epoch_seconds
from buswake.operators import cleaning, messages, quality, trips
from buswake.operators.joins import first_per_key
from buswake.session import checkpoint, run_in_parallel, staging
from buswake.sources.store import Store, with_ping_date
from buswake.sources.table import PartitionValues, Table

log = logging.getLogger(__name__)

BATCH_COLUMNS = ("batch",)


@dataclass(frozen=True)
class PingLoadReport:
    """Load metrics for one batch of raw pings. ``rows_in`` equals the sum of the five counts after it.

    ``failed_rules`` lists the quality rules that could not be run, and whose findings are therefore missing.
    """

    batch: int
    rows_in: int
    rejected: int
    removed_speed: int
    removed_gps: int
    removed_repeats: int
    pings_staged: int
    pings_inserted: int
    trips_staged: int
    trips_inserted: int
    failed_rules: tuple[str, ...] = ()


@dataclass(frozen=True)
class StopEventLoadReport:
    """Load metrics for one batch of stop messages. One stop event is staged per trip."""

    batch: int
    messages: int
    rejected: int
    staged: int
    inserted: int


def as_single_batch(df: DataFrame) -> DataFrame:
    """Assign all rows to one batch, using the minimum ``ingest_seq`` as the batch number."""
    return df.withColumn(
        "batch", lit(df.agg(F.min("ingest_seq")).first()[0]).cast("bigint")
    )


def load_pings(
    store: Store, raw_pings: DataFrame, rules: Sequence[quality.Rule] = quality.RULES
) -> list[PingLoadReport]:
    """Validate and clean raw pings, quarantine the dropped rows, and store the rest with their trips.

    The raw pings are scanned four times: for sampling, quality rules, missing dates and cleaning. The cleaned
    pings are staged once, and all counts, trips and post-cleaning checks are derived from a single summary of them.
    """
    store.trip.create()
    store.breadcrumb.create()
    sample = cleaning.sample_pings(raw_pings, BATCH_COLUMNS)
    if not sample.total:
        log.warning("No pings to load")
        return []
    with staging(store.spark) as stage:

        def clean_and_summarize() -> tuple[DataFrame, DataFrame]:
            flagged = cleaning.clean(
                raw_pings, BATCH_COLUMNS, sample=sample
            ).withColumn("dropped", expr("int(reason IS NOT NULL)"))
            cleaned = stage(flagged, "cleaned", "dropped")
            return cleaned, checkpoint(
                cleaning.summarise_cleaned_pings(cleaned, BATCH_COLUMNS)
            )

        raw_validation, (cleaned, summary) = run_in_parallel(
            store.spark,
            lambda: quality.validate(raw_pings, rules, BATCH_COLUMNS, sample),
            clean_and_summarize,
        )
        batch_counts = _collect_batch_counts(summary)
        failed_rules, reports = run_in_parallel(
            store.spark,
            lambda: _store_quality_results(
                store, raw_validation, summary, [row.batch for row in batch_counts]
            ),
            lambda: _store_cleaned(store, cleaned, summary, batch_counts),
        )
    return _log_reports(
        replace(report, failed_rules=failed_rules) for report in reports
    )


def _collect_batch_counts(summary: DataFrame) -> list[Row]:
    """Collect one row per ``batch`` with its ping ``outcomes``, number of ``trips`` and affected ``dates``."""
    return (
        summary.groupBy("batch")
        .agg(
            struct(*cleaning.outcome_counters("IF(second IS NULL, pings, 0)")).alias(
                "outcomes"
            ),
            expr("count_if(second IS NULL AND reason IS NULL) AS trips"),
            collect_set(from_epoch_seconds(col("second")).cast("date")).alias("dates"),
        )
        .collect()
    )


def _store_quality_results(
    store: Store,
    raw_validation: quality.Validation,
    summary: DataFrame,
    batches: list[int],
) -> tuple[str, ...]:
    """Validate the summary and store both raw and post-cleaning findings. Returns the rules that failed to run."""
    summary_validation = quality.validate(
        summary, quality.RULES_AFTER_CLEANING, BATCH_COLUMNS
    )
    if num_new_findings := store.finding.insert_new(
        raw_validation.findings.union(summary_validation.findings), batches
    ):
        log.warning("%d new findings in %s", num_new_findings, store.finding.path)
    return raw_validation.failed_rules + summary_validation.failed_rules


def _store_cleaned(
    store: Store, cleaned: DataFrame, summary: DataFrame, batch_counts: list[Row]
) -> list[PingLoadReport]:
    batches = [row.batch for row in batch_counts]
    dates = sorted({day for row in batch_counts for day in row.dates})

    def insert_trips_and_pings() -> tuple[Counter, Counter]:
        """Insert trips before their pings so that a stored ping never references a missing trip."""
        trips_inserted = _insert_new_rows(
            store.trip,
            cleaning.build_placeholder_trips(
                summary.where("second IS NULL"), BATCH_COLUMNS
            ),
            batches,
        )
        valid_pings = with_ping_date(
            cleaning.to_breadcrumbs(cleaned.where("dropped = 0"), BATCH_COLUMNS)
        )
        return trips_inserted, _insert_new_rows(
            store.breadcrumb, valid_pings, batches, dates
        )

    (trips_inserted, pings_inserted), _ = run_in_parallel(
        store.spark,
        insert_trips_and_pings,
        lambda: store.dropped_ping.insert_new(cleaned.where("dropped = 1"), batches),
    )
    return [
        PingLoadReport(
            row.batch,
            *row.outcomes,
            pings_inserted[row.batch],
            row.trips,
            trips_inserted[row.batch],
        )
        for row in batch_counts
    ]


def load_ping_messages(store: Store, ping_messages: DataFrame) -> list[PingLoadReport]:
    """Decode messages, quarantine those that are not JSON objects, and load the rest."""
    return load_pings(
        store,
        decode_ping_messages(store, ping_messages).where("accepted").drop("accepted"),
    )


def decode_ping_messages(store: Store, ping_messages: DataFrame) -> DataFrame:
    """Decode all JSON messages, and quarantine those that are not ``accepted`` with their payload."""
    decoded = checkpoint(
        messages.nullify_accepted_payloads(messages.decode_pings(ping_messages))
    )
    rejected = decoded.where("NOT accepted")
    if batches := store.bad_ping_message.partitions_of(rejected):
        store.bad_ping_message.insert_new(rejected, batches)
    return decoded.drop("payload")


def insert_trips(store: Store, cleaned: DataFrame) -> tuple[Counter, Counter]:
    """Insert a placeholder for each new trip in the cleaned pings. Returns staged and inserted counts per batch."""
    placeholders = checkpoint(cleaning.build_placeholder_trips(cleaned, BATCH_COLUMNS))
    staged_counts = _count_rows_per_batch(placeholders)
    inserted_counts = _insert_new_rows(store.trip, placeholders, sorted(staged_counts))
    log.info(
        "%d trips staged, %d inserted", staged_counts.total(), inserted_counts.total()
    )
    return staged_counts, inserted_counts


def load_stop_events(
    store: Store, stop_messages: DataFrame
) -> list[StopEventLoadReport]:
    """Store one stop event per new trip, and update the trips from all stored stop events."""
    reports = insert_stop_events(store, stop_messages)
    if reports:
        log.info("%d trips updated", store.update_trips())
    return reports


def insert_stop_events(
    store: Store, stop_messages: DataFrame
) -> list[StopEventLoadReport]:
    """Insert the first accepted message for each trip without a stop event, and quarantine rejected messages."""
    store.stop_event.create()
    decoded = checkpoint(messages.decode_stop_events(stop_messages))
    batch_counts_df = decoded.groupBy("batch").agg(
        count("*"), count("reject_reason"), count_distinct("trip_id")
    )
    batch_counts, trip_id_filter = run_in_parallel(
        store.spark,
        batch_counts_df.collect,
        lambda: trips.build_trip_id_range_filter(decoded),
    )
    if not batch_counts:
        log.warning("No stop events to load")
        return []
    batches = [row.batch for row in batch_counts]
    inserted_counts, _ = run_in_parallel(
        store.spark,
        lambda: _insert_new_rows(
            store.stop_event,
            messages.deduplicate_stop_events(decoded, BATCH_COLUMNS),
            batches,
            within=trip_id_filter,
        ),
        lambda: quarantine_stop_messages(store, decoded, batches),
    )
    return _log_reports(
        StopEventLoadReport(*row, inserted_counts[row.batch]) for row in batch_counts
    )


def quarantine_stop_messages(
    store: Store, decoded: DataFrame, batches: list[int]
) -> int:
    """Write rejected stop messages to the quarantine table with their payload and reject reason."""
    return store.bad_stop_message.insert_new(
        decoded.where("reject_reason IS NOT NULL"), batches
    )


def import_history(
    store: Store,
    trip: DataFrame | None = None,
    breadcrumb: DataFrame | None = None,
    stop_event: DataFrame | None = None,
) -> None:
    """Bulk-load tables as is; they must already be clean and unique by key. Trips are loaded before their pings."""

    def import_tables(*loads: tuple[Table, DataFrame | None]) -> None:
        for table, df in loads:
            table.create()
            if df is not None:
                log.info("%d rows imported into %s", table.insert_new(df), table.path)

    pings = None if breadcrumb is None else with_ping_date(breadcrumb)
    run_in_parallel(
        store.spark,
        lambda: import_tables((store.trip, trip), (store.breadcrumb, pings)),
        lambda: import_tables((store.stop_event, stop_event)),
    )


def quarantine_orphan_pings(
    store: Store, pings: DataFrame, known_trips: DataFrame
) -> DataFrame:
    """Quarantine pings with no matching trip, and return the rest."""
    if num_orphans := store.orphan_ping.insert_new(
        trips.find_orphan_pings(pings, known_trips)
    ):
        log.warning(
            "%d pings have no trip, see %s", num_orphans, store.orphan_ping.path
        )
    return trips.filter_by_trips(pings, known_trips)


def _insert_new_rows(
    table: Table,
    staged: DataFrame,
    batches: list[int],
    partitions: PartitionValues = None,
    within: str = "true",
) -> Counter:
    """Insert new rows, which must be unique by key within each batch. Returns the inserted count per batch."""
    if len(batches) < 2:
        return Counter(
            {batch: table.insert_new(staged, partitions, within) for batch in batches}
        )
    new_rows = checkpoint(
        table.absent(first_per_key(staged, table.key, "batch"), partitions, within)
    )
    inserted_counts, _ = run_in_parallel(
        table.spark,
        lambda: _count_rows_per_batch(new_rows),
        lambda: table.append(new_rows, partitions),
    )
    return inserted_counts


def _count_rows_per_batch(df: DataFrame) -> Counter:
    return Counter(dict(df.groupBy("batch").count().collect()))


def _log_reports[Report: (PingLoadReport, StopEventLoadReport)](
    reports: Iterable[Report],
) -> list[Report]:
    sorted_reports = sorted(reports, key=lambda report: report.batch)
    for report in sorted_reports:
        log.info("%s", report)
    return sorted_reports
