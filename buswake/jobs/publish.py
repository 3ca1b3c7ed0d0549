"""Daily jobs that publish feed responses as messages to the ping and stop event topics.

``days`` limits a run to the given request dates; ``None`` means all. Publishing is idempotent: messages
already on the topic are not resent, so a day can be rerun at any time.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, lit, size

from buswake.analytics.deliveries import count_messages_per_vehicle
from buswake.jobs.fetch import record_failures
from buswake.operators import responses
from buswake.operators.joins import with_join_hint
from buswake.operators.messages import encode_pings
from buswake.operators.sequences import with_running_total
from buswake.operators.slicing import EvenSlices
from buswake.session import checkpoint, run_in_parallel, repartition_if_small
from buswake.sources.feeds import PING_FEED, STOP_FEED, Feeds
from buswake.sources.files import new_edition
from buswake.sources.topic import write_topic
from buswake.sources.tsv import write_tsv

log = logging.getLogger(__name__)

# Each day has its own range of ``ingest_seq`` values, so sequence numbers never depend on other days.
MAX_MESSAGES_PER_DAY = 2**41

STOP_COUNTS_EXPORT = "stop_message_counts"


@dataclass(frozen=True)
class PublishReport:
    """Publish metrics: the number of messages in each day's responses, and the number sent by this run."""

    messages: dict[date, int]
    sent: int

    @property
    def total(self) -> int:
        return sum(self.messages.values())


def publish_pings(
    feeds: Feeds, roster: DataFrame, answers: DataFrame, days: list[date] | None = None
) -> PublishReport:
    """Publish one message per element of each roster vehicle's JSON array, and record the vehicles that failed."""
    parsed = checkpoint(
        responses.parse_ping_responses(_get_roster_responses(answers, roster, days))
    )
    response_sizes = checkpoint(
        parsed.withColumn("numbers", size("elements")).drop("elements")
    )
    valid_sizes = response_sizes.where("failure IS NULL")

    def send_messages() -> int:
        return _publish_messages(
            feeds,
            PING_FEED,
            responses.explode_ping_elements(
                _assign_sequence_numbers(feeds, PING_FEED, parsed, valid_sizes, days)
            ),
            days,
        )

    num_sent, daily_counts, _ = run_in_parallel(
        feeds.spark,
        send_messages,
        lambda: valid_sizes.groupBy("run_date").sum("numbers").collect(),
        lambda: record_failures(
            feeds, PING_FEED, response_sizes.where("failure IS NOT NULL"), days
        ),
    )
    return _build_report(PING_FEED, dict(daily_counts), num_sent)


def publish_stop_events(
    feeds: Feeds, roster: DataFrame, pages: DataFrame, days: list[date] | None = None
) -> PublishReport:
    """Publish one message per trip on each roster vehicle's page, and record the vehicles that failed.

    Empty pages and rows that do not match their header are recorded in `Feeds.page_warning`. The
    message count per roster vehicle is exported as TSV.
    """
    fetches = _get_roster_responses(pages.drop("body"), roster, days)
    sections = checkpoint(
        responses.parse_page_sections(_get_roster_responses(pages, roster, days))
    )
    valid_sections = sections.where("outcome = 'ok'")
    response_sizes = valid_sections.groupBy("run_date", "fetch_id").agg(
        expr("max(section_no) + 1 AS numbers")
    )
    num_sent, daily_counts, *_ = run_in_parallel(
        feeds.spark,
        lambda: _publish_messages(
            feeds,
            STOP_FEED,
            _assign_sequence_numbers(
                feeds, STOP_FEED, valid_sections, response_sizes, days
            ),
            days,
        ),
        lambda: valid_sections.groupBy("run_date").count().collect(),
        lambda: record_failures(
            feeds, STOP_FEED, fetches.where("fetch_error IS NOT NULL"), days
        ),
        lambda: _record_page_warnings(feeds, fetches, sections, days),
        lambda: _export_counts(
            feeds, count_messages_per_vehicle(valid_sections, roster)
        ),
    )
    return _build_report(STOP_FEED, dict(daily_counts), num_sent)


def replay_pings(raw_pings: DataFrame, topic: str) -> int:
    """Publish raw pings to a new topic as JSON, preserving their sequence numbers. Returns the message count."""
    num_sent = write_topic(encode_pings(repartition_if_small(raw_pings)), topic)
    log.info("%d messages published to %s", num_sent, topic)
    return num_sent


def _get_roster_responses(
    answers: DataFrame, roster: DataFrame, days: list[date] | None
) -> DataFrame:
    """Return the deduplicated responses for roster vehicles. Other responses are never parsed."""
    filtered = answers if days is None else answers.where(col("run_date").isin(days))
    return responses.deduplicate_fetches(
        filtered.join(roster, "vehicle_id", "left_semi")
    )


def _assign_sequence_numbers(
    feeds: Feeds,
    feed: str,
    df: DataFrame,
    response_sizes: DataFrame,
    days: list[date] | None,
) -> DataFrame:
    """Add ``first_seq``, the start of each response's sequence range, whose length is given by ``numbers``.

    New responses are allocated ranges in request order, after all ranges already issued for their day. Allocations
    are persisted before any message is sent, so no sequence number is reused, even with late-arriving responses.
    """
    allocations = feeds.issued(feed)
    next_seq_by_day = (
        allocations.read(days)
        .groupBy("run_date")
        .agg(expr("max(first_seq + numbers) AS free"))
    )
    unallocated = allocations.absent(
        response_sizes.select("run_date", "fetch_id", "numbers"), days
    )
    running_totals = with_running_total(
        unallocated,
        EvenSlices.of(unallocated, ["run_date"], ["fetch_id"]),
        col("numbers"),
        "through",
    )
    first_seq = expr(
        f"coalesce(free, unix_date(run_date) * {MAX_MESSAGES_PER_DAY}) + through - numbers"
    )
    num_responses = allocations.read(days).count() if allocations.has_files(days) else 0
    num_responses += allocations.append(
        running_totals.join(next_seq_by_day, "run_date", "left").withColumn(
            "first_seq", first_seq
        ),
        days,
    )
    return df.join(
        with_join_hint(
            allocations.read(days).select("fetch_id", "first_seq"), num_responses
        ),
        "fetch_id",
    )


def _publish_messages(
    feeds: Feeds, feed: str, messages: DataFrame, days: list[date] | None
) -> int:
    topic = feeds.topic(feed)
    _, offset_col = topic.key
    metadata_cols = {
        "ingest_seq": col("first_seq") + col(offset_col),
        "arrival_ts": current_timestamp(),
    }
    return topic.insert_new(messages.withColumns(metadata_cols), days)


def _record_page_warnings(
    feeds: Feeds, fetches: DataFrame, sections: DataFrame, days: list[date] | None
) -> None:
    width_mismatches = sections.where("outcome = 'width_mismatch'").withColumnRenamed(
        "outcome", "warning"
    )
    empty_pages = (
        fetches.where("fetch_error IS NULL")
        .join(sections.where("trip_id IS NOT NULL"), "fetch_id", "left_anti")
        .withColumn("warning", lit("empty_page"))
    )
    if num_warnings := feeds.page_warning.insert_new(
        width_mismatches.unionByName(empty_pages, allowMissingColumns=True), days
    ):
        log.warning(
            "%d empty pages or rows that do not match their header, see %s",
            num_warnings,
            feeds.page_warning.path,
        )


def _export_counts(feeds: Feeds, counts: DataFrame) -> None:
    with new_edition(feeds.spark, f"{feeds.path}/{STOP_COUNTS_EXPORT}") as output_dir:
        write_tsv(counts, output_dir)


def _build_report(
    feed: str, daily_counts: dict[date, int], num_sent: int
) -> PublishReport:
    report = PublishReport(daily_counts, num_sent)
    log.info(
        "Feed %s: %d messages published, %d of them by this run",
        feed,
        report.total,
        num_sent,
    )
    return report
