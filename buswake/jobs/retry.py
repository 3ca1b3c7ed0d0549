"""Retry failed vehicle requests without refetching the successful ones."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buswake.jobs import fetch, publish
from buswake.operators import responses
from buswake.session import checkpoint
from buswake.sources.feeds import PING_FEED, STOP_FEED, Feeds
from buswake.sources.files import new_edition
from buswake.sources.service import FeedService

_REQUEST_KEY = ["run_date", "vehicle_id"]
_OUTCOME_CLASSIFIERS = {
    PING_FEED: responses.ping_outcomes,
    STOP_FEED: responses.page_outcomes,
}
PUBLISHERS = {PING_FEED: publish.publish_pings, STOP_FEED: publish.publish_stop_events}


def retry_failures(
    feeds: Feeds,
    feed: str,
    service: FeedService,
    roster: DataFrame,
    days: Sequence[date],
    max_retries: int | None = None,
) -> DataFrame:
    """Retry each roster vehicle that has no valid response for a day, and publish the results.

    A request is retried until it gets a valid response, gets no response at all, or reaches ``max_retries``. The
    vehicles to retry, and afterwards those still failing, are exported to `Feeds.retry_lists`, with one
    directory per day that can be used as a roster.

    Returns each retried request with its ``first_outcome`` (``missing``, ``fetch`` or ``parse``), the ``retries``
    in this run, whether it ``recovered``, and the valid response's ``fetch_id`` and count of ``messages`` on the topic.
    """
    days = list(days)
    landing_table = feeds.landed(feed)
    previous_outcomes = (
        _OUTCOME_CLASSIFIERS[feed](landing_table.read(days))
        .groupBy(_REQUEST_KEY)
        .agg(
            expr("min_by(failure, fetch_id) AS first_failure"),
            expr("bool_or(failure IS NULL) AS served"),
        )
    )
    failed_requests = checkpoint(
        fetch.requests(roster, days)
        .join(previous_outcomes, _REQUEST_KEY, "left")
        .where("served IS NOT TRUE")
        .selectExpr(
            *_REQUEST_KEY,
            "coalesce(first_failure, 'missing') AS first_outcome",
            "bigint(NULL) AS fetch_id",
        )
    )
    _export_vehicle_list(feeds, feed, failed_requests)
    pending = failed_requests.select(_REQUEST_KEY)
    attempts = []
    for _ in islice(count(), max_retries):
        if pending.isEmpty():
            break
        outcomes = checkpoint(
            _OUTCOME_CLASSIFIERS[feed](
                fetch.land_responses(feeds, feed, service, pending, days)
            )
        )
        attempts.append(
            outcomes.selectExpr(
                *_REQUEST_KEY, "NULL", "IF(failure IS NULL, fetch_id, NULL)"
            )
        )
        pending = outcomes.where("fetch_id IS NOT NULL AND failure IS NOT NULL").select(
            _REQUEST_KEY
        )

    report = checkpoint(
        reduce(DataFrame.union, attempts, failed_requests)
        .groupBy(_REQUEST_KEY)
        .agg(
            expr("max(first_outcome) AS first_outcome"),
            expr("int(count(*) - 1) AS retries"),
            expr("count(fetch_id) > 0 AS recovered"),
            expr("max(fetch_id) AS fetch_id"),
        )
    )
    _export_vehicle_list(feeds, feed, report.where("NOT recovered"))
    # Publish whole days to pick up any responses landed by an interrupted run.
    PUBLISHERS[feed](feeds, roster, landing_table.read(days), days)
    message_counts = (
        feeds.topic(feed)
        .read(days)
        .groupBy("fetch_id")
        .agg(expr("count(*) AS messages"))
    )
    return report.join(message_counts, "fetch_id", "left").selectExpr(
        f"'{feed}' AS feed", *report.columns, "coalesce(messages, 0) AS messages"
    )


def _export_vehicle_list(feeds: Feeds, feed: str, requests: DataFrame) -> None:
    """Write vehicle ids as text, one per line, partitioned by ``run_date``."""
    with new_edition(feeds.spark, feeds.retry_lists(feed)) as output_dir:
        requests.select(_REQUEST_KEY).hint("rebalance", "run_date").write.partitionBy(
            "run_date"
        ).text(output_dir)
