"""Fetch feed data for every vehicle in the fleet and land the raw responses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from buswake.session import checkpoint
from buswake.sources.feeds import Feeds
from buswake.sources.service import FeedService
from buswake.sources.table import PartitionValues


def fetch_feed(
    feeds: Feeds,
    feed: str,
    service: FeedService,
    roster: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Request a feed for each vehicle and day, land the responses, and return every request's outcome.

    ``status`` is ``ok``, ``failed`` or, if no response was received, ``missing``.
    """
    responses = land_responses(feeds, feed, service, requests(roster, days), days)
    status = expr(
        "CASE WHEN fetch_id IS NULL THEN 'missing' WHEN fetch_error IS NULL THEN 'ok' ELSE 'failed' END"
    )
    return responses.withColumn("status", status).select(
        lit(feed).alias("feed"),
        "run_date",
        "vehicle_id",
        "status",
        "fetch_id",
        "fetch_error",
        expr(
            "IF(status = 'ok', bigint(coalesce(octet_length(body), 0)), NULL) AS body_bytes"
        ),
    )


def requests(roster: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build one request row per combination of ``vehicle_id`` and ``run_date``."""
    return roster.withColumn("run_date", explode(lit(list(days)).cast("array<date>")))


def land_responses(
    feeds: Feeds,
    feed: str,
    service: FeedService,
    requests_df: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Send the requests for the given days once, write the responses to the landing table, and return them."""
    responses = checkpoint(service.answer(requests_df))
    feeds.landed(feed).insert_new(responses.where("fetch_id IS NOT NULL"), list(days))
    return responses


def record_failures(
    feeds: Feeds, feed: str, failed_fetches: DataFrame, days: PartitionValues = None
) -> int:
    """Record the vehicles whose fetch failed, per day. Returns the number of new rows."""
    return feeds.failed_vehicles(feed).insert_new(
        failed_fetches.select("run_date", "vehicle_id").distinct(), days
    )
