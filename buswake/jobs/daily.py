"""Daily pipeline that ingests both feeds from service responses into the store."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buswake import schemas
from buswake.jobs import load, publish
from buswake.session import run_in_parallel
from buswake.sources.feeds import Feeds
from buswake.sources.store import Store
from buswake.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DayReport:
    """Publish and load results for one run date. A load report is ``None`` if its feed had nothing to load."""

    run_date: date
    pings_published: int
    stop_events_published: int
    pings: load.PingLoadReport | None
    stop_events: load.StopEventLoadReport | None


def run_days(
    store: Store,
    feeds: Feeds,
    roster: DataFrame,
    ping_responses: DataFrame,
    stop_pages: DataFrame,
    days: list[date] | None = None,
) -> list[DayReport]:
    """Publish and load both feeds for the given days (all by default), then update the trips.

    Each day is a batch with an ID like 20230205, so a multi-day backfill runs in a single pass.
    The feeds write to different tables and run in parallel. Each stage reads the previous stage's
    output and adds only missing records, so repeating the call resumes an interrupted run.
    """

    def ingest_pings() -> tuple[publish.PublishReport, list[load.PingLoadReport]]:
        publish_report = publish.publish_pings(feeds, roster, ping_responses, days)
        return publish_report, load.load_ping_messages(
            store, _read_daily_batches(feeds.ping_topic, days)
        )

    def ingest_stop_events() -> (
        tuple[publish.PublishReport, list[load.StopEventLoadReport]]
    ):
        publish_report = publish.publish_stop_events(feeds, roster, stop_pages, days)
        return publish_report, load.insert_stop_events(
            store, _read_daily_batches(feeds.stop_topic, days)
        )

    (ping_report, ping_loads), (stop_report, stop_loads) = run_in_parallel(
        store.spark, ingest_pings, ingest_stop_events
    )
    log.info("%d trips updated", store.update_trips())

    ping_loads_by_day = {_batch_to_date(report.batch): report for report in ping_loads}
    stop_loads_by_day = {_batch_to_date(report.batch): report for report in stop_loads}
    return [
        DayReport(
            day,
            ping_report.messages.get(day, 0),
            stop_report.messages.get(day, 0),
            ping_loads_by_day.get(day),
            stop_loads_by_day.get(day),
        )
        for day in sorted({*ping_report.messages, *stop_report.messages, *(days or [])})
    ]


def _read_daily_batches(topic: Table, days: list[date] | None) -> DataFrame:
    batch_id = expr(
        "bigint(year(run_date) * 10000 + month(run_date) * 100 + day(run_date)) AS batch"
    )
    return topic.read(days).select(
        *schemas.column_names(schemas.MESSAGE_SCHEMA), batch_id
    )


def _batch_to_date(batch_id: int) -> date:
    return date(batch_id // 10000, batch_id // 100 % 100, batch_id % 100)
