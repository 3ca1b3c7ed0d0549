"""Command-line interface with one subcommand per job, for ``python -m buswake`` or ``spark-submit``."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from buswake import schemas
from buswake.analytics import (
    deliveries,
    grids,
    inventory,
    map_layers,
    service,
    speeds,
    traces,
    zones,
)
from buswake.jobs import daily, export, fetch, load, publish, retry
from buswake.jobs.service_report import ServiceReport
from buswake.models import outliers, running_times, shapes, stops
from buswake.operators.messages import decode_pings
from buswake.operators.simplify import simplify_traces
from buswake.operators.trips import with_trip_attributes
from buswake.plans.catalog import discover_plans
from buswake.session import build_session, get_total_cores
from buswake.sources.feeds import PING_FEED, STOP_FEED, Feeds
from buswake.sources.files import get_current_version_dir
from buswake.sources.roster import read_roster
from buswake.sources.service import UrlService
from buswake.sources.store import Store
from buswake.sources.topic import read_topic
from buswake.streaming import monitors, sessions
from buswake.streaming.redeliveries import FirstDeliveries
from buswake.streaming.subscribers import PingSubscriber, StopEventSubscriber

Arguments = argparse.Namespace

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "trip-summary": traces.trip_summary,
    "dwells": traces.dwells,
    "reporting-gaps": traces.reporting_gaps,
    "gps-jumps": traces.gps_jumps,
    "simplified-traces": simplify_traces,
    "route-speeds": speeds.route_hour_profile,
    "speed-percentiles": speeds.route_hour_percentiles,
    "bottlenecks": speeds.bottlenecks,
    "fleet-in-service": service.fleet_in_service,
    "layovers": service.layovers,
    "bunching": service.bunching,
    "box-traffic": zones.box_traffic,
    "circle-traffic": zones.circle_traffic,
    "zone-visits": zones.visits,
    "headways": zones.headways,
    "waiting-times": zones.waiting_times,
    "transfer-waits": zones.transfer_waits,
    "zone-travel-times": zones.travel_times,
    "speed-grid": grids.speed_grid,
    "coverage": grids.coverage,
    "point-sample": grids.point_sample,
    "congestion-regions": grids.congestion_regions,
    "reach": grids.travel_time_reach,
    "reconciliation": inventory.reconciliation,
    "stops": stops.discover_stops,
    "running-times": running_times.running_times,
    "route-shapes": shapes.route_shapes,
    "unusual-trips": outliers.score_trips,
}

MONITORS: dict[str, Callable] = {
    "message-counts": monitors.message_counts,
    "feed-health": monitors.validation_counts,
    "zone-counts": monitors.zone_counts,
    "last-positions": monitors.last_positions,
    "trip-matches": monitors.trip_matches,
    "trip-sessions": sessions.trip_sessions,
    "first-deliveries": FirstDeliveries,
}

_OPTIONS = {
    "store": {"help": "folder of the stored tables"},
    "feeds": {"help": "folder of the landed answers, the topics and the failure lists"},
    "feed": {"choices": [PING_FEED, STOP_FEED]},
    "roster": {"help": "text file with one vehicle id per line"},
    "day": {
        "type": date.fromisoformat,
        "help": "day of the requests, like 2023-02-05; all days if left out",
    },
    "until": {
        "type": date.fromisoformat,
        "help": "last day, to run the range from --day",
    },
    "url": {
        "help": "address of the feed, with {vehicle_id} and perhaps {run_date} in it"
    },
    "connections": {
        "type": int,
        "default": UrlService.connections,
        "help": "requests to keep open at once",
    },
    "ping-responses": {
        "help": "Parquet table of saved ping responses, in place of the landed ones"
    },
    "stop-pages": {
        "help": "Parquet table of saved stop-event pages, in place of the landed ones"
    },
    "raw": {"help": "Parquet table of raw pings"},
    "messages": {"help": "Parquet table or topic folder of messages"},
    "topic": {"help": "topic folder"},
    "state": {"help": "folder in which the stream keeps its checkpoint"},
    "follow": {"action": "store_true", "help": "keep running until SIGTERM or SIGINT"},
    "files-per-batch": {"type": int, "help": "intake limit, in files per micro-batch"},
    "pause": {
        "action": "store_true",
        "help": "the feed goes on: keep an unfinished burst for the next run",
    },
    "retries": {
        "type": int,
        "default": 3,
        "help": "how often to ask again for a vehicle that keeps failing",
    },
    "report": {"help": "folder of the service report"},
    "trip": {"help": "Parquet table of trips"},
    "breadcrumb": {"help": "Parquet table of cleaned pings"},
    "stop-event": {"help": "Parquet table of stop events"},
    "source": {"help": "folder of .tsv point files"},
    "export": {
        "help": "folder of the export; its file CURRENT names the latest edition"
    },
    "analysis": {"choices": list(ANALYSES)},
    "result": {"choices": list(MONITORS)},
    "zones": {"help": "Parquet table of zones, for the results that use them"},
    "name": {"help": "a name that the plans command lists"},
    "data": {"help": "capture folder with one Parquet table per input"},
    "output": {
        "help": "new folder for the result as Parquet; the first rows are shown if left out"
    },
}


def fetch_feed(spark: SparkSession, args: Arguments) -> None:
    """Fetch one feed for every vehicle in the roster and write the responses to the landing table."""
    feeds = Feeds(spark, args.feeds)
    service = UrlService(args.url, args.connections)
    outcomes = fetch.fetch_feed(
        feeds, args.feed, service, read_roster(spark, args.roster), _days(args)
    )
    outcomes.groupBy("run_date", "status").count().orderBy("run_date", "status").show()


def retry_feed(spark: SparkSession, args: Arguments) -> None:
    """Retry one feed's failed vehicle requests and publish the recovered data."""
    feeds = Feeds(spark, args.feeds)
    service = UrlService(args.url, args.connections)
    roster = read_roster(spark, args.roster)
    retried = retry.retry_failures(
        feeds, args.feed, service, roster, _days(args), args.retries
    )
    retried.groupBy("run_date", "recovered").count().orderBy(
        "run_date", "recovered"
    ).show()
    print(
        f"Still failing: {get_current_version_dir(spark, feeds.retry_lists(args.feed))}"
    )


def publish_pings(spark: SparkSession, args: Arguments) -> None:
    """Publish one message per ping in the responses."""
    feeds = Feeds(spark, args.feeds)
    responses = _read_responses(feeds, PING_FEED, args.ping_responses, _days(args))
    report = publish.publish_pings(
        feeds, read_roster(spark, args.roster), responses, _days(args)
    )
    print(f"{report.total} messages published, {report.sent} of them by this run")


def publish_stops(spark: SparkSession, args: Arguments) -> None:
    """Publish one message per trip in the stop-event pages."""
    feeds = Feeds(spark, args.feeds)
    pages = _read_responses(feeds, STOP_FEED, args.stop_pages, _days(args))
    report = publish.publish_stop_events(
        feeds, read_roster(spark, args.roster), pages, _days(args)
    )
    print(f"{report.total} messages published, {report.sent} of them by this run")


def replay_pings(spark: SparkSession, args: Arguments) -> None:
    """Publish a table of raw pings to a new topic."""
    print(
        f"{publish.replay_pings(_read_parquet(spark, args.raw, schemas.RAW_PING_SCHEMA), args.topic)} messages published"
    )


def import_history(spark: SparkSession, args: Arguments) -> None:
    """Bulk-load already cleaned tables into the store."""
    store = Store(spark, args.store)
    table_schemas = {
        "trip": schemas.TRIP,
        "breadcrumb": schemas.BREADCRUMB_SCHEMA,
        "stop_event": schemas.STOP_EVENT_SCHEMA,
    }
    inputs = {
        name: _read_parquet(spark, vars(args)[name], schema)
        for name, schema in table_schemas.items()
        if vars(args)[name]
    }
    load.import_history(store, **inputs)
    inventory.summarize_tables(store).groupBy("table_name").sum("row_count").show()


def load_pings(spark: SparkSession, args: Arguments) -> None:
    """Validate, clean and store a table of raw pings as one batch."""
    print(
        *load.load_pings(
            Store(spark, args.store),
            load.as_single_batch(
                _read_parquet(spark, args.raw, schemas.RAW_PING_SCHEMA)
            ),
        )
    )


def load_stops(spark: SparkSession, args: Arguments) -> None:
    """Store a table of stop messages as one batch and update the trips."""
    batch = load.as_single_batch(
        _read_parquet(spark, args.messages, schemas.MESSAGE_SCHEMA)
    )
    print(*load.load_stop_events(Store(spark, args.store), batch))


def daily_run(spark: SparkSession, args: Arguments) -> None:
    """Publish and load both feeds, and update the trips."""
    feeds = Feeds(spark, args.feeds)
    days = _days(args)
    responses = _read_responses(
        feeds, PING_FEED, args.ping_responses, days
    ), _read_responses(feeds, STOP_FEED, args.stop_pages, days)
    print(
        *daily.run_days(
            Store(spark, args.store),
            feeds,
            read_roster(spark, args.roster),
            *responses,
            days,
        ),
        sep="\n",
    )


def subscribe(spark: SparkSession, args: Arguments) -> None:
    """Consume one feed's topic into the store, flushing buffered records on exit unless --pause is set."""
    # Only the first stop event per trip is kept, so files that arrive together must share a micro-batch.
    subscriber_cls, default_file_limit = (
        (PingSubscriber, get_total_cores(spark))
        if args.feed == PING_FEED
        else (StopEventSubscriber, None)
    )
    messages = read_topic(
        spark, args.topic, files_per_batch=args.files_per_batch or default_file_limit
    )
    subscriber = subscriber_cls(messages, Store(spark, args.store), args.state)
    if args.follow:
        for signum in (signal.SIGTERM, signal.SIGINT):
            signal.signal(signum, lambda *_: subscriber.stop())
    print(f"{subscriber.run(args.follow, end=not args.pause)} messages received")


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Run one streaming monitor over the ping and stop-event topics."""
    feeds = Feeds(spark, args.feeds)
    pings, stop_events = (
        read_topic(spark, topic.path, files_per_batch=args.files_per_batch)
        for topic in (feeds.ping_topic, feeds.stop_topic)
    )
    input_loaders = {
        "feeds": lambda: {PING_FEED: pings, STOP_FEED: stop_events},
        "messages": lambda: pings,
        "raw": lambda: decode_pings(pings).where("accepted"),
        "stop_messages": lambda: stop_events,
        "zones": lambda: _read_parquet(spark, args.zones, schemas.MAP_ZONE_SCHEMA),
        "folder": lambda: args.state,
    }
    job = _call_with_inputs(MONITORS[args.result], input_loaders)
    if args.follow:
        job.start().awaitTermination()
    else:
        _write_or_show(job.catch_up(), args.output)


def profile_messages(spark: SparkSession, args: Arguments) -> None:
    """Profile the keys and value types of ping messages by day."""
    _write_or_show(
        deliveries.profile_fields(
            _read_parquet(spark, args.messages, schemas.MESSAGE_SCHEMA)
        ),
        args.output,
    )


def refresh_report(spark: SparkSession, args: Arguments) -> None:
    """Refresh the report of service time and distance per route and day."""
    report = ServiceReport(Store(spark, args.store), args.report)
    print(f"{len(report.refresh())} days refreshed")
    _write_or_show(report.read(), args.output)


def build_maps(spark: SparkSession, args: Arguments) -> None:
    """Export the seven map layers as TSV and GeoJSON, each with a manifest at a fixed path."""
    store = Store(spark, args.store)
    layers = map_layers.build_standard_layers(store.breadcrumb.read(), store.trips())
    print(export.export_map_layers(spark, layers, args.export))


def export_tsv(spark: SparkSession, args: Arguments) -> None:
    """Export all stored pings with their trip's direction and service key as TSV."""
    store = Store(spark, args.store)
    pings = with_trip_attributes(
        store.breadcrumb.read().drop("ping_date"),
        store.trips(),
        "direction",
        "service_key",
    )
    print(export.export_tsv(pings, args.export))


def export_geojson(spark: SparkSession, args: Arguments) -> None:
    """Export all stored pings as one FeatureCollection per trip and day."""
    print(
        export.export_trip_days(Store(spark, args.store).breadcrumb.read(), args.export)
    )


def convert(spark: SparkSession, args: Arguments) -> None:
    """Convert each point file in a directory to a GeoJSON FeatureCollection."""
    print(export.convert_point_files(spark, args.source, args.export))


def analyse(spark: SparkSession, args: Arguments) -> None:
    """Run one analysis over the store."""
    store = Store(spark, args.store)
    input_loaders = {
        "pings": store.breadcrumb.read,
        "trips": store.trips,
        "stop_events": store.stop_event.read,
        "zones": lambda: _read_parquet(spark, args.zones, schemas.MAP_ZONE_SCHEMA),
    }
    _write_or_show(
        _call_with_inputs(ANALYSES[args.analysis], input_loaders), args.output
    )


def run_plan(spark: SparkSession, args: Arguments) -> None:
    """Run one predefined plan over a capture directory."""
    _write_or_show(discover_plans()[args.name](spark, args.data), args.output)


# (handler, required options, optional options) for each command.
_COMMANDS: list[tuple[Callable[[SparkSession, Arguments], None], str, str]] = [
    (fetch_feed, "feed url roster feeds day", "until connections"),
    (retry_feed, "feed url roster feeds day", "until connections retries"),
    (publish_pings, "roster feeds", "day until ping-responses"),
    (publish_stops, "roster feeds", "day until stop-pages"),
    (replay_pings, "raw topic", ""),
    (import_history, "store", "trip breadcrumb stop-event"),
    (load_pings, "raw store", ""),
    (load_stops, "messages store", ""),
    (daily_run, "roster feeds store", "day until ping-responses stop-pages"),
    (subscribe, "feed topic store state", "follow pause files-per-batch"),
    (monitor, "result feeds state", "zones follow files-per-batch output"),
    (profile_messages, "messages", "output"),
    (refresh_report, "store report", "output"),
    (build_maps, "store export", ""),
    (export_tsv, "store export", ""),
    (export_geojson, "store export", ""),
    (convert, "source export", ""),
    (analyse, "analysis store", "zones output"),
    (run_plan, "name data", "output"),
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "plans":
        for name, plan in discover_plans().items():
            print(f"{name:27} {plan.__doc__}")
        return
    if getattr(args, "until", None) and (args.day is None or args.until < args.day):
        parser.error("--until needs a --day that is not after it")
    if args.command == "run-plan" and args.name not in discover_plans():
        parser.error(f"there is no plan {args.name}; the plans command lists them")
    job = ANALYSES.get(getattr(args, "analysis", None)) or MONITORS.get(
        getattr(args, "result", None)
    )
    if job and "zones" in _get_required_inputs(job) and not args.zones:
        parser.error("this result needs --zones")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("buswake").setLevel(logging.INFO)
    settings = dict(args.set)
    args.run(
        SparkSession.getActiveSession()
        or build_session(f"buswake {args.command}", settings=settings),
        args,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="buswake", description="Ingest, store, analyse and map bus telemetry."
    )
    parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, required, optional in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.add_parser("plans", help="List the ready-made plans.")
    return parser


def _get_required_inputs(job: Callable) -> list[str]:
    """Return the names of an analysis's or monitor's parameters that have no default."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _call_with_inputs[Result](
    job: Callable[..., Result], input_loaders: dict[str, Callable]
) -> Result:
    """Call a job, loading only the inputs that its signature requires."""
    return job(**{name: input_loaders[name]() for name in _get_required_inputs(job)})


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _days(args: Arguments) -> list[date] | None:
    if args.day is None:
        return None
    return [
        args.day + timedelta(offset)
        for offset in range(((args.until or args.day) - args.day).days + 1)
    ]


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(schemas.column_names(schema))


def _read_responses(
    feeds: Feeds, feed: str, saved_path: str | None, days: list[date] | None
) -> DataFrame:
    return (
        _read_parquet(feeds.spark, saved_path, schemas.RESPONSE_SCHEMA)
        if saved_path
        else feeds.landed(feed).read(days)
    )
