"""Setup helpers for plans: isolated stores and feed directories, and readers for the captured inputs."""

from pyspark.sql import DataFrame, SparkSession

from buswake.jobs.load import import_history
from buswake.session import make_work_path
from buswake.sources.capture import read_table
from buswake.sources.feeds import Feeds
from buswake.sources.roster import read_roster
from buswake.sources.store import Store


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store at a unique work path."""
    return Store(spark, make_work_path(spark, "store"))


def create_seeded_store(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a store seeded with copies of the given stored tables: ``trip``, ``breadcrumb`` or ``stop_event``."""
    store = create_empty_store(spark)
    import_history(
        store,
        **{name: read_table(spark, data_dir, f"stored_{name}") for name in tables},
    )
    return store


def create_empty_feeds(spark: SparkSession) -> Feeds:
    """Create empty feed tables at a unique work path."""
    return Feeds(spark, make_work_path(spark, "feeds"))


def read_roster_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the captured roster as text and read it back the same way the publishers do."""
    path = make_work_path(spark, "roster")
    read_table(spark, data_dir, "roster_line").select("line_text").write.text(path)
    return read_roster(spark, path)


def read_raw_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured pings, decoded but not cleaned."""
    return read_table(spark, data_dir, "raw_breadcrumb")


def read_stored_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured breadcrumb table."""
    return read_table(spark, data_dir, "stored_breadcrumb")


def read_pings_and_trips(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the captured breadcrumb and trip tables."""
    return read_stored_pings(spark, data_dir), read_table(
        spark, data_dir, "stored_trip"
    )
