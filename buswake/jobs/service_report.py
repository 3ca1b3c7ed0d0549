"""An incrementally refreshed report of service time and distance per route and day."""

import json
import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from buswake.analytics.traces import aggregate_trip_days
from buswake.sources import files
from buswake.sources.store import Store
from buswake.sources.table import Table

_SUM_COLUMNS = ("pings", "service_s", "distance_m")
_TOTALS_SCHEMA = "service_s bigint, distance_m double, version string"
_TRIP_DAY_SCHEMA = f"trip_id bigint, ping_date date, known boolean, route_id int, pings bigint, {_TOTALS_SCHEMA}"
_ROUTE_DAY_SCHEMA = (
    f"route_id int, ping_date date, pings bigint, trips bigint, {_TOTALS_SCHEMA}"
)


class ServiceReport:
    """A store's service report, materialized under ``folder``.

    Totals per trip and day are stored alongside the report, so pings are rescanned only for days with new data,
    and a trip whose route changes reuses its totals. Each refreshed day is written as a new version, and an index
    is then updated to point to the current versions, so readers never see a partial refresh.
    """

    def __init__(self, store: Store, folder: str):
        self._store = store
        self._index = f"{folder}/index.json"
        self._trip_days = Table(
            store.spark, f"{folder}/trip_day", _TRIP_DAY_SCHEMA, ("trip_id",), "version"
        )
        self._route_days = Table(
            store.spark,
            f"{folder}/route_day",
            _ROUTE_DAY_SCHEMA,
            ("route_id",),
            "version",
        )

    def read(self) -> DataFrame:
        """Return ``pings``, ``trips``, service seconds and metres per route and day, for trips in the trip table."""
        return self._route_days.read(
            [entry["version"] for entry in self._days().values()]
        ).drop("version")

    def refresh(self) -> list[date]:
        """Incrementally refresh the report from the store. Returns the days that were recomputed."""
        spark, ping_table, index = (
            self._store.spark,
            self._store.breadcrumb,
            self._days(),
        )
        # The ping table is append-only, so a partition has changed if and only if its file count has increased.
        partitions = ping_table.stored_partitions()
        file_counts = {
            day: files.count(spark, f"{ping_table.path}/ping_date={day}/*.parquet")
            for day in partitions
        }
        changed_days = [
            day
            for day, num_files in file_counts.items()
            if day not in index or index[day]["files"] != num_files
        ]

        routes = self._store.trips().selectExpr("trip_id", "true AS known", "route_id")
        unchanged_totals = self._trip_days.read(
            [index[day]["version"] for day in index if day not in changed_days]
        )
        rerouted_trips = unchanged_totals.join(
            routes.toDF("trip_id", "known_now", "route_now"), "trip_id"
        ).where("known IS NULL OR route_id IS DISTINCT FROM route_now")
        rerouted_days = [
            str(row.ping_date)
            for row in rerouted_trips.select("ping_date").distinct().collect()
        ]
        run_id = uuid.uuid4().hex[:12]
        new_versions = {
            day: f"{day}-{run_id}" for day in [*changed_days, *rerouted_days]
        }
        if not new_versions:
            return []

        recomputed_totals = aggregate_trip_days(ping_table.read(changed_days))
        reused_totals = self._trip_days.read(
            [index[day]["version"] for day in rerouted_days]
        ).select(recomputed_totals.columns)
        totals = recomputed_totals.union(reused_totals).join(routes, "trip_id", "left")
        self._trip_days.append(
            totals.withColumn("version", expr(f"concat(ping_date, '-{run_id}')"))
        )
        self._route_days.append(
            self._trip_days.read(list(new_versions.values()))
            .where("known")
            .groupBy("route_id", "ping_date", "version")
            .agg(
                count("*").alias("trips"),
                *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            )
        )
        index |= {
            day: {"files": file_counts[day], "version": version}
            for day, version in new_versions.items()
        }
        files.write_text(spark, self._index, json.dumps(index))
        return sorted(map(date.fromisoformat, new_versions))

    def _days(self) -> dict[str, dict]:
        spark = self._store.spark
        return (
            json.loads(files.read_text(spark, self._index))
            if files.matches(spark, self._index)
            else {}
        )
