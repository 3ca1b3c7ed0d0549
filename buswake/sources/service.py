"""Clients for the feed service, which serves one response per vehicle and day."""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buswake import schemas
from buswake.sources.table import Table

# A fetch id is the request timestamp in milliseconds, followed by this many bits for the connection id.
_CONNECTION_BITS = 20


class FeedService(Protocol):
    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one row per request (``run_date``, ``vehicle_id``); ``fetch_id`` is null if there is no response."""


@dataclass(frozen=True)
class LatestResponseService:
    """Simulates the service by returning the latest saved response for each request."""

    responses: DataFrame

    def answer(self, requests: DataFrame) -> DataFrame:
        return _join_saved_responses(self.responses, requests, "max_by")


@dataclass(frozen=True)
class ReplayService:
    """Replays saved responses in order, returning for each request the earliest one not yet in ``landed``."""

    responses: DataFrame
    landed: Table

    def answer(self, requests: DataFrame) -> DataFrame:
        return _join_saved_responses(
            self.landed.absent(self.responses), requests, "min_by"
        )


def _join_saved_responses(
    responses: DataFrame, requests: DataFrame, agg_func: str
) -> DataFrame:
    join_keys = ["run_date", "vehicle_id"]
    selected = responses.groupBy(*join_keys).agg(
        expr(f"{agg_func}(struct(fetch_id, body, fetch_error), fetch_id) AS saved")
    )
    return requests.join(selected, join_keys, "left").select(*join_keys, "saved.*")


@dataclass(frozen=True)
class UrlService:
    """Fetches ``url`` on the executors, substituting ``{vehicle_id}`` and ``{run_date}`` for each request.

    At most ``connections`` requests run concurrently. A failed request produces a row with ``fetch_error`` set and
    does not affect the others. Every evaluation resends the requests, so checkpoint or write the responses.
    """

    url: str
    connections: int = 16
    timeout_s: float = 60.0

    def answer(self, requests: DataFrame) -> DataFrame:
        url = self.url
        timeout_s = self.timeout_s
        columns = schemas.column_names(schemas.RESPONSE_SCHEMA)

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            connection_id = TaskContext.get().partitionId()
            request_ms = 0
            for batch in batches:
                for run_date, vehicle_id in batch.itertuples(index=False):
                    request_ms = max(request_ms + 1, time.time_ns() // 1_000_000)
                    request_url = url.format(
                        vehicle_id=quote(vehicle_id, safe=""), run_date=run_date
                    )
                    try:
                        with urlopen(request_url, timeout=timeout_s) as response:
                            body, error = response.read().decode(), None
                    except (OSError, HTTPException, UnicodeDecodeError) as exc:
                        body, error = None, f"{type(exc).__name__}: {exc}"
                    fetch_id = request_ms << _CONNECTION_BITS | connection_id
                    yield pd.DataFrame(
                        [(fetch_id, run_date, vehicle_id, body, error)], columns=columns
                    )

        repartitioned = requests.select("run_date", "vehicle_id").repartition(
            self.connections, "run_date", "vehicle_id"
        )
        return repartitioned.mapInPandas(fetch_partition, schemas.RESPONSE_SCHEMA)
