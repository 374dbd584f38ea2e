"""Fetch forecasts for each city, sending the HTTP requests from the executors."""

import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import reduce
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import schemas
from skyledger.functions.json_text import is_object
from skyledger.sources.scratch import materialize_with_metrics

SERVICE_URL = "https://forecast.example/hourly"

# Request today's hourly temperature and humidity in the city's local time zone.
_URL_TEMPLATE = (
    "%s?latitude=%s&longitude=%s"
    "&hourly=temperature_2m,relative_humidity_2m&forecast_days=1&timezone=auto"
)
_RESPONSE_SCHEMA = schemas.table(
    schemas.RESPONSES["status_code"],
    schemas.RESPONSES["body"],
    schemas.RESPONSES["fetched_at"],
)

Request = Mapping[str, Any]
Response = tuple[int | None, str | None]


def http_get(request: Request, timeout_seconds: float) -> Response:
    """GET the request's ``url`` and return (status, body), or (None, None) on a transport error."""
    try:
        try:
            response = urlopen(request["url"], timeout=timeout_seconds)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


def response_defect() -> Column:
    """Return 'failed' without a 2xx status, 'malformed' without a JSON object body, else null."""
    succeeded = expr("status_code IS NOT NULL AND status_code BETWEEN 200 AND 299")
    return when(~succeeded, "failed").when(~is_object("body"), "malformed")


@dataclass(frozen=True)
class ForecastService:
    """Forecast API client with timeout, retry and concurrency settings.

    Concurrent requests are limited to ``tasks`` times ``connections_per_task``. If ``tasks`` is
    not set, it defaults to one task per cluster core.
    """

    url: str = SERVICE_URL
    timeout_seconds: float = 30
    retries: int = 2
    retry_delay_seconds: float = 300
    tasks: int | None = None
    connections_per_task: int = 8
    transport: Callable[[Request, float], Response] = http_get

    def fetch(self, cities: DataFrame, logical_date: date) -> DataFrame:
        """Fetch each city's forecast and return one response row per attempt, including failures.

        Each attempt is materialized before the next, so rereading the result or losing an executor
        does not resend its requests. Failed cities are retried as one batch after the retry delay.
        """
        coords = (
            col(name).try_cast("decimal(12, 6)") for name in ("latitude", "longitude")
        )
        pending_df = cities.withColumn(
            "url", format_string(_URL_TEMPLATE, lit(self.url), *coords)
        )
        max_attempts, response_dfs = 1 + self.retries, []
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(self.retry_delay_seconds)
            attempt_df, metrics = materialize_with_metrics(
                self._send(pending_df.withColumn("attempt", lit(attempt))).withColumns(
                    {
                        "response_id": monotonically_increasing_id() * max_attempts
                        + attempt,
                        "execution_date": lit(logical_date),
                        "defect": response_defect(),
                    }
                ),
                failures="count(defect)",
            )
            response_dfs.append(attempt_df.select(*schemas.RESPONSES.names))
            if not metrics["failures"]:
                break
            pending_df = attempt_df.where("defect IS NOT NULL").select(
                *pending_df.columns
            )
        return reduce(DataFrame.union, response_dfs)

    def _send(self, requests_df: DataFrame) -> DataFrame:
        """Send each request and append the response columns to its row."""
        transport = self.transport
        timeout_seconds = self.timeout_seconds
        connections = self.connections_per_task
        response_type = pa.struct(to_arrow_schema(_RESPONSE_SCHEMA))

        def send_request(request: Request) -> dict[str, Any]:
            status, body = transport(request, timeout_seconds)
            return {
                "status_code": status,
                "body": body,
                "fetched_at": datetime.now(timezone.utc),
            }

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(connections) as pool:
                for batch in batches:
                    responses = list(pool.map(send_request, batch.to_pylist()))
                    yield batch.append_column(
                        "answer", pa.array(responses, response_type)
                    )

        num_tasks = (
            self.tasks or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        schema = schemas.table(
            *requests_df.schema, schemas.column("answer", _RESPONSE_SCHEMA)
        )
        responses_df = requests_df.repartition(num_tasks, "city").mapInArrow(
            send_batches, schema
        )
        return responses_df.select(*requests_df.columns, "answer.*")
