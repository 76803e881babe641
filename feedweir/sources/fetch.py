"""Fetch feeds on the executors with bounded retries. Failures are returned as rows instead of raised."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedweir.functions.dates import format_request_date
from feedweir.settings import DEFAULTS

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Classification of the source's HTTP status codes. TIMEOUT_STATUS is a sentinel for an attempt with no response.
TIMEOUT_STATUS = 0
RETRYABLE_STATUSES = (TIMEOUT_STATUS, 429, 500, 502, 503, 504)
OUTCOME_BY_STATUS = {200: "ok", 204: "no_content", 403: "api_error", 404: "api_error"}

_FETCH_RESULT_DDL = """
    tries int, waited_seconds int, last_status int, outcome string,
    faults array<int>, http_status int, body string, error string, fetch_seconds double"""

Request = Mapping[str, Any]


class Response(NamedTuple):
    status: int
    body: str | None = None


# Makes one fetch attempt, given the request row (with the date as `date_text`) and the number of previous attempts.
Source = Callable[[Request, int], Response]


@dataclass(frozen=True)
class HttpSource:
    """Client for a JSON API that takes the feed and date as query parameters, plus static ones such as a token."""

    url: str
    parameters: Mapping[str, str] = field(default_factory=dict, repr=False)
    feed_parameter: str = "filename"
    date_parameter: str = "date"
    timeout_seconds: int = 60
    opener: Callable = urlopen

    def __call__(self, request: Request, earlier_tries: int) -> Response:
        request_params = {
            self.feed_parameter: request["feed_name"],
            self.date_parameter: request["date_text"],
        }
        query = {**request_params, **self.parameters}
        try:
            with self.opener(
                f"{self.url}?{urlencode(query)}", timeout=self.timeout_seconds
            ) as response:
                return Response(response.status, response.read().decode("utf-8-sig"))
        except HTTPError as error:
            return Response(error.code)
        except (OSError, HTTPException):
            return Response(TIMEOUT_STATUS)


def recorded_source(request: Request, earlier_tries: int) -> Response:
    """Replay a recorded delivery's faults in order, then its response, to test a retry policy on past traffic."""
    faults = request["faults"]
    if earlier_tries < len(faults):
        status = faults[earlier_tries]
        return Response(status if status in RETRYABLE_STATUSES else TIMEOUT_STATUS)
    return Response(request["http_status"] or TIMEOUT_STATUS, request["body"])


def _fetch_one(
    request: Request,
    source: Source,
    retry_delays: tuple[int, ...],
    pause: Callable[[int], None] | None,
) -> dict:
    result = {"tries": 0, "waited_seconds": 0, "faults": [], "outcome": "gave_up"}
    for attempt, delay in enumerate((0, *retry_delays)):
        if delay and pause:
            pause(delay)
        result.update(
            tries=attempt + 1, waited_seconds=result["waited_seconds"] + delay
        )
        try:
            status, body = source(request, attempt)
        except Exception as error:
            # Record only the exception type: the message could leak the URL and its token.
            return {
                **result,
                "last_status": None,
                "outcome": "unexpected",
                "error": type(error).__name__,
            }
        result["last_status"] = None if status == TIMEOUT_STATUS else status
        if status not in RETRYABLE_STATUSES:
            outcome = OUTCOME_BY_STATUS.get(status, "unexpected")
            return {
                **result,
                "outcome": outcome,
                "http_status": status,
                "body": body if outcome == "ok" else None,
            }
        result["faults"].append(status)
    return result


def _fetch_one_timed(request: Request, *fetch_args: object) -> dict:
    start_time = time.monotonic()
    return _fetch_one(request, *fetch_args) | {
        "fetch_seconds": time.monotonic() - start_time
    }


def fetch(
    requests_df: DataFrame,
    source: Source,
    retry_delays: tuple[int, ...] = DEFAULTS.fetch_waits,
    pause: Callable[[int], None] | None = time.sleep,
    max_buffered_responses: int = 64,
) -> DataFrame:
    """Call `source` for each row of `requests_df`, which must have `feed_name` and `requested_date` columns.

    Transient failures are retried after each of `retry_delays`, in seconds. If `pause` is None, delays are
    recorded without sleeping. Returns the requests with the delivery columns `faults`, `http_status`, `body`,
    `error` and `fetch_seconds`, plus `tries`, `waited_seconds`, `last_status` and `outcome`. Request
    concurrency is determined by the number of partitions in `requests_df`.
    """
    result_schema = StructType.fromDDL(_FETCH_RESULT_DDL)
    arrow_schema = to_arrow_schema(result_schema)
    passthrough_schema = StructType(
        [
            column
            for column in requests_df.schema
            if column.name not in result_schema.names
        ]
    )
    passthrough_cols = passthrough_schema.names

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, max_buffered_responses):
                chunk = batch.slice(start, max_buffered_responses)
                results = [
                    _fetch_one_timed(request, source, retry_delays, pause)
                    for request in chunk.to_pylist()
                ]
                columns = (
                    chunk.select(passthrough_cols).columns
                    + pa.RecordBatch.from_pylist(results, arrow_schema).columns
                )
                yield pa.RecordBatch.from_arrays(
                    columns, passthrough_cols + arrow_schema.names
                )

    input_df = requests_df.withColumn(
        "date_text", format_request_date("requested_date")
    )
    return input_df.mapInArrow(
        fetch_partition, StructType(passthrough_schema.fields + result_schema.fields)
    )
