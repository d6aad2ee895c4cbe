"""Call a rate-limited web service from Spark tasks."""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame

# Sends one request and returns the HTTP status and body; both are None if no response was received.
Fetch = Callable[[str], tuple[int | None, str | None]]

TOO_MANY_REQUESTS = 429


def make_http_fetch(url_template: str, timeout_seconds: float = 20) -> Fetch:
    """Build a ``Fetch`` that sends a GET to ``url_template``, substituting the request for ``{request}``."""

    def fetch(request: str) -> tuple[int | None, str | None]:
        # Requests arrive with only spaces encoded; "&", "#" and accented characters also need URL encoding.
        url = url_template.replace(
            "{request}", urllib.parse.quote(request.replace("%20", " "), safe=",")
        )
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, None
        except (OSError, HTTPException):
            return None, None

    return fetch


def call_service(
    requests_df: DataFrame,
    fetch: Fetch,
    calls_per_second: float,
    workers: int,
    back_off_seconds: Sequence[float] = (),
) -> DataFrame:
    """Send each row's ``request``, adding ``fetched_at``, ``http_status`` and ``body``.

    ``workers`` tasks share the rate limit evenly. A throttled request (HTTP 429) is retried after each delay in
    ``back_off_seconds``. Once retries are exhausted, the task records the 429 and stops; its remaining requests
    produce no rows. Every evaluation of the result calls the service, so write it out exactly once.
    """
    seconds_per_call = workers / calls_per_second
    response_schema = pa.schema(
        {
            "fetched_at": pa.timestamp("us"),
            "http_status": pa.int32(),
            "body": pa.string(),
        }
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_call_at, status = time.monotonic(), None
        for batch in batches:
            responses = []
            for request in batch["request"].to_pylist():
                if status == TOO_MANY_REQUESTS:
                    break
                for delay in (0.0, *back_off_seconds):
                    time.sleep(max(delay, next_call_at - time.monotonic()))
                    next_call_at = time.monotonic() + seconds_per_call
                    status, body = fetch(request)
                    if status != TOO_MANY_REQUESTS:
                        break
                responses.append(
                    {"fetched_at": datetime.now(), "http_status": status, "body": body}
                )
            columns = (
                batch[: len(responses)].columns
                + pa.RecordBatch.from_pylist(responses, response_schema).columns
            )
            yield pa.record_batch(
                columns, names=batch.schema.names + response_schema.names
            )

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in requests_df.dtypes)
    output_schema = (
        f"{input_schema}, fetched_at timestamp_ntz, http_status int, body string"
    )
    return requests_df.repartition(workers, "request").mapInArrow(
        fetch_partition, output_schema
    )
