"""Call the geocoder for unresolved addresses and write its responses to the landing area."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from rentloom.plans.extract.geocodes import PRIMARY, Geocoder, find_unresolved_requests
from rentloom.session import checkpoint
from rentloom.sources.web import TOO_MANY_REQUESTS, Fetch, call_service


@dataclass(frozen=True)
class Quota:
    """Rate limit, concurrency and retry settings for the geocoding service.

    Attributes:
        calls_per_second: Combined rate limit across all ``workers``.
        calls_per_run: Maximum number of calls per run, or ``None`` for no limit.
        workers: Number of tasks calling the service concurrently.
        calls_per_chunk: Approximate number of responses per write; an interruption loses at most one chunk.
        back_off_seconds: Delays before successive retries of a throttled request.
    """

    calls_per_second: float = 25.0
    calls_per_run: int | None = None
    workers: int = 8
    calls_per_chunk: int = 1000
    back_off_seconds: tuple[float, ...] = (1, 4, 15, 60)


class QuotaExhausted(RuntimeError):
    """Raised when throttling persists after retries. ``unsent`` counts this run's unattempted requests."""

    def __init__(self, unsent: int):
        super().__init__(
            f"The service refuses further calls; {unsent} requests were not sent and stay pending"
        )
        self.unsent = unsent


def geocode_pending(
    cards: DataFrame,
    responses: DataFrame,
    fetch: Fetch,
    target_folder: str,
    quota: Quota = Quota(),
    geocoder: Geocoder = PRIMARY,
) -> DataFrame:
    """Call the service once per unresolved request, append the responses to ``target_folder`` and return them.

    If the quota doesn't cover all requests, they are prioritized by fewest attempts, then by most cards; the
    rest stay pending for the next run. Failed calls are written too. New response IDs are higher than all
    existing ones, so an address that is already geocoded keeps its location.

    Responses are written in chunks, so a restart skips requests whose location is already saved. Raises
    ``QuotaExhausted``, after writing the responses received so far, if throttling persists after backoff.
    """
    pending = find_unresolved_requests(cards, responses, geocoder)
    if quota.calls_per_run is not None:
        pending = pending.orderBy("attempts", desc("cards"), "request").limit(
            quota.calls_per_run
        )
    max_id = responses.agg(F.max("response_id")).first()[0] or 0
    response_id = max_id + 1 + monotonically_increasing_id()
    requests = checkpoint(pending.select("request", response_id.alias("response_id")))
    num_requests = requests.count()
    table = geocoder.responses
    num_chunks = math.ceil(num_requests / quota.calls_per_chunk)
    written = table.empty(cards.sparkSession)
    for chunk in range(num_chunks):
        chunk_requests = requests.where(
            pmod(xxhash64("request"), lit(num_chunks)) == chunk
        )
        chunk_responses = call_service(
            chunk_requests,
            fetch,
            quota.calls_per_second,
            quota.workers,
            quota.back_off_seconds,
        )
        table.conform(chunk_responses).write.mode("append").parquet(target_folder)
        written = (
            cards.sparkSession.read.schema(table.schema)
            .parquet(target_folder)
            .where(f"response_id > {max_id}")
        )
        if not written.where(col("http_status") == TOO_MANY_REQUESTS).isEmpty():
            raise QuotaExhausted(num_requests - written.count())
    return written
