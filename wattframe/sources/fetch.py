"""Fetching a table of requests with retries, backoff and throttling.

Requests are rows; the fetch runs inside tasks (``mapInPandas``), so many
requests are fetched in parallel across executors and every attempt is kept as
a row. The transport is injected: a function ``(request, attempt) -> (status,
body)``, which makes the operator testable offline and lets a job plug in any
provider client. One failing request never stops the others.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from wattframe.workers import ship_by_value

ship_by_value(__name__)

# Statuses worth another attempt: server errors and rate limiting. Client errors
# such as 400 and 404 (or a body saying there is no data) are final.
RETRY_STATUSES = (429, 500, 502, 503, 504)


def fetch_requests(
    requests: DataFrame,
    transport: Callable[[dict, int], tuple[int, str | None]],
    key: str = "url",
    max_attempts: int = 3,
    backoff: str = "exponential",
    base_delay: float = 1.0,
    rate_per_second: float | None = None,
    retry_statuses: Sequence[int] = RETRY_STATUSES,
    partitions: int | None = None,
) -> DataFrame:
    """Rows (key, attempt, status, payload, error) for every attempt of every request.

    A request is retried while its status is retryable, up to ``max_attempts``;
    the wait before attempt n+1 is ``base_delay`` (fixed) or ``base_delay * 2**(n-1)``
    (exponential). ``rate_per_second`` spaces the calls of each task.
    """
    retry = set(retry_statuses)
    gap = 1.0 / rate_per_second if rate_per_second else 0.0

    def run(batches):
        last_call = 0.0
        for pdf in batches:
            out = []
            for request in pdf.to_dict("records"):
                for attempt in range(1, max_attempts + 1):
                    wait = gap - (time.monotonic() - last_call)
                    if wait > 0:
                        time.sleep(wait)
                    last_call = time.monotonic()
                    try:
                        status, body = transport(request, attempt)
                        error = None
                    except Exception as exc:  # a transport failure is recorded, not raised
                        status, body, error = -1, None, repr(exc)
                    out.append((request[key], attempt, int(status), body, error))
                    if status not in retry and error is None:
                        break
                    if attempt < max_attempts:
                        delay = base_delay * (2 ** (attempt - 1) if backoff == "exponential" else 1)
                        if delay > 0:
                            time.sleep(delay)
            yield pd.DataFrame(out, columns=[key, "attempt", "status", "payload", "error"])

    staged = requests.repartition(partitions) if partitions else requests
    return staged.mapInPandas(run, f"{key} string, attempt int, status int, payload string, error string")
