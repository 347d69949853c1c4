"""Fetch JSON documents over HTTP as a Spark job: one row in per request, one row out per reply.

Requests are spread over ``partitions`` tasks, which bounds how many run at once; each task reuses one
HTTP opener for its requests. Rows follow the landed-response layout: any reply (a 503 page included)
keeps its status and body, and ``error`` holds client-side failures only (timeouts, refused
connections), which never stop the job. Task retries fetch again, so land the result (write it) before
reading it more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = ("request_id BIGINT, url STRING, requested_at TIMESTAMP, status_code INT, elapsed_ms INT, "
                "body STRING, error STRING")

Fetcher = Callable[[str, float], tuple[int | None, str | None]]


def urllib_fetcher() -> Fetcher:
    """A fetcher on the standard library: returns ``(status, body)`` or raises."""
    import time
    import urllib.error
    import urllib.request

    opener = urllib.request.build_opener()

    def whole(reply, deadline: float) -> str:
        """The reply's text; one that trickles in past the deadline is as late as one that never starts."""
        parts = []
        while part := reply.read1(1 << 16):
            parts.append(part)
            if time.monotonic() > deadline:
                raise TimeoutError("the reply was not complete in time")
        return b"".join(parts).decode("utf-8", errors="replace")

    def fetch(url: str, timeout: float) -> tuple[int | None, str | None]:
        deadline = time.monotonic() + timeout
        try:
            with opener.open(url, timeout=timeout) as reply:
                return reply.status, whole(reply, deadline)
        except urllib.error.HTTPError as reply:  # a non-2xx reply is still a reply with a body
            return reply.code, whole(reply, deadline)

    return fetch


def _fetch_partition(make_fetcher: Callable[[], Fetcher], timeout: float,
                     batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import time

    fetch = make_fetcher()
    for batch in batches:
        out = {"request_id": [], "url": [], "requested_at": [], "status_code": [], "elapsed_ms": [],
               "body": [], "error": []}
        for rid, url in zip(batch["request_id"], batch["url"]):
            out["requested_at"].append(pd.Timestamp.now(tz="UTC"))
            t0 = time.monotonic()
            status, body, error, elapsed = None, None, None, None
            try:
                status, body = fetch(url, timeout)
                elapsed = int((time.monotonic() - t0) * 1000)
            except Exception as exc:  # a failed request is data, not a job failure
                error = f"{type(exc).__name__}: {exc}"
            out["request_id"].append(int(rid))
            out["url"].append(url)
            out["status_code"].append(status)
            out["elapsed_ms"].append(elapsed)
            out["body"].append(body)
            out["error"].append(error)
        yield pd.DataFrame(out).astype({"status_code": "Int32", "elapsed_ms": "Int32"})


def reply_or_error(fetched: DataFrame) -> DataFrame:
    """``(request_id, body, error)`` of fetched or recorded replies: the text of a reply, or else why there is none.

    Exactly one of the two is null. Any reply counts, whatever its status; a request without a reply or with a
    recorded error failed, and its error text is never empty.
    """
    failed = F.col("error").isNotNull() | F.col("body").isNull()
    why = F.coalesce(F.when(F.trim("error") != "", F.col("error")), F.lit("no reply"))
    return fetched.select("request_id", F.when(~failed, F.col("body")).alias("body"), F.when(failed, why).alias("error"))


def fetch_json(requests: DataFrame, partitions: int, timeout: float = 2.5,
               make_fetcher: Callable[[], Fetcher] = urllib_fetcher) -> DataFrame:
    """GET each ``url`` of ``requests(request_id, url)`` with ``timeout`` seconds.

    Returns ``request_id, url, requested_at, status_code, elapsed_ms, body, error``; ``error`` is filled only when no
    reply arrived. ``make_fetcher`` builds the per-task client (tests pass one that replays bodies).
    """
    from functools import partial

    spread = requests.select(F.col("request_id").cast("long"), F.col("url")).repartition(
        partitions, "request_id")
    return spread.mapInPandas(partial(_fetch_partition, make_fetcher, timeout), FETCH_SCHEMA)
