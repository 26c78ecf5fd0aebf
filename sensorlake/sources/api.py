"""The air-pollution history API as a Spark source.

Requests are rows (see :func:`sensorlake.plans.operations.request_table`); the calls run
on the executors with ``mapInPandas``, each task working through its share of requests,
so the number of partitions bounds how many calls run at once. The access key is added
by the transport at call time and scrubbed from every error message: it never appears in
a column, a plan or a log line.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_RESULT = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("batch_day", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

Transport = Callable[[str], tuple]


class HttpTransport:
    """GET over HTTP(S) or ``file://``; ``api_key`` is appended as ``appid``."""

    def __init__(self, api_key: str | None = None, timeout: float = 30.0):
        self._key = api_key
        self.timeout = timeout

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        full = f"{url}&appid={self._key}" if self._key else url
        try:
            with urllib.request.urlopen(full, timeout=self.timeout) as resp:
                return getattr(resp, "status", 200) or 200, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")

    def scrub(self, text: str) -> str:
        return text.replace(self._key, "***") if self._key else text


def _call(transport: Transport, url: str, retries: int) -> tuple[int | None, str | None, str | None, int]:
    status = body = error = None
    attempts = 0
    for attempts in range(1, retries + 1):
        try:
            status, body = transport(url)
            error = None
            if status == 200:
                break
        except Exception as e:  # any failure of one call is recorded, never raised
            status, body, error = None, None, f"{type(e).__name__}: {e}"
    scrub = getattr(transport, "scrub", None)
    if error and scrub:
        error = scrub(error)
    return status, body, error, attempts


def fetch(requests: DataFrame, transport: Transport, retries: int = 3, parallel_calls: int | None = None) -> DataFrame:
    """Call the API for every request (``site_id``, ``batch_day``, ``url``), retrying
    failed calls up to ``retries`` times; one result row per request with the last
    status, body and error, and the time of the first call. ``parallel_calls`` sets how
    many tasks call at once."""
    from sensorlake.session import ship_package

    ship_package(requests.sparkSession)
    parts = parallel_calls or requests.sparkSession.sparkContext.defaultParallelism

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [(dt.datetime.now(dt.timezone.utc), *_call(transport, u, retries)) for u in pdf["url"]]
            yield pd.DataFrame(
                {
                    "site_id": pdf["site_id"].astype("int64"),
                    "batch_day": pdf["batch_day"],
                    "url": pdf["url"],
                    "status": pd.array([r[1] for r in results], dtype="Int32"),
                    "body": [r[2] for r in results],
                    "error": [r[3] for r in results],
                    "attempts": pd.array([r[4] for r in results], dtype="Int32"),
                    "requested_at": pd.Series([r[0] for r in results], dtype="datetime64[us, UTC]"),
                }
            )

    return requests.select("site_id", "batch_day", "url").repartition(parts).mapInPandas(run, FETCH_RESULT)


def as_responses(fetched: DataFrame, run_tag: str) -> DataFrame:
    """The result of :func:`fetch` with the columns of recorded API responses."""
    return fetched.select(
        F.xxhash64("site_id", "batch_day", F.lit(run_tag)).alias("response_id"),
        "site_id",
        "batch_day",
        F.lit(run_tag).alias("run_tag"),
        "requested_at",
        F.col("attempts").alias("attempt"),
        "status",
        "body",
    )
