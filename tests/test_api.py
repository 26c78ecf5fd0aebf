"""The API source: retries, last status kept, keys scrubbed from errors."""

from __future__ import annotations

import datetime as dt
import sys

from pyspark import cloudpickle

from sensorlake.sources.api import HttpTransport, _call, fetch

# The transports below are sent to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyTransport:
    """Made-up endpoint: fails twice with 500, then answers 200."""

    def __init__(self):
        self.calls = 0

    def __call__(self, url):
        self.calls += 1
        return (500, "oops") if self.calls < 3 else (200, '{"coord":{"lon":1,"lat":2},"list":[]}')


class LeakyTransport(HttpTransport):
    """Made-up endpoint whose errors would print the key."""

    def __call__(self, url):
        raise ConnectionError(f"cannot reach {url}&appid={self._key}")


def test_retries_until_success():
    status, body, error, attempts = _call(FlakyTransport(), "u", retries=3)
    assert (status, attempts, error) == (200, 3, None)
    status, body, error, attempts = _call(FlakyTransport(), "u", retries=2)
    assert (status, attempts) == (500, 2)


def test_errors_never_show_the_key():
    # Made-up credential for the test.
    t = LeakyTransport(api_key="made-up-secret-123")
    status, body, error, attempts = _call(t, "http://x.invalid/?lat=1", retries=3)
    assert status is None and attempts == 3
    assert "made-up-secret-123" not in error and "***" in error


def test_fetch_one_row_per_request(spark):
    reqs = spark.createDataFrame(
        [(i, dt.date(2025, 9, 1 + i), f"http://x.invalid/{i}") for i in range(5)], "site_id long, batch_day date, url string"
    )
    out = fetch(reqs, LeakyTransport(api_key="made-up-secret-123"), retries=2, parallel_calls=2).collect()
    assert len(out) == 5
    assert all(r.status is None and r.attempts == 2 and "made-up-secret-123" not in r.error for r in out)
