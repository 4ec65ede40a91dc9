"""HTTP requests made from the executors, one per row."""

import sys
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import getproxies, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, timestamp_micros

Transport = Callable[[str, float], tuple[int, str]]
"""Takes a URL and a timeout in seconds; returns status and body, or raises ``OSError``."""

_ANSWER = (
    "http_status int, error_kind string, response_body string, received_micros bigint"
)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """The status and body of a GET request, whether or not the status is an error."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


class HttpSession(AbstractContextManager):
    """A transport that keeps a connection open for each thread and host, until its block ends.

    Redirects and proxies are left to :func:`http_get`.
    """

    def __init__(self):
        self._connections: dict[tuple, HTTPConnection] = {}

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        scheme, host, path, query, _ = urlsplit(url)
        key = threading.get_ident(), scheme, host
        kept = self._connections.pop(key, None)
        if not kept and scheme in getproxies():
            return http_get(url, timeout)
        connect = HTTPSConnection if scheme == "https" else HTTPConnection
        connection = kept or connect(host, timeout=timeout)
        try:
            connection.request("GET", f"{path or '/'}?{query}")
            response = connection.getresponse()
            body = response.read().decode("utf-8", errors="replace")
        except (OSError, HTTPException) as error:
            connection.close()
            # The other side may have closed a kept connection while it was idle.
            if kept and not isinstance(error, TimeoutError):
                return self(url, timeout)
            raise
        self._connections[key] = connection
        return (
            http_get(url, timeout)
            if response.status // 100 == 3
            else (response.status, body)
        )

    def __exit__(self, *error) -> None:
        while self._connections:
            self._connections.popitem()[1].close()


def _send_request(transport: Transport, url: str, timeout: float) -> dict:
    status = body = error_kind = None
    try:
        status, body = transport(url, timeout)
    except (OSError, HTTPException) as error:
        timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
        error_kind = "timeout" if timed_out else "connection"
    return {
        "http_status": status,
        "error_kind": error_kind,
        "response_body": body,
        "received_micros": time.time_ns() // 1000,
    }


def request_urls(
    rows: DataFrame, transport: Transport, timeout: float, threads: int
) -> DataFrame:
    """Request each row's ``url``, with up to ``threads`` requests in flight per task.

    Adds ``received_at``, and ``http_status`` and ``response_body`` if an answer came or
    ``error_kind`` if none did. Every action repeats the requests, so store the result first.
    """

    @pandas_udf(_ANSWER)
    def answers(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        session = (
            transport
            if isinstance(transport, AbstractContextManager)
            else nullcontext()
        )
        with session, ThreadPoolExecutor(threads) as pool:
            for urls in batches:
                yield pd.DataFrame(
                    pool.map(lambda url: _send_request(transport, url, timeout), urls)
                )

    # This module travels with the task, so executors need no copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return rows.withColumn("_answer", answers.asNondeterministic()("url")).select(
        *rows.columns,
        timestamp_micros("_answer.received_micros").alias("received_at"),
        "_answer.http_status",
        "_answer.error_kind",
        "_answer.response_body",
    )
