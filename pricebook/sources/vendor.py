"""Fetching daily closes from the vendor's REST service.

The work is I/O bound and throttled by a per-key quota, so requests are spread
over a small, fixed number of partitions and each partition fetches its share
in a ``mapInPandas`` task.  One HTTP attempt gives one landed row in the same
layout as the responses table, so the landed rows feed ``closes_from_responses``
directly.  Responses are written to a landing folder once and read back, so
later actions never repeat the calls.

The transport is injected: ``transport_factory()`` is called once per task on
the executor and returns an object with ``get(request) -> (status, body)``,
where ``request`` is the planned request row as a dict (with
``request_path``).  The API key lives only inside the transport.
"""

from __future__ import annotations

import functools
import sys
import time
import uuid
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricebook.functions.quotes import close_from_body, request_path
from pricebook.schemas import QUOTE_RESPONSES

# Status recorded when the request never got an HTTP answer (timeout, refused connection).
NO_ANSWER = 0
QUOTA_EXCEEDED = 429

LANDED_SCHEMA = (
    "response_id bigint, symbol string, request_date date, status int, attempt int, "
    "received_at timestamp, body string"
)


class HttpTransport:
    """Plain HTTPS GET against the vendor host; the key is appended here and never leaves the task."""

    def __init__(self, host: str, api_key: str, timeout: float = 30.0):
        self.host = host.rstrip("/")
        self._key = api_key
        self.timeout = timeout

    def get(self, request: dict) -> tuple[int, str | None]:
        url = f"{self.host}{request['request_path']}?{urllib.parse.urlencode({'apiKey': self._key})}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None
        except (urllib.error.URLError, TimeoutError, OSError):
            return NO_ANSWER, None


# Bits of a response id for the task and for its answers within a millisecond; 41 are left for the time.
TASK_BITS, COUNTER_BITS = 14, 8


def _response_ids(partition: int):
    """Ids that rise with time and never repeat across tasks: milliseconds, task, then a counter.

    A task that uses up a millisecond's numbers goes on with the next millisecond's.
    """
    last = 0

    def next_id() -> int:
        nonlocal last
        last = max(last + 1, (time.time_ns() // 1_000_000) << COUNTER_BITS)
        moment, counter = last >> COUNTER_BITS, last & (1 << COUNTER_BITS) - 1
        return (moment << TASK_BITS | partition) << COUNTER_BITS | counter
    return next_id


def _fetch_partition(transport_factory: Callable[[], object], sleep: Callable[[float], None],
                     retry_wait: float, retries: int, spacing: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        context = TaskContext.get()
        next_id = _response_ids(context.partitionId() if context is not None else 0)
        sent = 0
        for batch in batches:
            out = []
            for request in batch.to_dict("records"):
                attempt = 1
                while True:
                    if spacing and sent:
                        sleep(spacing)
                    sent += 1
                    status, body = transport.get(request)
                    received = pd.Timestamp.now(tz="UTC").tz_localize(None)
                    out.append({
                        "response_id": next_id(),
                        "symbol": request["request_symbol"],
                        "request_date": request["date"],
                        "status": int(status),
                        "attempt": attempt,
                        "received_at": received,
                        "body": body,
                    })
                    if status != QUOTA_EXCEEDED or attempt > retries:
                        break
                    sleep(retry_wait)
                    attempt += 1
            yield pd.DataFrame(out, columns=[f.name for f in QUOTE_RESPONSES.fields])
    return run


def _ship_by_value(transport_factory) -> None:
    """Pickle the fetch task and the transport's module by value, so executors need neither installed."""
    while isinstance(transport_factory, functools.partial):
        transport_factory = transport_factory.func
    for name in {__name__, getattr(transport_factory, "__module__", None)}:
        module = sys.modules.get(name) if name else None
        if module is not None and name != "__main__":
            cloudpickle.register_pickle_by_value(module)


def fetch_daily_closes(planned: DataFrame, transport_factory: Callable[[], object], landing_path: str,
                       partitions: int = 1, retry_wait: float = 60.0, retries: int = 1,
                       sleep: Callable[[float], None] = time.sleep,
                       request_columns: Sequence[str] = (),
                       requests_per_minute: float | None = None) -> DataFrame:
    """Request every planned (request_symbol, date) once, retrying after ``retry_wait`` on a 429.

    Repeated requests are sent once.  ``partitions`` bounds the parallel
    callers: with a per-key quota of ``r`` requests a minute, each caller gets
    ``r / partitions``: pass ``requests_per_minute`` and each task spaces its
    calls accordingly.  Each run lands in a folder of its own below
    ``landing_path``, so earlier responses stay.  ``request_columns`` names further planned columns the
    transport receives with each request.  Returns the landed responses, read
    back.
    """
    if partitions > 1 << TASK_BITS:
        raise ValueError(f"at most {1 << TASK_BITS} parallel callers have response ids of their own")
    spacing = 60.0 * partitions / requests_per_minute if requests_per_minute else 0.0
    _ship_by_value(transport_factory)
    keys = ["request_symbol", "date"]
    requests = planned.select(*keys, *request_columns).dropDuplicates(keys)
    requests = requests.withColumn("request_path", request_path("request_symbol", "date"))
    landed = requests.repartition(partitions).mapInPandas(
        _fetch_partition(transport_factory, sleep, retry_wait, retries, spacing), LANDED_SCHEMA
    )
    run_path = f"{landing_path}/fetch={uuid.uuid4().hex}"
    landed.write.parquet(run_path)
    return read_landed(planned.sparkSession, run_path)


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    """The responses of one run, or of all runs below ``landing_path``; runs that didn't finish have none."""
    return spark.read.schema(QUOTE_RESPONSES).parquet(landing_path).select(*QUOTE_RESPONSES.names)


def has_landed(spark: SparkSession, landing_path: str) -> bool:
    """Whether any run has landed responses below ``landing_path``."""
    try:
        return not read_landed(spark, landing_path).isEmpty()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


def landed_outcomes(landed: DataFrame) -> DataFrame:
    """Per request: attempts made, the final status and the parsed close."""
    last = F.max_by(F.struct("status", "body"), "attempt")
    return landed.groupBy(F.col("symbol").alias("request_symbol"), F.col("request_date").alias("date")).agg(
        F.max("attempt").alias("attempts"), last.alias("last")
    ).select("request_symbol", "date", "attempts", F.col("last.status").alias("status"),
             F.when(F.col("last.status") == 200, close_from_body(F.col("last.body"))).alias("price"))
