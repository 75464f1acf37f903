"""Utilities for calling remote services from Spark tasks with rate limiting and retries."""

import math
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnwire.execution import (
    resolve_hadoop_path,
    limit_arrow_batch_size,
    get_shared_dir,
)

# Failures that may succeed on retry.
TRANSIENT_OUTCOMES = ("quota", "server_error", "unavailable")

_SLOW_RESPONSE_SECONDS = 20
_UNTHROTTLED_CALLS_PER_TASK = 16


class ServiceError(Exception):
    """Raised by a user-supplied client to classify a failed call. Other exceptions get the outcome ``error``."""

    def __init__(self, message: str, outcome: str = "error"):
        super().__init__(message)
        self.outcome = outcome


@dataclass(frozen=True)
class Pace:
    """Rate limit for a service: ``calls_per_second`` in total, split evenly across ``tasks`` tasks.

    Calls are not throttled if no rate is set. They are made in batches, each persisted before the next starts, so a
    failed job loses at most one batch. A batch has about ``lot_calls`` calls, which defaults to the number the rate
    allows in ``lot_seconds``, or to 16 per task if no rate is set.
    """

    calls_per_second: float | None = None
    tasks: int | None = None
    lot_seconds: float = 600.0
    lot_calls: float | None = None

    def task_count(self, cores: int) -> int:
        """Return ``tasks`` if set, else enough tasks to sustain the rate with slow responses, capped at ``cores``."""
        required_tasks = (
            math.ceil(self.calls_per_second * _SLOW_RESPONSE_SECONDS)
            if self.calls_per_second
            else cores
        )
        return self.tasks or min(cores, required_tasks)

    def lot_size(self, cores: int) -> float:
        if self.calls_per_second:
            return self.lot_calls or math.ceil(self.calls_per_second * self.lot_seconds)
        return self.lot_calls or self.task_count(cores) * _UNTHROTTLED_CALLS_PER_TASK


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy with a maximum number of attempts and capped exponential backoff. Waits are in seconds."""

    attempts: int = 3
    first_wait: float = 5.0
    longest_wait: float = 60.0
    sleep: Callable[[float], None] = time.sleep

    def run(
        self, call: Callable[[], str], retry_on: Collection[str] | None = None
    ) -> tuple[str, int, str]:
        """Return the final outcome, attempt count, and response or error message. Retries any failure by default."""
        for attempt in range(1, self.attempts + 1):
            try:
                return "ok", attempt, call()
            except Exception as error:
                outcome = getattr(error, "outcome", "error")
                if attempt == self.attempts or (
                    retry_on is not None and outcome not in retry_on
                ):
                    return outcome, attempt, str(error)
            self.sleep(min(self.first_wait * 2 ** (attempt - 1), self.longest_wait))
        raise ValueError("At least one attempt is needed.")


def call_service(
    requests: DataFrame,
    keys: Sequence[str],
    client: Callable[..., str],
    rate_limit: Pace,
    retry_policy: RetryPolicy,
    retry_on: Collection[str] | None = None,
) -> DataFrame:
    """Call ``client`` for each request, passing the non-key columns as positional arguments.

    Returns the keys with ``outcome``, ``attempts`` and ``reply``. Evaluating the result triggers the calls, so it must
    be materialized before use. Calls are then repeated only if their task fails before completing.
    """
    arg_columns = [column for column in requests.columns if column not in keys]
    num_tasks = rate_limit.task_count(
        requests.sparkSession.sparkContext.defaultParallelism
    )
    interval = (
        num_tasks / rate_limit.calls_per_second if rate_limit.calls_per_second else 0.0
    )
    result_fields = StructType.fromDDL("outcome string, attempts int, reply string")
    schema = StructType([*[requests.schema[key] for key in keys], *result_fields])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        throttled_client = _throttle(
            client,
            interval,
            delay=interval * TaskContext.get().partitionId() / num_tasks,
        )
        for batch in batches:
            rows = zip(*[batch[column].to_pylist() for column in arg_columns])
            results = [
                retry_policy.run(partial(throttled_client, *row), retry_on)
                for row in rows
            ]
            if results:
                yield pa.record_batch(
                    [*[batch[key] for key in keys], *map(list, zip(*results))],
                    schema=arrow_schema,
                )

    return limit_arrow_batch_size(requests.repartition(num_tasks, *keys)).mapInArrow(
        process_partition, schema
    )


def split_into_batches(
    requests: DataFrame, keys: Sequence[str], rate_limit: Pace
) -> Iterator[DataFrame]:
    """Hash-partition requests into batches by ``keys``, counting each distinct key as one call.

    Multiple batches are written once to a new folder in the shared directory, so each batch scans only its own rows.
    """
    spark = requests.sparkSession
    batch_size = rate_limit.lot_size(spark.sparkContext.defaultParallelism)
    num_batches = (
        1
        if math.isinf(batch_size)
        else math.ceil(requests.select(*keys).distinct().count() / batch_size)
    )
    if num_batches <= 1:
        yield from [requests] * num_batches
        return
    staging_dir = (
        f"{get_shared_dir(spark).rstrip('/')}/turnwire-lots-{uuid.uuid4().hex}"
    )
    batched_requests = requests.withColumn(
        "_lot", F.pmod(F.xxhash64(*keys), F.lit(num_batches))
    )
    batched_requests.hint("rebalance", "_lot").write.partitionBy("_lot").parquet(
        staging_dir
    )
    file_system, staging_path = resolve_hadoop_path(spark, staging_dir)
    for batch_id in range(num_batches):
        if file_system.exists(staging_path.suffix(f"/_lot={batch_id}")):
            yield spark.read.schema(requests.schema).parquet(
                f"{staging_dir}/_lot={batch_id}"
            )


def _throttle(
    client: Callable[..., str], interval: float, delay: float
) -> Callable[..., str]:
    """Wrap ``client`` so calls start at least ``interval`` seconds apart. The initial ``delay`` staggers tasks."""
    next_start = time.monotonic() + delay

    def throttled_call(*args: object) -> str:
        nonlocal next_start
        if interval:
            time.sleep(max(0.0, next_start - time.monotonic()))
            next_start = time.monotonic() + interval
        return client(*args)

    return throttled_call
