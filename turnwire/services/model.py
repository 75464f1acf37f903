"""Clients for the language model that suggests search terms and responds to analysis prompts."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnwire.execution import skew_aware_join, stage
from turnwire.operators.ordering import first_per_key, running_max
from turnwire.services.calling import (
    TRANSIENT_OUTCOMES,
    Pace,
    RetryPolicy,
    call_service,
    split_into_batches,
)

_PROMPT_KEYS = ["run_id", "prompt_no"]


class Model(Protocol):
    """Interface for generating a response to each request's ``full_prompt``, in one or more batches.

    Each request produces one row with its key, final ``outcome``, number of ``attempts`` and ``reply``.
    """

    def look_up(self, requests: DataFrame) -> Iterable[DataFrame]:
        """Return responses to the company name lookups, keyed by ``run_id``."""

    def analyse(self, requests: DataFrame) -> Iterable[DataFrame]:
        """Return responses to the analysis prompts, keyed by ``run_id`` and ``prompt_no``."""


@dataclass(frozen=True)
class LiveModel:
    """Calls a model through a user-supplied function that maps a prompt to a response and runs on the executors.

    Lookups are retried on any failure; analysis prompts only on transient failures.
    """

    ask: Callable[[str], str]
    pace: Pace = Pace()
    retries: RetryPolicy = RetryPolicy()

    def look_up(self, requests: DataFrame) -> Iterable[DataFrame]:
        for batch in split_into_batches(
            requests.select("run_id", "full_prompt"), ["run_id"], self.pace
        ):
            yield call_service(batch, ["run_id"], self.ask, self.pace, self.retries)

    def analyse(self, requests: DataFrame) -> Iterable[DataFrame]:
        for batch in split_into_batches(
            requests.select(*_PROMPT_KEYS, "full_prompt"), _PROMPT_KEYS, self.pace
        ):
            yield call_service(
                batch,
                _PROMPT_KEYS,
                self.ask,
                self.pace,
                self.retries,
                TRANSIENT_OUTCOMES,
            )


@dataclass(frozen=True)
class RecordedModel:
    """Replays recorded lookup replies and model calls. Requests with no recorded result are marked ``unavailable``.

    Each run replays its own recording, unless ``stand_ins`` maps each ``run_id`` to a ``recorded_run_id``.
    """

    lookup_replies: DataFrame
    model_calls: DataFrame
    attempts: int = RetryPolicy.attempts
    stand_ins: DataFrame | None = None

    def look_up(self, requests: DataFrame) -> Iterable[DataFrame]:
        replies = self.lookup_replies.selectExpr(
            "run_id", "'ok' AS outcome", "1 AS attempts", "reply"
        )
        return [self._answer(requests, replies, ["run_id"])]

    def analyse(self, requests: DataFrame) -> Iterable[DataFrame]:
        # Duplicate calls share a rank, so the single shuffle on the prompt keys also deduplicates them.
        attempt_no = F.dense_rank().over(
            Window.partitionBy(*_PROMPT_KEYS).orderBy("called_at", "call_id")
        )
        ranked_calls = self.model_calls.withColumn("attempts", attempt_no).filter(
            f"attempts <= {self.attempts}"
        )
        final_calls = first_per_key(
            ranked_calls.filter(~F.col("outcome").isin(*TRANSIENT_OUTCOMES)),
            _PROMPT_KEYS,
            ["attempts"],
        )
        return [self._answer(requests, final_calls, _PROMPT_KEYS)]

    def _answer(
        self, requests: DataFrame, replies: DataFrame, keys: list[str]
    ) -> DataFrame:
        if self.stand_ins is not None:
            recorded_replies = replies.withColumnRenamed("run_id", "recorded_run_id")
            replies = skew_aware_join(
                self.stand_ins, recorded_replies, ["recorded_run_id"]
            )
        responses = requests.select(*keys).join(
            replies.select(*keys, "outcome", "attempts", "reply"), keys, "left"
        )
        return responses.fillna({"outcome": "unavailable", "attempts": self.attempts})


def latest_recorded_runs(runs: DataFrame, recorded_runs: DataFrame) -> DataFrame:
    """Map each unrecorded run to its desk's latest recorded run as of its start time (inclusive), if there is one."""
    timeline = recorded_runs.selectExpr(
        "desk", "started_at", "run_id", "(started_at, run_id) AS recorded"
    ).unionByName(runs.select("desk", "started_at", "run_id"), allowMissingColumns=True)
    latest = running_max(
        timeline,
        ["desk"],
        ["started_at", F.isnull("recorded"), "run_id"],
        "recorded",
        "latest",
    )
    return stage(
        latest.filter("recorded IS NULL")
        .selectExpr("run_id", "latest.run_id AS recorded_run_id")
        .dropna()
    )
