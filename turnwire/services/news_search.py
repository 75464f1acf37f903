"""Clients for the remote news search service."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import skew_aware_join, stage
from turnwire.operators.corpus import LANGUAGE
from turnwire.operators.news import TOP_ARTICLE_COUNT
from turnwire.operators.ordering import first_per_key
from turnwire.services.calling import (
    Pace,
    RetryPolicy,
    call_service,
    split_into_batches,
)

_REQUEST_KEYS = ["run_id", "symbol"]
_QUERY_COLUMNS = ["search_query", "from_date", "to_date"]


class SearchRequest(NamedTuple):
    """A request for the most relevant articles matching ``query`` within an inclusive date range."""

    query: str
    from_date: date
    to_date: date
    language: str = LANGUAGE
    sort_by: str = "relevancy"
    page_size: int = TOP_ARTICLE_COUNT


class NewsSearch(Protocol):
    """Interface for executing search requests in one or more batches."""

    def search(self, requests: DataFrame) -> Iterable[DataFrame]:
        """Return at most one row per request, with ``run_id``, ``symbol``, ``body`` and ``error_message``."""


@dataclass(frozen=True)
class LiveSearch:
    """Searches through a user-supplied function that maps a `SearchRequest` to a JSON body and runs on the executors.

    Requests with the same term and date range share one call. Requests without a term are skipped and produce no row.
    """

    fetch: Callable[[SearchRequest], str]
    pace: Pace = Pace(calls_per_second=1.0)
    retries: RetryPolicy = RetryPolicy(attempts=1)

    def search(self, requests: DataFrame) -> Iterable[DataFrame]:
        fetch = self.fetch
        valid_requests = requests.filter("search_query != ''").withColumn(
            "question", F.struct(*_QUERY_COLUMNS)
        )
        for batch in split_into_batches(valid_requests, ["question"], self.pace):
            distinct_queries = batch.select("question", *_QUERY_COLUMNS).distinct()
            replies = call_service(
                distinct_queries,
                ["question"],
                lambda *args: fetch(SearchRequest(*args)),
                self.pace,
                self.retries,
            )
            yield batch.join(stage(replies), "question").selectExpr(
                *_REQUEST_KEYS,
                "CASE WHEN outcome = 'ok' THEN reply END AS body",
                "CASE WHEN outcome != 'ok' THEN reply END AS error_message",
            )


@dataclass(frozen=True)
class RecordedSearch:
    """Replays recorded responses, using the most recently received one for each run and symbol."""

    responses: DataFrame

    def latest(self) -> DataFrame:
        """Return the latest recorded response for each run and symbol."""
        valid_responses = self.responses.filter("symbol IS NOT NULL")
        latest_responses = first_per_key(
            valid_responses,
            _REQUEST_KEYS,
            [F.desc("received_at"), F.desc("response_id")],
        )
        return latest_responses.select(*_REQUEST_KEYS, "body", "error_message")

    def search(self, requests: DataFrame) -> Iterable[DataFrame]:
        return [self.latest().join(requests, _REQUEST_KEYS, "left_semi")]


@dataclass(frozen=True)
class RecentSearch:
    """Replays responses from any run, using the symbol's latest response received within the request's date range."""

    responses: DataFrame

    def search(self, requests: DataFrame) -> Iterable[DataFrame]:
        join_keys = ["symbol", "from_date", "to_date"]
        latest_per_day = self.responses.groupBy(
            "symbol", F.to_date("received_at").alias("day")
        ).agg(F.expr("max((received_at, response_id)) AS last"))
        latest_in_range = (
            requests.select(*join_keys)
            .distinct()
            .withColumn(
                "day",
                F.expr("explode(sequence(unix_date(from_date), unix_date(to_date)))"),
            )
            .join(
                latest_per_day.withColumn("day", F.unix_date("day")), ["symbol", "day"]
            )
            .groupBy(*join_keys)
            .agg(F.expr("max(last).response_id AS response_id"))
            .join(
                self.responses.select("response_id", "body", "error_message"),
                "response_id",
            )
        )
        return [
            skew_aware_join(requests, latest_in_range, join_keys).select(
                *_REQUEST_KEYS, "body", "error_message"
            )
        ]
