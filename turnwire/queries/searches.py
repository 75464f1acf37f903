"""Queries over news search responses and the digests built from them."""

from pyspark.sql import DataFrame, SparkSession

from turnwire.execution import stage
from turnwire.operators import monitoring, search
from turnwire.operators.digests import build_news_digests
from turnwire.plans import reporting, screening, upserts
from turnwire.queries.wiring import Workspace
from turnwire.services.news_search import NewsSearch
from turnwire.sinks.catalog import DAILY_DIGESTS
from turnwire.sources.digest_files import scan_digests


def fetch_articles(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    news: NewsSearch | None = None,
) -> DataFrame:
    """Search ``news`` (default: the recorded search) for each selected signal, reporting found, no news or error."""
    data = Workspace(spark, folder, output)
    results = reporting.fetch_articles(
        stage(data.resolved), news or data.recorded_search, data.warehouse
    )
    return results.selectExpr(
        "run_id",
        "row_no",
        "symbol",
        "search_query",
        "status",
        "size(hits) articles",
        "message",
    )


def scan_search_articles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flatten the raw search responses into one row per article, with its digest line."""
    data = Workspace(spark, folder, output)
    return screening.scan_search_articles(
        data.read_spread("search_responses"), data.warehouse
    )


def write_news_digests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and write each run's dated news digest."""
    data = Workspace(spark, folder, output)
    return reporting.write_digests(
        data.selection.completed, data.answered, data.warehouse
    )


def publish_daily_digests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert one digest per desk and day, keeping the one from the latest run."""
    data = Workspace(spark, folder, output)
    digests = build_news_digests(data.selection.completed, data.answered)
    upserts.publish_daily_digests(
        scan_digests(data.read("stored_files")), digests, data.runs, data.warehouse
    )
    return data.warehouse.read(DAILY_DIGESTS).drop("started_at")


def search_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan each desk's daily search requests, deduplicated by term, and flag those that exceed the quota."""
    return search.plan_search_requests(Workspace(spark, folder).resolved)


def repeated_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many of each run's search hits had already been returned to the same desk."""
    data = Workspace(spark, folder)
    return search.count_repeated_search_hits(
        data.read_spread("search_responses"), data.runs
    )


def approx_distinct_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct articles and news sources returned for each symbol."""
    return search.approx_distinct_hits(
        Workspace(spark, folder).read_spread("search_responses")
    )


def service_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily calls, failures and affected runs for each remote service."""
    data = Workspace(spark, folder)
    responses = data.read_spread("search_responses")
    return monitoring.compute_service_health(
        responses, data.read("lookup_replies"), data.read("model_calls")
    )
