"""Streaming queries that process all available input and return the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession

from turnwire.queries.wiring import Workspace
from turnwire.schemas import SCORE_COLUMNS
from turnwire.services.model import Model
from turnwire.services.offline import OFFLINE_MODEL
from turnwire.sinks import catalog
from turnwire.sources.settings import scan_watchlists
from turnwire.streaming import arrivals, news_feed


def stream_mailbox_once(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming email, processing each message exactly once across repeated polls and restarts."""
    data = Workspace(spark, folder, output)
    arrivals.start_mailbox_stream(
        data.stream("mail_messages"), data.warehouse
    ).awaitTermination()
    return data.warehouse.read(catalog.MAIL_LEDGER)


def stream_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: Model = OFFLINE_MODEL,
) -> DataFrame:
    """Run the full mailbox pipeline on incoming email and return the report scores for each accepted message."""
    data = Workspace(spark, folder, output)
    messages = data.stream("mail_messages")
    setup = data.report_setup(model)
    arrivals.start_mailbox_reports_stream(
        messages, lambda: data.articles, setup
    ).awaitTermination()
    outcomes = data.warehouse.read(catalog.RUN_OUTCOMES).join(
        data.warehouse.read(catalog.MAIL_RUNS), "run_id"
    )
    return outcomes.select(
        "message_id",
        "status",
        "reason",
        "selected_rows",
        "articles",
        "report_name",
        *SCORE_COLUMNS
    )


def stream_upload_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest new workbooks from the upload folders, marking each as completed only after it is loaded."""
    data = Workspace(spark, folder, output)
    arrivals.start_uploads_stream(
        data.stream("stored_files"), data.warehouse
    ).awaitTermination()
    return data.warehouse.read(catalog.UPLOAD_LEDGER)


def stream_report_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score reports as they are issued and append them to the score history exactly once."""
    data = Workspace(spark, folder, output)
    documents = data.stream("report_documents")
    runs = data.selection.completed
    arrivals.start_report_scores_stream(
        documents, runs, data.resolved, data.lexicon, data.warehouse
    ).awaitTermination()
    return data.warehouse.read(catalog.REPORT_SCORES)


def stream_top_articles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the top five articles for each search as news arrives."""
    data = Workspace(spark, folder, output)
    news_feed.start_top_articles_stream(
        *_read_news_stream_and_batch(data), data.searches, data.warehouse
    ).awaitTermination()
    return news_feed.filter_active_results(
        data.warehouse, catalog.TOP_ARTICLES, catalog.FOLLOWED_SEARCHES
    )


def stream_watchlist_news(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain daily article counts and sentiment for each watchlist company from the news stream."""
    data = Workspace(spark, folder, output)
    watchlists = scan_watchlists(data.read("config_files"))
    news_feed.start_watchlist_news_stream(
        *_read_news_stream_and_batch(data), watchlists, data.lexicon, data.warehouse
    ).awaitTermination()
    return news_feed.filter_active_results(
        data.warehouse, catalog.WATCHLIST_NEWS, catalog.FOLLOWED_WATCHLISTS
    )


def stream_contrary_news_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when an incoming article's sentiment contradicts a symbol's current signal."""
    data = Workspace(spark, folder, output)
    news_feed.start_contrary_news_stream(
        *_read_news_stream_and_batch(data),
        data.current_signals,
        data.lexicon,
        data.warehouse
    ).awaitTermination()
    return news_feed.filter_active_results(
        data.warehouse, catalog.ALERTS, catalog.FOLLOWED_WINDOWS
    )


def stream_search_quota(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track each desk's news search usage against its daily quota as responses arrive."""
    data = Workspace(spark, folder, output)
    news_feed.start_search_quota_stream(
        data.stream("search_responses"), data.runs, data.warehouse
    ).awaitTermination()
    return data.warehouse.read(catalog.SEARCH_QUOTA)


def _read_news_stream_and_batch(data: Workspace) -> tuple[DataFrame, DataFrame]:
    return data.stream("news_articles"), data.read("news_articles")
