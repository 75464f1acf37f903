"""Streaming jobs for the crawler feed and news search responses. Results are unaffected by late or duplicate rows.

Each news stream reads the same table as a streaming ``feed`` and a static ``corpus``. When restarted with new search
criteria, it first backfills them from the corpus, because articles already consumed from the feed are not replayed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from turnwire.execution import repartition_small_scan, stage
from turnwire.operators import news_trends
from turnwire.operators.corpus import english_articles
from turnwire.operators.news import find_top_matches, rank_matches
from turnwire.operators.search import search_quota
from turnwire.operators.terms import with_name_term
from turnwire.sinks import catalog
from turnwire.sinks.warehouse import Table, Warehouse
from turnwire.sources.lexicon import Lexicon
from turnwire.streaming.runner import start_stream, has_started


def start_top_articles_stream(
    feed: DataFrame,
    corpus: DataFrame,
    searches: DataFrame,
    warehouse: Warehouse,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top-ranked articles for each search. Each micro-batch rewrites only the rankings it changes."""

    def process_batch(articles: DataFrame, criteria: DataFrame) -> None:
        matches = find_top_matches(articles, criteria)
        warehouse.merge(
            catalog.TOP_ARTICLES,
            matches,
            lambda df: rank_matches(df.drop("article_rank").distinct()),
        )

    criteria_table = catalog.FOLLOWED_SEARCHES
    return _start_news_stream(
        feed,
        corpus,
        searches,
        criteria_table,
        process_batch,
        warehouse,
        "top_articles",
        poll_interval,
    )


def start_watchlist_news_stream(
    feed: DataFrame,
    corpus: DataFrame,
    watchlists: DataFrame,
    lexicon: Lexicon,
    warehouse: Warehouse,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily article counts and sentiment for each watchlist's companies.

    Mentions are deduplicated on write, and the days affected by a micro-batch are recomputed from the stored mentions.
    Counts are never incremented, so duplicate articles and replayed batches cannot be double-counted.
    """

    def process_batch(articles: DataFrame, criteria: DataFrame) -> None:
        mentions = stage(
            news_trends.find_mentions_with_sentiment(articles, criteria, lexicon)
        )
        warehouse.write_new(catalog.WATCHLIST_MENTIONS, mentions)
        affected_days = mentions.select("term", "published_date").distinct()
        affected_mentions = warehouse.read(catalog.WATCHLIST_MENTIONS).join(
            affected_days, affected_days.columns, "left_semi"
        )
        warehouse.update(
            catalog.WATCHLIST_NEWS,
            news_trends.aggregate_daily_sentiment(affected_mentions).join(
                criteria, "term"
            ),
        )

    terms = (
        with_name_term(watchlists, lexicon)
        .select("watchlist", "term")
        .dropna()
        .distinct()
    )
    criteria_table = catalog.FOLLOWED_WATCHLISTS
    return _start_news_stream(
        feed,
        corpus,
        terms,
        criteria_table,
        process_batch,
        warehouse,
        "watchlist_news",
        poll_interval,
    )


def start_contrary_news_stream(
    feed: DataFrame,
    corpus: DataFrame,
    current_signals: DataFrame,
    lexicon: Lexicon,
    warehouse: Warehouse,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Append an alert for each article whose sentiment contradicts a current signal. No notifications are sent."""

    def process_batch(articles: DataFrame, criteria: DataFrame) -> None:
        warehouse.write_new(
            catalog.ALERTS, news_trends.find_contrary_news(articles, criteria, lexicon)
        )

    windows = news_trends.build_alert_windows(current_signals, lexicon)
    criteria_table = catalog.FOLLOWED_WINDOWS
    return _start_news_stream(
        feed,
        corpus,
        windows,
        criteria_table,
        process_batch,
        warehouse,
        "contrary_news",
        poll_interval,
    )


def filter_active_results(
    warehouse: Warehouse, results_table: Table, criteria_table: Table
) -> DataFrame:
    """Return a news stream's results for active criteria only, excluding e.g. alerts for superseded signals."""
    join_keys = [
        column for column in criteria_table.key if column in results_table.fields.names
    ]
    return results_table.shape(
        warehouse.read(results_table).join(
            warehouse.read(criteria_table), join_keys, "left_semi"
        )
    )


def start_search_quota_stream(
    responses: DataFrame,
    runs: DataFrame,
    warehouse: Warehouse,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily news search usage for each desk. The state store holds one small row per desk and day."""

    def process_batch(updated_usage: DataFrame) -> None:
        warehouse.update(catalog.SEARCH_QUOTA, updated_usage)

    return start_stream(
        search_quota(responses, runs),
        process_batch,
        warehouse,
        "search_quota",
        poll_interval,
        "update",
    )


def _start_news_stream(
    feed: DataFrame,
    corpus: DataFrame,
    criteria: DataFrame,
    criteria_table: Table,
    process_batch: Callable[[DataFrame, DataFrame], None],
    warehouse: Warehouse,
    name: str,
    poll_interval: str | None,
) -> StreamingQuery:
    criteria = stage(criteria)
    if has_started(warehouse, name):
        new_criteria = stage(warehouse.missing(criteria_table, criteria))
        if not new_criteria.isEmpty():
            process_batch(_prepare_article_batch(corpus), new_criteria)
    warehouse.update(criteria_table, criteria, among=warehouse.read(criteria_table))
    return start_stream(
        feed,
        lambda batch: process_batch(_prepare_article_batch(batch), criteria),
        warehouse,
        name,
        poll_interval,
    )


def _prepare_article_batch(batch: DataFrame) -> DataFrame:
    return english_articles(repartition_small_scan(batch, "article_id"))
