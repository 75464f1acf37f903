"""Queries over the news corpus."""

from pyspark.sql import DataFrame, SparkSession

from turnwire.operators import companies, corpus, news, news_trends
from turnwire.operators.phrases import find_term_mentions
from turnwire.operators.selection import BIG_MOVERS, select_signals, with_mode
from turnwire.plans import upserts
from turnwire.queries.wiring import Workspace
from turnwire.sinks.catalog import ARTICLE_STORE

_SIGNAL_COLUMNS = ["run_id", "row_no", "symbol"]


def filter_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the English articles published within the look-back window of any run's search."""
    workspace = Workspace(spark, folder)
    recent_articles = news.filter_to_search_windows(
        workspace.articles, workspace.searching()
    )
    return recent_articles.select(
        "article_id", "published_date", *news.CITATION_COLUMNS
    ).distinct()


def match_news(
    spark: SparkSession, folder: str, days_back: int = news.DAYS_BACK
) -> DataFrame:
    """Find the English articles that mention each selected company in the past ``days_back`` days (default seven)."""
    workspace = Workspace(spark, folder)
    matches = news.match_news(
        workspace.articles, workspace.searching(), days_back=days_back
    )
    return matches.select("term", "as_of", "article_id", "published_date", "mentions")


def top_articles(
    spark: SparkSession, folder: str, days_back: int = news.DAYS_BACK
) -> DataFrame:
    """Return the five most relevant recent articles for each selected signal."""
    workspace = Workspace(spark, folder)
    signals_with_articles = news.with_top_articles(
        workspace.searching(*_SIGNAL_COLUMNS), workspace.articles, days_back=days_back
    )
    return signals_with_articles.selectExpr("*", "inline(top_articles)").select(
        "run_id",
        "row_no",
        "article_rank",
        "symbol",
        "article_id",
        "mentions",
        "published_date",
        *news.CITATION_COLUMNS
    )


def news_coverage(
    spark: SparkSession, folder: str, days_back: int = news.DAYS_BACK
) -> DataFrame:
    """Return each selected signal's recent news coverage status, with article and outlet counts."""
    workspace = Workspace(spark, folder)
    coverage = news.with_news_coverage(
        workspace.searching(*_SIGNAL_COLUMNS), workspace.articles, days_back
    )
    return coverage.select(
        "run_id",
        "row_no",
        "symbol",
        "term",
        "status",
        "articles",
        "outlets",
        "latest_date",
    )


def movers_with_news(spark: SparkSession, folder: str) -> DataFrame:
    """List each run's ten biggest movers with their five most relevant articles. Rank 0 means no article matched."""
    workspace = Workspace(spark, folder)
    selected_signals = select_signals(
        with_mode(workspace.runs, BIG_MOVERS), workspace.signals
    ).rows
    projected_signals = selected_signals.select(
        *_SIGNAL_COLUMNS, "pos", "expected_magnitude_pct", "company_name", "started_at"
    )
    movers = news.with_search_keys(projected_signals, workspace.lexicon)
    mover_articles = news.with_top_articles(
        movers, workspace.articles, ["title"]
    ).selectExpr("*", "inline_outer(top_articles)")
    return mover_articles.selectExpr(
        "run_id",
        "pos",
        "coalesce(article_rank, 0) AS article_rank",
        "row_no",
        "symbol",
        "expected_magnitude_pct",
        "term",
        "article_id",
        "mentions",
        "title",
    )


def news_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score each English article's sentiment and classify its driver as macro, sector or company."""
    workspace = Workspace(spark, folder)
    return corpus.news_sentiment(workspace.articles, workspace.lexicon)


def news_volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each company's articles per day and flag volume spikes."""
    workspace = Workspace(spark, folder)
    return news_trends.detect_volume_spikes(workspace.articles, workspace.terms)


def news_around_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare news volume and sentiment between the week before each reversal and the week starting on its date."""
    workspace = Workspace(spark, folder)
    return news_trends.compare_news_around_reversals(
        workspace.signals, workspace.articles, workspace.lexicon
    )


def outlet_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile news outlets by volume, sentiment, lag and how often their articles are cited in reports."""
    workspace = Workspace(spark, folder)
    signals_with_articles = news.with_top_articles(
        workspace.searching(), workspace.articles, ["source_name"]
    )
    return news_trends.profile_outlets(
        workspace.articles, signals_with_articles, workspace.lexicon
    )


def approx_headline_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find each week's most frequent headline words, to identify catalysts missing from the lexicon."""
    workspace = Workspace(spark, folder)
    return news_trends.find_frequent_headline_words(
        workspace.articles, workspace.lexicon
    )


def company_co_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Find company pairs that are co-mentioned in at least two articles."""
    workspace = Workspace(spark, folder)
    return companies.count_co_mentions(
        find_term_mentions(workspace.articles, workspace.terms)
    )


def company_news_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Rank companies by their centrality in the co-mention graph."""
    return companies.compute_news_centrality(company_co_mentions(spark, folder))


def upsert_article_store(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the full feed in chronological batches into the date-partitioned store of the latest revision per URL."""
    workspace = Workspace(spark, folder, output)
    for batch in upserts.split_by_time(
        workspace.read("news_articles"), "fetched_at", batches
    ):
        upserts.upsert_articles(batch, workspace.warehouse)
    return workspace.warehouse.read(ARTICLE_STORE)
