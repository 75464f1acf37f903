"""Search the news corpus for the companies of selected signals.

A *search* is keyed by a company's ``term`` and ``as_of``, the last day of its lookback window. Many signals share the
same search, so articles are matched and ranked once per distinct search and then joined back to the signals.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.execution import skew_aware_join, stage
from turnwire.operators.ordering import top_k
from turnwire.operators.phrases import count_candidates
from turnwire.operators.terms import with_name_term
from turnwire.sources.lexicon import Lexicon

DAYS_BACK = 7
TOP_ARTICLE_COUNT = 5
CITATION_COLUMNS = ("title", "source_name", "url")

_SEARCH_KEYS = ["term", "as_of"]


def with_search_keys(selected: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the search keys ``term`` and ``as_of`` to each selected signal.

    The result is staged because it is used both to derive the searches and to join their matches back, so pass only the
    required columns.
    """
    return stage(
        with_name_term(selected, lexicon).withColumn("as_of", F.to_date("started_at"))
    )


def distinct_searches(signals: DataFrame) -> DataFrame:
    """Return the distinct non-null search keys of the signals."""
    return signals.select(*_SEARCH_KEYS).dropna().distinct()


def filter_to_search_windows(
    articles: DataFrame, searches: DataFrame, days_back: int = DAYS_BACK
) -> DataFrame:
    """Keep articles published within at least one search window."""
    # Safe to broadcast: there are fewer than four million distinct dates with a four-digit year.
    search_dates = F.broadcast(
        _explode_search_days(searches, days_back).select("published_date").distinct()
    )
    return _filter_to_search_period(articles, searches, days_back).join(
        search_dates, "published_date", "left_semi"
    )


def match_news(
    articles: DataFrame,
    searches: DataFrame,
    carry: Sequence[str] = (),
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Return one row per search and article in its window that mentions the term, with the ``mentions`` count."""
    hits = _count_daily_hits(articles, searches, carry, days_back)
    return hits.join(
        _explode_search_days(searches, days_back), ["term", "published_date"]
    )


def rank_matches(matches: DataFrame, count: int = TOP_ARTICLE_COUNT) -> DataFrame:
    """Keep the ``count`` most relevant matches per search and add their ``article_rank``."""
    return top_k(matches, _SEARCH_KEYS, _relevance_order(), count, "article_rank")


def find_top_matches(
    articles: DataFrame,
    searches: DataFrame,
    carry: Sequence[str] = (),
    days_back: int = DAYS_BACK,
    count: int = TOP_ARTICLE_COUNT,
) -> DataFrame:
    """Return the top matches per search, equivalent to `match_news` followed by `rank_matches`.

    A window's top articles are always among the top articles of their own day, so only the daily top ``count`` are
    joined. This bounds the join input even for heavily covered companies.
    """
    hits = _count_daily_hits(articles, searches, carry, days_back)
    daily_top_hits = top_k(
        hits, ["term", "published_date"], _relevance_order(), count, "article_rank"
    )
    return rank_matches(
        daily_top_hits.join(
            _explode_search_days(searches, days_back), ["term", "published_date"]
        ),
        count,
    )


def with_top_articles(
    signals: DataFrame,
    articles: DataFrame,
    carry: Sequence[str] = CITATION_COLUMNS,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Add ``top_articles`` to signals with search keys: an array sorted by rank, empty if no article matches."""
    article = F.struct(
        "article_rank", "article_id", "mentions", "published_date", *carry
    )
    articles_by_search = (
        find_top_matches(articles, signals, carry, days_back)
        .groupBy(*_SEARCH_KEYS)
        .agg(F.sort_array(F.collect_list(article)).alias("top_articles"))
    )
    joined = skew_aware_join(signals, articles_by_search, _SEARCH_KEYS, "left")
    return joined.withColumn("top_articles", F.expr("coalesce(top_articles, array())"))


def with_news_coverage(
    signals: DataFrame, articles: DataFrame, days_back: int = DAYS_BACK
) -> DataFrame:
    """Add article and outlet counts, the latest publication date and a ``status`` to signals with search keys."""
    coverage = (
        match_news(articles, signals, ["source_name"], days_back)
        .groupBy(*_SEARCH_KEYS)
        .agg(
            F.expr("count(*) AS articles"),
            F.expr("count(DISTINCT source_name) AS outlets"),
            F.expr("max(published_date) AS latest_date"),
        )
    )
    status = F.expr(
        "CASE WHEN term IS NULL THEN 'no_term' WHEN articles = 0 THEN 'no_news' ELSE 'found' END"
    )
    joined = skew_aware_join(signals, coverage, _SEARCH_KEYS, "left")
    return joined.fillna(0, ["articles", "outlets"]).withColumn("status", status)


def _relevance_order() -> list[Column]:
    return [F.desc("mentions"), F.desc("published_date"), F.asc("article_id")]


def _explode_search_days(searches: DataFrame, days_back: int) -> DataFrame:
    """Explode each search into one row per day of its window, turning the range join into an equi-join."""
    day_offsets = distinct_searches(searches).selectExpr(
        *_SEARCH_KEYS, f"explode(sequence(0, {days_back})) AS age"
    )
    return day_offsets.selectExpr(
        *_SEARCH_KEYS, "date_sub(as_of, age) AS published_date"
    )


def _count_daily_hits(
    articles: DataFrame, searches: DataFrame, carry: Sequence[str], days_back: int
) -> DataFrame:
    return count_candidates(
        _filter_to_search_period(articles, searches, days_back),
        searches,
        ["published_date", *carry],
    )


def _filter_to_search_period(
    articles: DataFrame, searches: DataFrame, days_back: int
) -> DataFrame:
    """Keep articles within the overall date range of the searches.

    The bounds are literals so they can be pushed down to the scan. They prune partitions in a date-partitioned store
    and row groups in the feed, whose raw ``published_at`` sorts by its date prefix.
    """
    start_date, end_date = searches.agg(F.min("as_of"), F.max("as_of")).first()
    if end_date is None:
        return articles.limit(0)
    start_date = date.fromordinal(max(start_date.toordinal() - days_back, 1))
    if "published_at" in articles.columns and end_date < date.max:
        articles = articles.filter(
            f"published_at >= '{start_date}' AND published_at < '{end_date + timedelta(days=1)}'"
        )
    return articles.filter(
        f"published_date BETWEEN date'{start_date}' AND date'{end_date}'"
    )
