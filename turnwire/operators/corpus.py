"""Prepare crawled articles for search and score their sentiment.

These transformations operate row by row. Articles are deduplicated later, after projecting to a few small columns, so
no job has to shuffle article bodies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.functions.dates import parse_date_prefix
from turnwire.functions.text import words
from turnwire.sources.lexicon import Lexicon

LANGUAGE = "en"
TONE_LISTS = ("positive", "negative")
# News categories, in tie-breaking order.
CATALYSTS = ("company", "macro", "sector")

_MAX_HITS_SQL = (
    f"nullif(greatest({', '.join(f'{kind}_hits' for kind in CATALYSTS)}), 0)"
)
LEADING_CATALYST_SQL = f"CASE {_MAX_HITS_SQL} {' '.join(f'WHEN {kind}_hits THEN {kind!r}' for kind in CATALYSTS)} END"
SENTIMENT_SQL = (
    "try_divide(positive_hits - negative_hits, positive_hits + negative_hits)"
)


def flatten_articles(feed: DataFrame) -> DataFrame:
    """Add ``source_name`` and ``published_date`` to rows of the crawler's feed."""
    return feed.withColumns(
        {
            "source_name": F.col("news_source.name"),
            "published_date": parse_date_prefix("published_at"),
        }
    )


def to_searchable_articles(articles: DataFrame) -> DataFrame:
    """Filter flattened or stored articles to English and add the ``text`` and ``words`` columns.

    Phrase matches cannot span the title and body.
    """
    english_articles = articles.filter(f"lang = '{LANGUAGE}'")
    return english_articles.withColumns(
        {"text": F.concat_ws(" ", "title", "body"), "words": words("title", "body")}
    )


def english_articles(feed: DataFrame) -> DataFrame:
    """Return the feed's English articles, prepared for search."""
    return to_searchable_articles(flatten_articles(feed))


def with_sentiment(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add hit counts per word list, a ``sentiment`` from -1 to 1, and the ``catalyst`` with the most hits, if any."""
    return lexicon.count_listed(
        articles, "words", [*TONE_LISTS, *CATALYSTS], key="article_id"
    ).withColumns(
        {
            "sentiment": F.expr(f"coalesce({SENTIMENT_SQL}, 0D)"),
            "catalyst": F.expr(LEADING_CATALYST_SQL),
        }
    )


def news_sentiment(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per article with its sentiment and leading catalyst."""
    score_columns = [
        "positive_hits",
        "negative_hits",
        "sentiment",
        "macro_hits",
        "sector_hits",
        "company_hits",
        "catalyst",
    ]
    return (
        with_sentiment(articles, lexicon)
        .select("article_id", *score_columns)
        .distinct()
    )
