"""News trends: volume spikes, sentiment around reversals, outlet profiles and frequent headline words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import stage
from turnwire.functions.dates import week_start
from turnwire.operators.corpus import SENTIMENT_SQL, with_sentiment
from turnwire.operators.phrases import find_term_mentions
from turnwire.operators.scoring import with_tokens
from turnwire.operators.selection import filter_directional_signals
from turnwire.operators.terms import with_name_term
from turnwire.sources.lexicon import Lexicon

ALERT_DAYS = 7

# Minimum share of a week's headline words for a word to be frequent. Sketch error is below 0.0003 of the weekly total.
FREQUENT_WORD_MIN_SHARE = 0.0045
_MAX_TRACKED_WORDS = 10_000


def detect_volume_spikes(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Count articles per company and day, and flag spikes.

    A spike is a day with at least three articles and more than three times the daily mean of the previous seven days.
    """
    trailing_window = "PARTITION BY term ORDER BY unix_date(published_date) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING"
    return (
        find_term_mentions(
            articles.filter("published_date IS NOT NULL"), terms, ["published_date"]
        )
        .groupBy("term", "published_date")
        .agg(F.expr("count(*) AS articles"))
        .withColumn(
            "prior_articles",
            F.expr(f"coalesce(sum(articles) OVER ({trailing_window}), 0)"),
        )
        .withColumn(
            "is_spike", F.expr("articles >= 3 AND 7 * articles > 3 * prior_articles")
        )
    )


def compare_news_around_reversals(
    signals: DataFrame, articles: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compare a company's news volume and sentiment in the seven days before and after each reversal.

    The reversal day is the first day of the "after" period.
    """
    keys = ["term", "reversal_day", "direction"]
    company_reversals = (
        filter_directional_signals(signals)
        .selectExpr("company_name", "date(reversal_date) AS reversal_day", "direction")
        .distinct()
    )
    reversals = stage(
        with_name_term(company_reversals, lexicon).select(*keys).dropna().distinct()
    )
    daily_stats = (
        find_term_mentions(
            with_sentiment(articles, lexicon),
            reversals,
            ["published_date", "positive_hits", "negative_hits"],
        )
        .groupBy("term", "published_date")
        .agg(
            F.expr("count(*) AS articles"),
            F.expr("sum(positive_hits - negative_hits) AS balance"),
            F.expr("sum(positive_hits + negative_hits) AS hits"),
        )
    )
    period_filters = {
        "before": "FILTER (WHERE shift < 0)",
        "after": "FILTER (WHERE shift >= 0)",
    }
    volume_aggs = [
        f"coalesce(sum(articles) {clause}, 0) AS articles_{period}"
        for period, clause in period_filters.items()
    ]
    sentiment_aggs = [
        f"try_divide(sum(balance) {clause}, sum(hits) {clause}) AS sentiment_{period}"
        for period, clause in period_filters.items()
    ]
    return (
        reversals.withColumn("shift", F.expr("explode(sequence(-7, 6))"))
        .withColumn("published_date", F.expr("date_add(reversal_day, shift)"))
        .join(daily_stats, ["term", "published_date"], "left")
        .groupBy(*keys)
        .agg(*map(F.expr, volume_aggs + sentiment_aggs))
    )


def profile_outlets(
    articles: DataFrame, cited_signals: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute each outlet's volume, late arrivals, sentiment and citation counts in the signals' ``top_articles``."""
    outlet_sql = "coalesce(source_name, 'Unknown') AS source_name"
    is_late_sql = "datediff(date(fetched_at), published_date) > 1 AS is_late"
    article_stats = (
        with_sentiment(articles, lexicon)
        .selectExpr(
            "article_id", outlet_sql, is_late_sql, "positive_hits", "negative_hits"
        )
        .distinct()
        .groupBy("source_name")
        .agg(
            F.expr("count(*) AS articles"),
            F.expr("count_if(is_late) AS late_articles"),
            F.expr("sum(positive_hits) AS positive_hits"),
            F.expr("sum(negative_hits) AS negative_hits"),
        )
        .selectExpr(
            "source_name",
            "articles",
            "late_articles",
            f"coalesce({SENTIMENT_SQL}, 0D) AS sentiment",
        )
    )
    citation_stats = (
        cited_signals.select(F.inline("top_articles"))
        .groupBy(F.expr(outlet_sql))
        .agg(
            F.expr("count(*) AS citations"),
            F.expr("count(DISTINCT article_id) AS cited_articles"),
        )
    )
    return article_stats.join(citation_stats, "source_name", "left").fillna(
        0, ["citations", "cited_articles"]
    )


def find_frequent_headline_words(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Find each week's frequent title words. Tasks shuffle one fixed-size sketch per week, not full vocabularies."""
    titles = articles.select(
        "article_id",
        week_start("published_date").alias("week_start"),
        F.expr("title AS text"),
    )
    lexicon_words = (
        lexicon.entries.select("word").distinct().withColumn("is_listed", F.lit(True))
    )
    return (
        with_tokens(titles.dropna().distinct(), lexicon)
        .selectExpr("week_start", "explode_outer(tokens) AS word")
        .filter("word IS NOT NULL")
        .groupBy("week_start")
        .agg(
            F.expr("count(*) AS week_words"),
            F.expr(
                f"approx_top_k(word, {int(2 / FREQUENT_WORD_MIN_SHARE)}, {_MAX_TRACKED_WORDS}) AS leaders"
            ),
        )
        .selectExpr(
            "week_start", "week_words", "inline(leaders) AS (word, occurrences)"
        )
        .filter(f"occurrences >= {FREQUENT_WORD_MIN_SHARE} * week_words")
        .join(lexicon_words, "word", "left")
        .selectExpr(
            "week_start",
            "word",
            "occurrences",
            "week_words",
            "is_listed IS TRUE AS is_listed",
        )
    )


def find_mentions_with_sentiment(
    articles: DataFrame, terms: DataFrame, lexicon: Lexicon, *carry: str
) -> DataFrame:
    """Return one row per dated article and term it mentions, with the article's publication date and sentiment."""
    scored_articles = with_sentiment(
        articles.filter("published_date IS NOT NULL"), lexicon
    )
    return find_term_mentions(
        scored_articles, terms, ["published_date", "sentiment", *carry]
    )


def aggregate_daily_sentiment(mentions: DataFrame) -> DataFrame:
    """Count total, positive and negative articles per term and day from `find_mentions_with_sentiment` output."""
    return mentions.groupBy("term", "published_date").agg(
        F.expr("count(*) AS articles"),
        F.expr("count_if(sentiment > 0) AS positive_articles"),
        F.expr("count_if(sentiment < 0) AS negative_articles"),
    )


def build_alert_windows(current_signals: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per current signal and day on which contrary news about its company triggers an alert."""
    return (
        with_name_term(filter_directional_signals(current_signals), lexicon)
        .filter("term IS NOT NULL")
        .withColumn("age", F.expr(f"explode(sequence(0, {ALERT_DAYS}))"))
        .selectExpr(
            "symbol",
            "direction",
            "term",
            "date_add(date(reversal_date), age) AS published_date",
        )
    )


def find_contrary_news(
    articles: DataFrame, alert_windows: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Return one row per symbol and article in its alert window whose sentiment opposes the signal's direction.

    ``alert_windows`` is the output of `build_alert_windows`.
    """
    return (
        find_mentions_with_sentiment(articles, alert_windows, lexicon, "title")
        .join(alert_windows, ["term", "published_date"])
        .filter("sentiment * if(direction = 'up', 1, -1) < 0")
        .select(
            "symbol", "article_id", "direction", "published_date", "sentiment", "title"
        )
    )
