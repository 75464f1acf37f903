"""Predict a signal's direction (up or down) from the text of its news articles."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import semi_join, stage
from turnwire.learning.classifier import (
    score_with_saved,
    started_before,
    train_and_score,
)
from turnwire.operators.news import with_search_keys, with_top_articles
from turnwire.operators.scoring import with_tokens
from turnwire.operators.selection import filter_directional_signals
from turnwire.sinks.warehouse import Warehouse
from turnwire.sources.lexicon import Lexicon

MODEL_NAME = "direction_from_news"

_NUM_HASH_FEATURES = 1 << 15


def signals_with_news(
    selected: DataFrame, articles: DataFrame, lexicon: Lexicon, split_date: date
) -> DataFrame:
    """Return the directional signals that have top articles, with their ``article_ids`` and an ``is_up`` flag."""
    signals = with_top_articles(
        with_search_keys(filter_directional_signals(selected), lexicon),
        articles,
        carry=(),
    )
    return signals.filter("size(top_articles) > 0").select(
        "run_id",
        "row_no",
        F.expr("sort_array(top_articles.article_id) AS article_ids"),
        F.expr("direction = 'up' AS is_up"),
        started_before(split_date).alias("is_training"),
    )


def build_text_examples(
    signals: DataFrame, articles: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Build one weighted example per article list and label, so a frequently selected company's lists are read once.

    Tokens are deduplicated within each article so that one long article does not dominate the other four.
    """
    keys = ["article_ids", "is_up", "is_training", "weight"]
    example_articles = stage(
        signals.groupBy(*keys[:-1])
        .agg(F.expr("count(*) AS weight"))
        .withColumn("article_id", F.explode("article_ids"))
    )
    matched_df = semi_join(articles, example_articles, ["article_id"])
    tokens_df = (
        with_tokens(matched_df, lexicon)
        .selectExpr("article_id", "array_distinct(tokens) AS tokens")
        .distinct()
    )
    return (
        example_articles.join(tokens_df, "article_id")
        .groupBy(*keys)
        .agg(F.expr("flatten(collect_list(tokens)) AS tokens"))
        .withColumn("label", F.expr("double(is_up)"))
    )


def train_direction_from_news(
    selected: DataFrame,
    articles: DataFrame,
    lexicon: Lexicon,
    split_date: date,
    warehouse: Warehouse,
) -> DataFrame:
    """Train a logistic regression on hashed tokens from runs before ``split_date`` and score the held-out signals."""
    estimator = Pipeline(
        stages=[
            HashingTF(
                inputCol="tokens", outputCol="counts", numFeatures=_NUM_HASH_FEATURES
            ),
            Normalizer(inputCol="counts", outputCol="features"),
            LogisticRegression(
                weightCol="weight", regParam=0.005, standardization=False, maxIter=30
            ),
        ]
    )
    signals = stage(signals_with_news(selected, articles, lexicon, split_date))
    predictions = train_and_score(
        build_text_examples(signals, articles, lexicon),
        estimator,
        warehouse,
        MODEL_NAME,
    )
    return _join_scores_to_signals(signals, predictions)


def score_direction(
    selected: DataFrame, articles: DataFrame, lexicon: Lexicon, warehouse: Warehouse
) -> DataFrame:
    """Score the signals of new runs with the saved model."""
    signals = stage(signals_with_news(selected, articles, lexicon, date.min))
    return _join_scores_to_signals(
        signals,
        score_with_saved(
            build_text_examples(signals, articles, lexicon), warehouse, MODEL_NAME
        ),
    )


def _join_scores_to_signals(signals: DataFrame, predictions: DataFrame) -> DataFrame:
    return signals.join(
        predictions, ["article_ids", "is_up", "is_training"]
    ).selectExpr(
        "run_id",
        "row_no",
        "bigint(size(article_ids)) AS articles",
        "is_up",
        "probability",
    )
