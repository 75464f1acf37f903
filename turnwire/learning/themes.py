"""Cluster news articles into themes using k-means on word counts."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import stage, deduplicate_by_key
from turnwire.operators.ordering import top_k
from turnwire.operators.scoring import with_tokens
from turnwire.sources.lexicon import Lexicon

THEME_COUNT = 8
NUM_TOP_WORDS = 10
# Minimum fraction of articles that must be closest to the centroid of their assigned theme.
MIN_CONVERGED_FRACTION = 0.95

# Inverse of the minimum document frequency: a vocabulary word appears in at least one in this many articles.
_VOCAB_SIZE_MULTIPLIER = 100
# Capped because every task receives the vocabulary and one centroid of the same length per theme.
_MAX_VOCAB_SIZE = 2_000_000
_ARTICLES_PER_TASK = 250_000
_MIN_TASKS = 8
_SUFFICIENT_POINT_COUNT = 100
_STARTS = 12


def cluster_themes(
    articles: DataFrame,
    lexicon: Lexicon,
    num_themes: int = THEME_COUNT,
    settled_share: float = MIN_CONVERGED_FRACTION,
) -> DataFrame:
    """Return one row per article with its in-vocabulary ``tokens`` and its ``theme`` (null if it has no such tokens).

    A clustering is accepted only if at least ``settled_share`` of the articles are closest to their own centroid and,
    given enough distinct vectors (100 by default), no cluster is empty. Otherwise k-means restarts with twice the
    iterations and half the tolerance. Raises RuntimeError if every attempt fails.
    """
    tokenized = stage(
        with_tokens(deduplicate_by_key(articles, "article_id"), lexicon).select(
            "article_id", "tokens"
        )
    )
    num_articles = tokenized.count()
    vocab_df = stage(_build_vocabulary(tokenized, num_articles))
    vocabulary = sorted(row.word for row in vocab_df.take(_MAX_VOCAB_SIZE + 1))
    if len(vocabulary) > _MAX_VOCAB_SIZE:
        raise RuntimeError(
            f"Over {_MAX_VOCAB_SIZE} words are common to the articles, which is too many for k-means."
        )
    in_vocab_df = Lexicon(vocab_df).keep_listed(
        tokenized, "tokens", "common", key="article_id"
    )
    if not vocabulary:
        return in_vocab_df.withColumn("theme", F.expr("int(NULL)"))

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="tokens", outputCol="counts"
    )
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    vectors = stage(
        normalizer.transform(vectorizer.transform(in_vocab_df)).drop("counts")
    )
    points = stage(_deduplicate_vectors(vectors, num_articles))
    # Some vectors may differ only by rounding error, so require non-empty clusters only when there are many points.
    min_clusters = (
        num_themes
        if points.count() >= max(_SUFFICIENT_POINT_COUNT, 10 * num_themes)
        else 1
    )
    for attempt in range(_STARTS):
        model = KMeans(
            k=num_themes,
            seed=attempt,
            weightCol="weight",
            maxIter=40 << attempt,
            tol=0.005 / 2**attempt,
        ).fit(points)
        has_enough_clusters = sum(map(bool, model.summary.clusterSizes)) >= min_clusters
        if (
            has_enough_clusters
            and _compute_converged_fraction(model.transform(points)) >= settled_share
        ):
            theme = F.expr("CASE WHEN size(tokens) > 0 THEN prediction END AS theme")
            return model.transform(vectors).select("article_id", "tokens", theme)
    raise RuntimeError(f"No start of k-means settled on {num_themes} themes.")


def _build_vocabulary(tokenized: DataFrame, size: int) -> DataFrame:
    """Build the vocabulary as a lexicon word list. Its size is at most 100 times the average article's word count."""
    doc_freq = (
        tokenized.selectExpr("explode(array_distinct(tokens)) AS word")
        .groupBy("word")
        .count()
    )
    return doc_freq.filter(f"count * {_VOCAB_SIZE_MULTIPLIER} >= {size}").selectExpr(
        "'common' AS list_name", "word"
    )


def _compute_converged_fraction(predictions: DataFrame) -> float:
    """Return the weighted fraction of points that are at least as close to their own centroid as to any other."""
    means = predictions.groupBy("prediction").agg(
        Summarizer.mean(F.col("features"), F.col("weight").cast("double"))
    )
    clusters, centroids = map(
        np.array,
        zip(*[(cluster, mean.toArray()) for cluster, mean in sorted(means.collect())]),
    )

    @F.arrow_udf("boolean")
    def is_converged(features: pa.Array, cluster: pa.Array) -> pa.Array:
        points = features.flatten().to_numpy().reshape(len(features), -1)
        # Omit the point's squared norm, which adds the same constant to each of its squared distances.
        distances = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
        assigned_distances = distances[
            np.arange(len(points)), np.searchsorted(clusters, cluster.to_numpy())
        ]
        return pa.array(assigned_distances <= distances.min(axis=1) + 1e-12)

    flagged_df = predictions.select(
        "weight",
        is_converged(vector_to_array(F.col("features")), "prediction").alias("settled"),
    )
    return flagged_df.selectExpr("sum(if(settled, weight, 0)) / sum(weight)").first()[0]


def _deduplicate_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Return distinct vectors weighted by count, partitioned and sorted deterministically for reproducible seeding."""
    return (
        vectors.filter("size(tokens) > 0")
        .groupBy("features")
        .agg(F.expr("count(*) AS weight"), F.expr("min(article_id) AS article_id"))
        .repartition(max(_MIN_TASKS, size // _ARTICLES_PER_TASK), "article_id")
        .sortWithinPartitions("article_id")
    )


def describe_themes(clustered: DataFrame, words: int = NUM_TOP_WORDS) -> DataFrame:
    """Return each theme's article count and top words, ranked by lift (in-theme minus baseline document frequency)."""
    clustered = clustered.filter("theme IS NOT NULL")
    theme_sizes = clustered.groupBy("theme").agg(F.expr("count(*) AS articles"))
    doc_freq = (
        clustered.selectExpr("theme", "explode(array_distinct(tokens)) AS word")
        .groupBy("theme", "word")
        .count()
    )
    baseline_sql = (
        "sum(count) OVER (PARTITION BY word) / sum(articles) OVER (PARTITION BY word)"
    )
    lift_df = doc_freq.join(theme_sizes, "theme").withColumn(
        "lift", F.expr(f"count / articles - {baseline_sql}")
    )
    return (
        top_k(lift_df, ["theme"], [F.desc("lift"), "word"], words, "place")
        .groupBy("theme", "articles")
        .agg(F.expr("sort_array(collect_list((place, word))).word AS leading_words"))
    )
