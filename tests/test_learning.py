"""Tests for the ML models: holdout performance, reproducibility and behavior with no training data."""

from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import plain
from tests.support.compare import (
    assert_rows_equal,
    read_table,
    collect_records,
    rows,
    stated,
)
from turnwire.learning import follow_through, news_direction
from turnwire.learning import themes as news_themes
from turnwire.queries import analyses
from turnwire.queries.analyses import SPLIT_DATE
from turnwire.queries.wiring import Workspace
from turnwire.sinks import catalog

LATER = f"date(started_at) >= '{SPLIT_DATE}'"


@pytest.fixture
def large(samples):
    return str(samples / "sf0.1")


def get_holdout_directional_signals(folder: str, query_name: str) -> dict[tuple, dict]:
    holdout_run_ids = {
        run["run_id"]
        for run in read_table(folder, "signal_runs")
        if run["started_at"].date() >= SPLIT_DATE
    }
    return {
        (row["run_id"], row["row_no"]): {
            **row,
            "is_up": row["direction"].lower() == "up",
        }
        for row in stated(folder, query_name)
        if row["run_id"] in holdout_run_ids
        and (row["direction"] or "").lower() in ("up", "down")
    }


def test_follow_through_model_beats_indicator_baseline_and_can_be_reloaded(
    spark, large, warehouse
):
    signals = get_holdout_directional_signals(large, "typed_signals")
    prices = {
        key: (row["reversal_price"], row["last_close_price"])
        for key, row in sorted(signals.items())
    }
    price_changes = {
        key: pair[1] - pair[0] for key, pair in prices.items() if None not in pair
    }
    labels = [
        change > 0 if signals[key]["is_up"] else change < 0
        for key, change in price_changes.items()
    ]

    predictions_df = analyses.learn_follow_through(spark, large, warehouse.folder)
    actual = rows(predictions_df)
    assert [row[:3] for row in actual] == [
        (*key, label) for key, label in zip(price_changes, labels)
    ]
    auc = plain.area_under_roc(labels, [row[3] for row in actual])
    assert auc > plain.area_under_roc(
        labels, [signals[key]["hr1_value"] or 0 for key in price_changes]
    )
    assert warehouse.read(catalog.MODELS).first().held_out_auc == pytest.approx(
        auc, abs=1e-3
    )

    workspace = Workspace(spark, large)
    reloaded_predictions_df = follow_through.score_follow_through(
        workspace.runs.filter(LATER), workspace.signals, warehouse
    )
    assert_rows_equal(reloaded_predictions_df, collect_records(predictions_df))


def test_holdout_runs_do_not_leak_into_training(spark, awkward, warehouse):
    workspace = Workspace(spark, awkward)
    is_holdout = F.col("run_id").isin(
        [
            run_id
            for run_id, _ in get_holdout_directional_signals(awkward, "typed_signals")
        ]
    )
    close_price = F.col("last_close_price")
    perturbed_signals_df = workspace.signals.withColumn(
        "last_close_price", F.when(is_holdout, -close_price).otherwise(close_price)
    )
    baseline_df, perturbed_df = (
        follow_through.train_follow_through(
            workspace.runs, signals_df, SPLIT_DATE, warehouse
        ).drop("followed")
        for signals_df in (workspace.signals, perturbed_signals_df)
    )
    assert baseline_df.count()
    assert_rows_equal(perturbed_df, collect_records(baseline_df))


def test_news_text_predicts_direction(spark, large):
    signals = get_holdout_directional_signals(large, "selected_signals")
    sentiment_by_article = {
        row["article_id"]: row["sentiment"] for row in stated(large, "news_sentiment")
    }
    articles_by_signal = defaultdict(set)
    for row in stated(large, "top_articles"):
        articles_by_signal[row["run_id"], row["row_no"]].add(row["article_id"])
    keys = sorted(signals.keys() & articles_by_signal.keys())

    actual = rows(analyses.learn_direction_from_news(spark, large))
    assert [row[:4] for row in actual] == [
        (*key, len(articles_by_signal[key]), signals[key]["is_up"]) for key in keys
    ]
    assert len(
        {(frozenset(articles_by_signal[row[:2]]), row[4]) for row in actual}
    ) == len({frozenset(articles_by_signal[key]) for key in keys})
    labels = [row[3] for row in actual]
    lexicon_auc = plain.area_under_roc(
        labels,
        [
            mean(
                sentiment_by_article[article_id]
                for article_id in articles_by_signal[key]
            )
            for key in keys
        ],
    )
    assert (
        plain.area_under_roc(labels, [row[4] for row in actual])
        > (lexicon_auc + 0.5) / 2
    )


def test_saved_direction_model_reproduces_holdout_predictions(
    spark, awkward, warehouse
):
    expected = collect_records(
        analyses.learn_direction_from_news(spark, awkward, warehouse.folder)
    )
    assert len({row["probability"] for row in expected}) > 1
    workspace = Workspace(spark, awkward)
    holdout_df = workspace.selection.rows.filter(LATER)
    assert_rows_equal(
        news_direction.score_direction(
            holdout_df, workspace.articles, workspace.lexicon, warehouse
        ),
        expected,
    )


@pytest.mark.parametrize(
    "query", [analyses.learn_follow_through, analyses.learn_direction_from_news]
)
def test_probability_defaults_to_half_without_training_data(spark, awkward, query):
    assert set(
        rows(query(spark, awkward, split_day=date(2000, 1, 1)), "probability")
    ) == {(0.5,)}


def test_articles_are_assigned_to_nearest_theme_centroid(spark, folder, warehouse):
    term_counts = {
        key: Counter(plain.reference_tokens(folder, text))
        for key, text in sorted(plain.english_texts(folder).items())
    }
    doc_freqs = Counter(
        word for word_counts in term_counts.values() for word in word_counts
    )
    vocabulary = [
        word for word, count in doc_freqs.items() if 100 * count >= len(term_counts)
    ]
    doc_term_matrix = np.array(
        [
            [word_counts[word] for word in vocabulary]
            for word_counts in term_counts.values()
        ]
    )

    actual = rows(analyses.learn_news_themes(spark, folder, warehouse.folder))
    assert [row[:2] for row in actual] == list(
        zip(term_counts, doc_term_matrix.sum(axis=1))
    )
    assert all((theme is None) == (total == 0) for _, total, theme in actual)
    themes = np.array([theme for _, _, theme in actual if theme is not None])
    assert set(themes) == set(range(8))
    vectors = doc_term_matrix[doc_term_matrix.any(axis=1)]
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = [vectors[themes == theme].mean(axis=0) for theme in range(8)]
    distances = np.array(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids]
    )
    assert (distances.argmin(axis=0) == themes).mean() >= 0.95
    assert rows(warehouse.read(catalog.NEWS_THEMES), "theme", "articles") == sorted(
        Counter(themes).items()
    )
    for theme, top_words in rows(
        warehouse.read(catalog.NEWS_THEMES), "theme", "leading_words"
    ):
        assert top_words == leading_words(vocabulary, vectors > 0, themes, theme)


def leading_words(
    vocabulary: list[str], term_presence: np.ndarray, themes: np.ndarray, theme: int
) -> list[str]:
    """Return the ten words whose document rate in the theme most exceeds their rate across all themes that use them."""
    doc_freqs = np.array(
        [term_presence[themes == theme_id].sum(axis=0) for theme_id in range(8)]
    )
    theme_sizes = np.bincount(themes)[:, None]
    lifts = doc_freqs[theme] / theme_sizes[theme] - doc_freqs.sum(axis=0) / (
        theme_sizes * (doc_freqs > 0)
    ).sum(axis=0)
    return [
        word
        for _, word, count in sorted(zip(-lifts, vocabulary, doc_freqs[theme]))
        if count
    ][:10]


def test_cluster_themes_raises_when_kmeans_does_not_converge(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(news_themes, "_STARTS", 2)
    workspace = Workspace(spark, awkward)
    with pytest.raises(RuntimeError, match="No start of k-means settled"):
        news_themes.cluster_themes(
            workspace.articles, workspace.lexicon, settled_share=1.01
        )


@pytest.mark.parametrize(
    "query",
    [
        analyses.learn_follow_through,
        analyses.learn_direction_from_news,
        analyses.learn_news_themes,
    ],
)
def test_training_is_independent_of_partitioning(spark, samples, configure, query):
    expected = collect_records(query(spark, samples / "sf0.01"))
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_rows_equal(query(spark, samples / "sf0.01"), expected)
