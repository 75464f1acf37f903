"""Queries that evaluate selected signals against related news, using rules and trained models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwire.execution import stage
from turnwire.learning import follow_through, news_direction, themes
from turnwire.operators import analyses, rule_reports
from turnwire.operators.backtest import backtest
from turnwire.operators.markdown import extract_table_ratings
from turnwire.operators.news import with_top_articles
from turnwire.plans.reporting import write_rule_reports
from turnwire.queries.wiring import Workspace
from turnwire.sinks.catalog import NEWS_THEMES, RATING_OUTCOMES

# Default train/test split date. Runs before this date form the training set.
SPLIT_DATE = date(2025, 11, 1)

_SIGNAL_COLUMNS = ["run_id", "row_no", "symbol"]


def company_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Score each selected signal's risk from opposing news."""
    return Workspace(spark, folder).evidence.select(
        *_SIGNAL_COLUMNS, "direction", "articles", "supporting", "opposing", "risk"
    )


def reversal_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Rate each selected signal High, Medium or Low and cite its top supporting and opposing articles."""
    return Workspace(spark, folder).evidence.select(
        *_SIGNAL_COLUMNS,
        "potential",
        "reason_article_id",
        "reason_title",
        "risk_article_id",
        "risk_title"
    )


def move_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate signals against the news, flagging contradicted ones with at least half of their move remaining."""
    return Workspace(spark, folder).evidence.select(
        *_SIGNAL_COLUMNS, "remaining_share", "verdict", "flagged"
    )


def sector_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each run's sectors by downward pressure and identify the news category driving it."""
    return analyses.sector_pressure(Workspace(spark, folder).evidence)


def top_setups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's top ten setups by remaining move per day, discounted by news risk."""
    return analyses.top_setups(Workspace(spark, folder).evidence)


def signal_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find selected signals with an unusually large magnitude, long duration or low HR1 for their run."""
    workspace = Workspace(spark, folder)
    signals = workspace.searching(*_SIGNAL_COLUMNS, *analyses.MEASURES)
    outlier_bounds = analyses.compute_run_fences(signals, workspace.selection.big_runs)
    return analyses.signal_outliers(
        with_top_articles(signals, workspace.articles, carry=()), outlier_bounds
    )


def model_rating_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate, per week, the model's ratings against the rule-based potential of the same signals."""
    workspace = Workspace(spark, folder)
    return analyses.compute_rating_agreement(
        workspace.evidence, extract_table_ratings(workspace.model_answers)
    )


def rule_based_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each run's report from the computed analyses instead of a model, and return its executive summary."""
    workspace = Workspace(spark, folder, output)
    summaries = write_rule_reports(
        workspace.selection, workspace.evidence, workspace.warehouse
    )
    return summaries.select("run_id", *rule_reports.SUMMARY_COLUMNS)


def backtest_signal_ratings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backtest whether each rated signal reached its expected move in time, and write outcome counts per rating."""
    workspace = Workspace(spark, folder, output)
    backtest_results = stage(
        backtest(workspace.evidence, workspace.runs, workspace.signals)
    )
    outcome_counts = backtest_results.groupBy("potential", "outcome").agg(
        F.expr("count(*) AS signals")
    )
    workspace.warehouse.update(
        RATING_OUTCOMES, outcome_counts, among=workspace.warehouse.read(RATING_OUTCOMES)
    )
    return backtest_results


def learn_follow_through(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    split_day: date = SPLIT_DATE,
) -> DataFrame:
    """Train a model on runs before ``split_day`` to predict price follow-through, and score the later runs."""
    workspace = Workspace(spark, folder, output)
    return follow_through.train_follow_through(
        workspace.runs, workspace.signals, split_day, workspace.warehouse
    )


def learn_direction_from_news(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    split_day: date = SPLIT_DATE,
) -> DataFrame:
    """Train a model on runs before ``split_day`` to predict upward signals from news text, and score the later runs."""
    workspace = Workspace(spark, folder, output)
    selected_signals = workspace.selection.rows
    return news_direction.train_direction_from_news(
        selected_signals,
        workspace.articles,
        workspace.lexicon,
        split_day,
        workspace.warehouse,
    )


def learn_news_themes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster English articles into eight themes, and write each theme's size and top words."""
    workspace = Workspace(spark, folder, output)
    clustered_articles = themes.cluster_themes(workspace.articles, workspace.lexicon)
    workspace.warehouse.write(
        NEWS_THEMES,
        themes.describe_themes(clustered_articles).withColumn("model", F.lit("themes")),
    )
    return clustered_articles.selectExpr(
        "article_id", "bigint(size(tokens)) AS vocabulary_tokens", "theme"
    )
