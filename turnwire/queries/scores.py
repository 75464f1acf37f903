"""Queries that score text and maintain the score history."""

from pyspark.sql import DataFrame, SparkSession

from turnwire.execution import stage, deduplicate_by_key
from turnwire.operators import monitoring, scoring
from turnwire.plans.history import append_history, read_history, filter_unrecorded_runs
from turnwire.queries.wiring import Workspace
from turnwire.schemas import SCORE_COLUMNS
from turnwire.sources.documents import build_document_texts, get_readable_texts

_TOKEN_COUNT_SQL = "bigint(size(tokens)) AS token_count"


def scan_document_text(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each stored report's pages, keeping extraction errors separate from the text."""
    return build_document_texts(Workspace(spark, folder).read("report_documents")).drop(
        "created_at"
    )


def reading_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the word count and Flesch-Kincaid grade of each model response."""
    readability = scoring.with_readability(Workspace(spark, folder).model_answers)
    return readability.select(
        "call_id",
        "word_count",
        "sentence_count",
        "syllable_count",
        "flesch_kincaid_grade",
    )


def clean_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize report text for relevance scoring: lowercase, letters only, stop words removed."""
    data = Workspace(spark, folder)
    cleaned = scoring.with_tokens(_read_report_texts(data), data.lexicon)
    return cleaned.selectExpr(
        "run_id", _TOKEN_COUNT_SQL, "array_join(tokens, ' ') AS cleaned_text"
    )


def stem_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and stem the text of English news articles."""
    data = Workspace(spark, folder)
    stemmed = scoring.with_stems(
        deduplicate_by_key(data.articles.select("article_id", "text"), "article_id"),
        data.lexicon,
    )
    return stemmed.selectExpr("article_id", _TOKEN_COUNT_SQL, "stemmed_text")


def relevance_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-signal query text (search term, name and symbol) that each run's report is scored against."""
    query_texts = scoring.build_query_texts(Workspace(spark, folder).resolved).filter(
        "text != ''"
    )
    return query_texts.withColumnRenamed("text", "query_text")


def pair_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF weights for each report and its company query, fitted separately on each pair."""
    data = Workspace(spark, folder)
    return scoring.compute_pair_tfidf(
        _read_report_texts(data), data.resolved, data.lexicon
    )


def keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    """List each run's company keywords and flag those that appear in its report."""
    data = Workspace(spark, folder)
    return scoring.match_keywords(_read_report_texts(data), data.resolved)


def score_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Score each stored report on length, readability, relevance to its companies and keyword matches."""
    data = Workspace(spark, folder)
    return _compute_scores(data, _read_report_texts(data), data.resolved).select(
        "run_id", *SCORE_COLUMNS, "keywords"
    )


def report_similarity_to_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each report's similarity to the previous report from the same desk."""
    data = Workspace(spark, folder)
    return scoring.compute_similarity_to_previous(
        _read_report_texts(data), data.runs, data.lexicon
    )


def append_run_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score the issued reports of runs not yet in the history, append the scores and return the full history."""
    data = Workspace(spark, folder, output)
    input_history = data.read("run_history")
    history = read_history(data.warehouse, input_history)
    scores = _compute_scores(
        data,
        filter_unrecorded_runs(_read_report_texts(data), history),
        filter_unrecorded_runs(data.resolved, history),
    )
    append_history(scores, data.warehouse, input_history)
    return read_history(data.warehouse, input_history)


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recent run history records."""
    return monitoring.get_recent_runs(Workspace(spark, folder).read("run_history"))


def run_history_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly trends in report length, readability and relevance for each input feed."""
    return monitoring.compute_history_trends(
        Workspace(spark, folder).read("run_history")
    )


def _read_report_texts(data: Workspace) -> DataFrame:
    return get_readable_texts(data.read_spread("report_documents"))


def _compute_scores(
    data: Workspace, reports: DataFrame, resolved_signals: DataFrame
) -> DataFrame:
    resolved_signals = stage(resolved_signals.select(*scoring.QUERY_COLUMNS))
    return scoring.score_documents(
        reports, data.selection.completed, resolved_signals, data.lexicon
    )
