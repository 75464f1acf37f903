"""Audit whether each selected symbol's news was included in the prompts and whether the responses mention the symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.execution import skew_aware_join
from turnwire.functions.text import LETTER_OR_NUMBER, find_all
from turnwire.operators.digests import count_articles_within_limit
from turnwire.operators.phrases import find_candidates_within_runs
from turnwire.sources.settings import MAX_CONTEXT_CHARS


def compute_answer_coverage(
    search_results: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count the articles found, articles sent in prompts, and responses mentioning the symbol, per run and symbol.

    Article counts come from the symbol's first row in the run.
    """
    symbols = (
        search_results.filter("symbol != ''")
        .groupBy("run_id", "symbol")
        .agg(F.expr("min(pos) AS pos"), F.expr("min_by(size(hits), pos) AS articles"))
    )
    ok_responses = responses.filter("status = 'ok'")
    answered_runs = (
        ok_responses.select("run_id").distinct().withColumn("has_answer", F.lit(True))
    )
    with_mentions = symbols.join(
        _count_symbol_mentions(ok_responses, symbols), ["run_id", "symbol"], "left"
    )
    coverage_sql = """CASE WHEN has_answer IS NULL THEN 'unanswered' WHEN naming_answers = 0 THEN 'omitted'
        WHEN articles_sent = 0 THEN 'without_news' ELSE 'with_news' END AS coverage"""
    return (
        skew_aware_join(with_mentions, answered_runs, ["run_id"], "left")
        .join(
            count_articles_within_limit(search_results, MAX_CONTEXT_CHARS),
            ["run_id", "pos"],
            "left",
        )
        .fillna(0, ["articles_sent", "naming_answers"])
        .selectExpr(
            "run_id",
            "symbol",
            "pos",
            "articles",
            "articles_sent",
            "naming_answers",
            coverage_sql,
        )
    )


def _count_symbol_mentions(responses: DataFrame, symbols: DataFrame) -> DataFrame:
    """Count each run's responses that contain a symbol (which may be any string) with no adjacent letter or number."""

    def tokenize(column: str) -> Column:
        return find_all(column, f"[{LETTER_OR_NUMBER}]++|[^{LETTER_OR_NUMBER}]")

    texts = responses.withColumn("words", tokenize("response"))
    phrases = symbols.withColumn("words", tokenize("symbol"))
    return (
        find_candidates_within_runs(texts, phrases, ["prompt_no"])
        .filter(~F.concat_ws("", "before", "after").rlike(f"[{LETTER_OR_NUMBER}]"))
        .groupBy("run_id", F.col("term").alias("symbol"))
        .agg(F.expr("bigint(size(collect_set(prompt_no))) AS naming_answers"))
    )
