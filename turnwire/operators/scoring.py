"""Text scoring: length, readability, and relevance to the selected companies."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.execution import (
    with_column_evaluated_once,
    limit_arrow_batch_size,
    skew_aware_join,
    stage,
)
from turnwire.functions.porter import stem_text
from turnwire.functions.text import SPACE, WORD_CHARACTER, find_all, letter_tokens
from turnwire.operators.ordering import with_previous_value
from turnwire.operators.phrases import find_candidates_within_runs
from turnwire.sources.lexicon import Lexicon

# Columns of the selected signals that scoring requires.
QUERY_COLUMNS = ("run_id", "pos", "search_query", "company_name", "symbol")

_VOWELS = "aeiouyAEIOUY"

# Smoothed inverse document frequency, 1 + ln(3 / (1 + df)), of a term that occurs in only one of two texts.
_UNSHARED_TERM_IDF = 1 + math.log(1.5)


def with_readability(texts: DataFrame) -> DataFrame:
    """Add word, sentence and syllable counts and the Flesch-Kincaid grade (Kincaid et al., 1975) for each ``text``.

    Each sequence of consecutive vowels counts as one syllable, as does a word with no vowels.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(F.expr("coalesce(text, '')"), F.lit(pattern)).cast(
            "bigint"
        )

    text_stats = texts.withColumns(
        {
            "word_count": count_matches(f"[^{SPACE}]+"),
            "sentence_count": F.greatest(
                count_matches(f"[.!?](?![^{SPACE}])"), F.lit(1)
            ),
            "syllable_count": count_matches(
                f"[{_VOWELS}]+|(?<![^{SPACE}])[^{_VOWELS}{SPACE}]++(?![^{SPACE}])"
            ),
        }
    )
    grade_sql = "0.39D * word_count / sentence_count + 11.8D * try_divide(syllable_count, word_count) - 15.59D"
    return text_stats.withColumn(
        "flesch_kincaid_grade", F.expr(f"coalesce({grade_sql}, 0D)")
    )


def with_tokens(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``tokens``: the lowercase, letters-only words of each ``text``, in order and with stop words removed."""
    return lexicon.drop_listed(
        texts.withColumn("tokens", letter_tokens("text")), "tokens", "stop"
    )


def with_stems(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Apply `with_tokens` and add ``stemmed_text``, the stemmed tokens joined with spaces."""
    cleaned = with_column_evaluated_once(
        with_tokens(texts, lexicon), "cleaned_text", F.array_join("tokens", " ")
    )
    return (
        limit_arrow_batch_size(cleaned)
        .withColumn("stemmed_text", stem_text("cleaned_text"))
        .drop("cleaned_text")
    )


def build_query_texts(resolved_signals: DataFrame) -> DataFrame:
    """Build each selected signal's part of its run's relevance query from its search term, company name and symbol."""
    return resolved_signals.selectExpr(
        "run_id",
        "pos",
        "array_join(array_remove(array(search_query, company_name, symbol), ''), ' ') AS text",
    )


def compute_pair_tfidf(
    reports: DataFrame, resolved_signals: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute stem counts and L2-normalized TF-IDF weights for each run's report and query, fitted per pair."""
    term_counts = stage(
        _count_report_and_query_terms(reports, resolved_signals, lexicon)
    )
    norms = _compute_pair_similarity(term_counts).filter(
        "first_length > 0 AND second_length > 0"
    )
    return skew_aware_join(term_counts, norms, ["run_id"]).selectExpr(
        "run_id",
        "term",
        "first_count AS report_count",
        "second_count AS query_count",
        "first_count * idf / first_length AS report_weight",
        "second_count * idf / second_length AS query_weight",
    )


def extract_keywords(resolved_signals: DataFrame) -> DataFrame:
    """Return each run's distinct lowercase keywords: search terms, company names, symbols and the words in them."""
    phrases = resolved_signals.selectExpr(
        "run_id",
        "explode(array(lower(search_query), lower(company_name), lower(symbol))) AS phrase",
    )
    keywords = F.array_append(find_all("phrase", f"[^{SPACE}]+"), F.col("phrase"))
    return (
        phrases.filter("phrase != ''")
        .select("run_id", F.explode(keywords).alias("keyword"))
        .distinct()
    )


def match_keywords(reports: DataFrame, resolved_signals: DataFrame) -> DataFrame:
    """For each run with a report, flag which keywords occur in the report with a word boundary at both ends.

    Text and keywords are tokenized at every word boundary, so each keyword can be matched as a token sequence. The cost
    then scales with the sum of the report length and the keyword count rather than their product.
    """
    word = f"[{WORD_CHARACTER}]++"
    non_word = f"[^{WORD_CHARACTER}]++"
    keywords = stage(
        extract_keywords(resolved_signals.join(reports, "run_id", "left_semi"))
    )
    phrases = keywords.select(
        "run_id", find_all("keyword", f"{word}|{non_word}").alias("words")
    )
    # Leading or trailing non-word text has no outer word boundary, so it becomes an empty token that never matches.
    tokens = F.regexp_extract_all(
        F.lower("text"), F.lit(rf"\A{non_word}|({word}|{non_word}(?!\z))|{non_word}"), 1
    )
    matches = find_candidates_within_runs(reports.withColumn("words", tokens), phrases)
    matched_keywords = (
        matches.selectExpr("run_id", "term AS keyword")
        .distinct()
        .withColumn("is_found", F.lit(True))
    )
    return keywords.join(matched_keywords, ["run_id", "keyword"], "left").fillna(
        False, ["is_found"]
    )


def score_reports(
    reports: DataFrame, resolved_signals: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Replace each run's report ``text`` with its four scores and its sorted ``keywords``.

    If the report or the query has no terms, both relevance scores are 0 and ``keywords`` is null.
    """
    relevance = _compute_pair_similarity(
        _count_report_and_query_terms(reports, resolved_signals, lexicon)
    ).select("run_id", "cosine")
    keyword_stats = (
        match_keywords(reports, resolved_signals)
        .groupBy("run_id")
        .agg(
            F.expr("count_if(is_found) AS found"),
            F.expr("sort_array(collect_list(keyword)) AS candidates"),
        )
    )
    return (
        with_readability(reports)
        .drop("text", "sentence_count", "syllable_count")
        .join(relevance, "run_id", "left")
        .join(keyword_stats, "run_id", "left")
        .selectExpr(
            "* EXCEPT (cosine, found, candidates)",
            "coalesce(cosine, 0D) AS cosine_relevance",
            "nvl2(cosine, found, 0) AS relevance_keywords_found",
            "nvl2(cosine, candidates, NULL) AS keywords",
        )
    )


def score_documents(
    texts: DataFrame, runs: DataFrame, resolved_signals: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Apply `score_reports` to the documents of ``runs`` and add the input and output file names.

    The document text is dropped before the join with ``runs``.
    """
    scores = score_reports(
        texts.withColumnRenamed("file_name", "output_filename"),
        resolved_signals,
        lexicon,
    )
    return scores.join(runs.select("run_id", "input_filename"), "run_id")


def compute_similarity_to_previous(
    reports: DataFrame, runs: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute the cosine similarity between each report and its desk's previous report, using unstemmed tokens."""
    desk_reports = reports.join(runs.select("run_id", "desk"), "run_id").select(
        "run_id", "desk", "created_at"
    )
    pairs = stage(
        with_previous_value(
            desk_reports,
            ["desk"],
            ["created_at", "run_id"],
            "run_id",
            "previous_run_id",
        )
    )
    # Each report is the first text in its own pair and the second text in the next report's pair.
    next_runs = pairs.selectExpr(
        "previous_run_id AS run_id", "run_id AS next_run_id"
    ).dropna()
    pair_tokens = (
        with_tokens(reports.join(next_runs, "run_id", "left"), lexicon)
        .selectExpr(
            "stack(2, run_id, true, next_run_id, false) AS (run_id, is_first)", "tokens"
        )
        .filter("run_id IS NOT NULL")
    )
    return pairs.join(
        _compute_pair_similarity(_count_pair_terms(pair_tokens)), "run_id", "left"
    ).selectExpr(
        "run_id",
        "desk",
        "previous_run_id",
        "nvl2(previous_run_id, coalesce(shared_terms, 0), NULL) AS shared_terms",
        "nvl2(previous_run_id, coalesce(cosine, 0D), NULL) AS similarity",
    )


def _count_report_and_query_terms(
    reports: DataFrame, resolved_signals: DataFrame, lexicon: Lexicon
) -> DataFrame:
    texts = reports.selectExpr("run_id", "text", "true AS is_first").unionByName(
        build_query_texts(resolved_signals).selectExpr(
            "run_id", "text", "false AS is_first"
        )
    )
    return _count_pair_terms(
        with_stems(texts, lexicon).withColumn("tokens", F.split("stemmed_text", " "))
    )


def _count_pair_terms(pair_tokens: DataFrame) -> DataFrame:
    """Count each term of two or more letters in a run's two texts. A text's ``tokens`` may span multiple rows."""
    return (
        pair_tokens.selectExpr("run_id", "is_first", "explode_outer(tokens) AS term")
        .filter("length(term) > 1")
        .groupBy("run_id", "term")
        .agg(
            F.expr("count_if(is_first) AS first_count"),
            F.expr("count_if(NOT is_first) AS second_count"),
        )
        .withColumn(
            "idf",
            F.expr(
                f"if(first_count > 0 AND second_count > 0, 1D, {_UNSHARED_TERM_IDF}D)"
            ),
        )
    )


def _compute_pair_similarity(term_counts: DataFrame) -> DataFrame:
    """Compute each run's TF-IDF vector norms, shared term count and cosine similarity (null if a vector is empty)."""
    totals = term_counts.groupBy("run_id").agg(
        F.expr("sqrt(sum(pow(first_count * idf, 2))) AS first_length"),
        F.expr("sqrt(sum(pow(second_count * idf, 2))) AS second_length"),
        F.expr("count_if(first_count > 0 AND second_count > 0) AS shared_terms"),
        F.expr("sum(first_count * second_count) AS product"),
    )
    # Cap the cosine at 1, which floating-point error could otherwise exceed for identical texts.
    return totals.withColumn(
        "cosine",
        F.expr("try_divide(product, greatest(first_length * second_length, product))"),
    )
