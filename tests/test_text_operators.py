"""Tests for word lists, phrase matching, scoring and Markdown parsing on small inputs with known results."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.builders import table, word_lists
from tests.support.compare import collect_records, rows
from turnwire.operators import markdown, scoring
from turnwire.operators.corpus import english_articles, news_sentiment
from turnwire.operators.news import match_news
from turnwire.operators.phrases import FILTER_SLOTS, find_candidate_phrases
from turnwire.operators.terms import with_name_term
from turnwire.sources.lexicon import Lexicon


@pytest.fixture(params=[1000, 2, 0], ids=["inline", "mixed", "joined"])
def lexicon(spark, request):
    return Lexicon(table(spark, "word_lists", word_lists()), inline_words=request.param)


def test_lexicon_filters_and_counts_listed_words(spark, lexicon):
    words = ["the", "lawsuit", "x", "strong", "lawsuit", "of"]
    unlisted_rows = [(3, ["x"]), (4, []), (5, None)]
    df = spark.createDataFrame(
        [(1, words), (2, words), *unlisted_rows], "id int, words array<string>"
    )
    assert rows(lexicon.drop_listed(df, "words", "stop")) == [
        (1, words[1:-1]),
        (2, words[1:-1]),
        *unlisted_rows,
    ]
    negative_df = lexicon.keep_listed(
        df.filter("id < 4"), "words", "negative", key="id"
    )
    assert rows(negative_df, "id", "words") == [
        (1, ["lawsuit"] * 2),
        (2, ["lawsuit"] * 2),
        (3, []),
    ]
    counts_df = lexicon.count_listed(
        df.filter("id < 5"), "words", ["positive", "negative", "company", "absent"]
    )
    assert rows(counts_df.drop("words")) == [
        (1, 1, 2, 2, 0),
        (2, 1, 2, 2, 0),
        (3, 0, 0, 0, 0),
        (4, 0, 0, 0, 0),
    ]


def test_name_term_strips_only_trailing_legal_suffixes(spark, lexicon):
    expected_terms = {
        "Kel-Varro Holdings, Ltd.": "kel varro",
        "Group Inc.": "group",
        "Co Op Bank": "co op bank",
    }
    expected_terms |= {"&": None, None: None}
    names_df = spark.createDataFrame(
        [(name,) for name in expected_terms], "company_name string"
    )
    assert dict(rows(with_name_term(names_df, lexicon))) == expected_terms


@pytest.mark.parametrize("slots", [1, 1 << 21])
def test_phrase_matching_equals_brute_force(spark, slots):
    rng = Random(5)
    texts = [rng.choices("abcd", k=rng.randint(0, 30)) for _ in range(60)] + [
        ["z"] * 200
    ]
    terms = {tuple(rng.choices("abce", k=rng.randint(1, 4))) for _ in range(40)} | {
        ("z",) * n for n in (1, 64, 130)
    }
    expected = [
        (article_id, " ".join(term), start)
        for article_id, words in enumerate(texts)
        for term in terms
        for start in range(len(words))
        if tuple(words[start : start + len(term)]) == term
    ]
    articles_df = spark.createDataFrame(
        list(enumerate(texts)), "article_id int, words array<string>"
    )
    terms_df = spark.createDataFrame(
        [(" ".join(term),) for term in terms], "term string"
    )
    phrases_df = terms_df.select(F.split("term", " ").alias("words"))
    matches_df = find_candidate_phrases(
        articles_df, phrases_df, ["article_id"], slots=slots
    ).join(terms_df, "term")
    assert rows(matches_df, "article_id", "term", "start") == sorted(expected)


def test_unused_large_word_list_adds_no_join_to_plan(spark):
    word_lists_df = table(spark, "word_lists", word_lists()).union(
        spark.range(50).selectExpr("'stop'", "string(id)")
    )
    sentiment_df = news_sentiment(
        english_articles(table(spark, "news_articles", [{"article_id": 1}])),
        Lexicon(word_lists_df, 20),
    )
    assert "Join" not in sentiment_df._jdf.queryExecution().executedPlan().toString()


def test_phrase_filter_false_positive_rate_is_low_at_five_million_term_load(spark):
    slots = 1 << 14
    phrases_df = spark.range(5_000_000 * slots // FILTER_SLOTS).selectExpr(
        "array('term' || id) AS words"
    )
    texts_df = spark.range(50_000).selectExpr("array('other' || id) AS words")
    assert (
        find_candidate_phrases(texts_df, phrases_df, [], slots).count() < 0.003 * 50_000
    )


def test_match_news_searches_full_text_within_eight_day_window(spark):
    articles = [
        *[
            {
                "article_id": day,
                "title": "Kel Varro",
                "published_at": f"2025-10-{day:02}",
            }
            for day in (2, 3, 10, 11)
        ],
        {"article_id": 20, "title": "Ends in Kel", "body": "Varro starts the body"},
        {
            "article_id": 21,
            "body": "kel filler " * 200_000 + "KEL-VARRO kel\xa0varro kel varros",
        },
    ]
    search_df = spark.sql("SELECT 'kel varro' AS term, date'2025-10-10' AS as_of")
    matches_df = match_news(
        english_articles(table(spark, "news_articles", articles)), search_df
    )
    assert rows(matches_df, "article_id", "mentions") == [(3, 1), (10, 1), (21, 2)]


def test_report_scores_match_known_values(spark, lexicon):
    texts = {
        1: "oil oil gold",
        2: "C rose",
        3: "Acme Inc. rose",
        4: "The cat sat on the mat.",
        5: "",
    }
    reports_df = spark.createDataFrame(list(texts.items()), "run_id int, text string")
    resolved_df = spark.createDataFrame(
        [
            (1, 1, "oil bank", None, None),
            (2, 1, None, None, "C"),
            (3, 1, "", "Acme Inc.", None),
        ],
        "run_id int, pos int, search_query string, company_name string, symbol string",
    )
    scores = {
        row["run_id"]: row
        for row in collect_records(
            scoring.score_reports(reports_df, resolved_df, lexicon)
        )
    }
    assert scores[1]["cosine_relevance"] == pytest.approx(0.474331, abs=1e-6)
    assert (
        scores[2]["cosine_relevance"],
        scores[2]["relevance_keywords_found"],
        scores[2]["keywords"],
    ) == (0, 0, None)
    assert (scores[3]["relevance_keywords_found"], scores[3]["keywords"]) == (
        1,
        ["acme", "acme inc.", "inc."],
    )
    assert (scores[4]["word_count"], scores[4]["flesch_kincaid_grade"]) == (
        6,
        pytest.approx(-1.45),
    )
    assert (scores[5]["word_count"], scores[5]["flesch_kincaid_grade"]) == (0, 0)


def test_keyword_boundaries_match_regex_word_boundaries(spark):
    rng = Random(6)
    texts = [
        "".join(rng.choices("ab_é\U00010428 .&", k=rng.randint(0, 12)))
        for _ in range(150)
    ]
    symbol_rows = [
        (run_id, text[start : start + 3])
        for run_id, text in enumerate(texts)
        for start in range(len(text))
    ]
    resolved_df = spark.createDataFrame(
        symbol_rows, "run_id int, symbol string"
    ).selectExpr(
        "*", "left(symbol, 1) AS search_query", "left(symbol, 2) AS company_name"
    )
    reports_df = spark.createDataFrame(
        list(enumerate(texts)), "run_id int, text string"
    )
    matches = rows(scoring.match_keywords(reports_df, resolved_df))
    assert {is_found for _, _, is_found in matches} == {True, False}
    for run_id, keyword, is_found in matches:
        assert is_found == bool(
            re.search(rf"\b{re.escape(keyword)}\b", texts[run_id])
        ), (texts[run_id], keyword)


def test_long_markdown_table_parses_as_single_block(spark):
    answer_df = spark.createDataFrame(
        [(1, "# T\n" + "| a || b |\n" * 50_000)], "id int, text string"
    )
    blocks_df = markdown.parse_markdown_blocks(answer_df, ["id"])
    assert rows(blocks_df, "block_no", "kind") == [
        (1, "heading1"),
        (2, "table"),
        (3, "blank"),
    ]
    cell_counts = Counter(
        rows(markdown.parse_table_cells(answer_df, ["id"]), "column_no", "cell_text")
    )
    assert cell_counts == {(1, "a"): 50_000, (2, "b"): 50_000}
