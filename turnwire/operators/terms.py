"""Resolution of news search terms from a model lookup or the company's legal name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import with_column_evaluated_once, skew_aware_join
from turnwire.functions.json_text import from_json_sql, with_json_object_array
from turnwire.functions.text import strip, words
from turnwire.operators.ordering import first_per_key
from turnwire.sources.lexicon import Lexicon


def with_name_term(companies: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``term``: the words of ``company_name`` without trailing legal suffixes, or null if it has no words."""
    tokenized = companies.withColumn("_words", words("company_name"))
    trimmed = lexicon.trim_listed(tokenized, "_words", "suffix", key="company_name")
    terms = with_column_evaluated_once(trimmed, "term", F.array_join("_words", " "))
    return terms.withColumn("term", F.expr("nullif(term, '')")).drop("_words")


def normalize_names(signals: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per distinct company name, with its search term."""
    return with_name_term(signals.select("company_name").dropna().distinct(), lexicon)


def distinct_company_terms(signals: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the distinct search terms for all companies in ``signals``."""
    return normalize_names(signals, lexicon).select("term").dropna().distinct()


def validate_lookup_replies(replies: DataFrame) -> DataFrame:
    """Add an ``is_valid`` flag to each lookup reply, and the parsed ``entries`` for valid replies.

    A reply is valid if, after removing code fences, it is a single JSON array in which every entry has a string or null
    for both ``Symbol`` and ``SearchQuery``. One malformed entry invalidates the whole reply, since the model's other
    entries cannot be trusted either.
    """
    stripped = with_column_evaluated_once(
        replies, "_unfenced", strip(F.expr("replace(replace(reply, '```json'), '```')"))
    )
    return with_json_object_array(
        stripped, "_unfenced", "_json", "Symbol", "SearchQuery"
    ).selectExpr(
        "* EXCEPT (_unfenced, _json)",
        "_json IS NOT NULL AS is_valid",
        f"{from_json_sql('_json', 'array<struct<Symbol: string, SearchQuery: string>>')} AS entries",
    )


def parse_lookup_replies(replies: DataFrame) -> DataFrame:
    """Parse valid replies into one row per run and symbol, keeping the last entry for duplicate symbols."""
    entries = (
        validate_lookup_replies(replies)
        .selectExpr("run_id", "posexplode_outer(entries) AS (index, entry)")
        .selectExpr(
            "run_id",
            "entry.Symbol AS symbol",
            "index + 1 AS entry_no",
            "entry.SearchQuery AS search_query",
        )
    )
    return first_per_key(
        entries.filter("symbol IS NOT NULL"), ["run_id", "symbol"], [F.desc("entry_no")]
    )


def resolve_search_terms(selected_signals: DataFrame, replies: DataFrame) -> DataFrame:
    """Add ``search_query`` and its ``origin``: the lookup entry if one exists (even if null), else the company name."""
    return (
        skew_aware_join(
            selected_signals,
            parse_lookup_replies(replies),
            ["run_id", "symbol"],
            "left",
        )
        .withColumns(
            {
                "search_query": F.expr(
                    "if(entry_no IS NULL, coalesce(company_name, ''), search_query)"
                ),
                "origin": F.expr("if(entry_no IS NULL, 'name', 'lookup')"),
            }
        )
        .drop("entry_no")
    )


def with_company_name_query(selected_signals: DataFrame) -> DataFrame:
    """Add the same columns as `resolve_search_terms`, always using the company name instead of a lookup."""
    return selected_signals.withColumns(
        {"search_query": F.expr("coalesce(company_name, '')"), "origin": F.lit("name")}
    )


def compute_search_term_consensus(replies: DataFrame) -> DataFrame:
    """Return each symbol's most frequently suggested search term, with vote counts and the agreement ratio."""
    votes = (
        parse_lookup_replies(replies)
        .filter("search_query != ''")
        .groupBy("symbol", "search_query")
        .count()
    )
    return votes.groupBy("symbol").agg(
        F.expr("min_by(search_query, (-count, search_query)) AS search_query"),
        F.expr("max(count) AS votes"),
        F.expr("sum(count) AS total_votes"),
        F.expr("count(*) AS variants"),
        F.expr("max(count) / sum(count) AS agreement"),
    )
