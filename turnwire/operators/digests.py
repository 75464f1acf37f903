"""Build each run's news digest: a dated text document with one section per selected signal."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnwire.functions.text import fill_template, concat_ordered

# Digest format templates.
_FILE_NAME_TEMPLATE = "NewsSummary-%s.txt"
_HEADING_TEMPLATE = "News Summary generated on %s\n" + "=" * 50 + "\n\n"
_FOUND_TEMPLATE = "\n## News for %s (%s)\n%s"
_NO_NEWS_TEMPLATE = "\n## No news found for %s (%s)\n"
_ERROR_TEMPLATE = "\nError fetching news for %s: %s\n"
_ARTICLE_TEMPLATE = "- **%s** (%s) - %s\n  %s\n"


def digest_file_name(date_column: str) -> Column:
    """Return the digest file name for a date."""
    return fill_template(_FILE_NAME_TEMPLATE, F.expr(f"string({date_column})"))


def digest_line(hit: Column) -> Column:
    """Format one article as a digest entry."""
    placeholder = F.lit("None")
    return fill_template(
        _ARTICLE_TEMPLATE,
        *[
            F.coalesce(hit[field], placeholder)
            for field in ("title", "source_name", "published", "url")
        ],
    )


def with_corpus_search_results(signals: DataFrame) -> DataFrame:
    """Convert each signal's ``top_articles`` from the corpus to the schema of the remote search results."""
    hits_sql = """transform(top_articles, hit -> struct(
        hit.title AS title, hit.source_name AS source_name, string(hit.published_date) AS published, hit.url AS url))"""
    return signals.selectExpr(
        "* EXCEPT (top_articles)",
        "term AS search_query",
        "'name' AS origin",
        f"{hits_sql} AS hits",
        "if(size(top_articles) > 0, 'found', 'no_news') AS status",
        "string(NULL) AS message",
    )


def build_news_digests(runs: DataFrame, search_results: DataFrame) -> DataFrame:
    """Build one digest per run from its selected signals' ``search_query``, ``status``, ``hits`` and ``message``."""
    sections = search_results.groupBy("run_id").agg(
        concat_ordered(_format_section(), "pos").alias("sections")
    )
    return (
        runs.selectExpr("run_id", "date(started_at) AS run_date")
        .join(sections, "run_id", "left")
        .select(
            "run_id",
            "run_date",
            digest_file_name("run_date").alias("file_name"),
            F.concat_ws(
                "",
                fill_template(_HEADING_TEMPLATE, F.expr("string(run_date)")),
                "sections",
            ).alias("digest"),
        )
    )


def take_leading_sections(search_results: DataFrame, max_chars: int) -> DataFrame:
    """Keep enough of each run's leading signals for the digest to exceed ``max_chars`` whenever the full digest would."""
    min_section_length = min(
        len(template.replace("%s", ""))
        for template in (_FOUND_TEMPLATE, _NO_NEWS_TEMPLATE, _ERROR_TEMPLATE)
    )
    return search_results.filter(f"pos <= {max_chars // min_section_length + 1}")


def count_articles_within_limit(search_results: DataFrame, max_chars: int) -> DataFrame:
    """Count the entries that end within ``max_chars``, for each ``run_id`` and ``pos`` from `take_leading_sections`."""
    cumulative_window = (
        Window.partitionBy("run_id")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lengths = take_leading_sections(search_results, max_chars).select(
        "run_id",
        "pos",
        F.length(_format_section()).alias("section"),
        F.transform("hits", lambda hit: F.length(digest_line(hit))).alias("entries"),
    )
    # Entries come last in a section, so drop them from the end until the digest fits within the limit.
    excess = (
        len(_HEADING_TEMPLATE % "yyyy-MM-dd")
        + F.sum("section").over(cumulative_window)
        - max_chars
    )
    dropped_count_sql = """aggregate(reverse(entries), (excess AS excess, 0 AS lost),
        (state, entry) -> (state.excess - entry AS excess, state.lost + int(state.excess > 0) AS lost)).lost"""
    return lengths.withColumn("excess", excess).selectExpr(
        "run_id", "pos", f"size(entries) - {dropped_count_sql} AS articles_sent"
    )


def _format_section() -> Column:
    symbol = F.expr("coalesce(symbol, 'Unknown')")
    term = F.expr("coalesce(search_query, 'None')")
    entries = F.array_join(F.transform("hits", digest_line), "")
    return (
        F.when(
            F.expr("status = 'found'"),
            fill_template(_FOUND_TEMPLATE, symbol, term, entries),
        )
        .when(
            F.expr("status = 'no_news'"), fill_template(_NO_NEWS_TEMPLATE, symbol, term)
        )
        .otherwise(fill_template(_ERROR_TEMPLATE, symbol, "message"))
    )
