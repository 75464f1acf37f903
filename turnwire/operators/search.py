"""Request planning and response parsing for the remote news search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import with_column_evaluated_once, skew_aware_join, stage
from turnwire.functions.json_text import from_json_sql, with_json_object
from turnwire.operators.digests import digest_line
from turnwire.operators.news import DAYS_BACK
from turnwire.operators.ordering import first_per_key, number_rows

DAILY_REQUEST_QUOTA = 100

# 2^13 registers keep the standard error of a distinct count near 1%.
_HLL_PRECISION_BITS = 13
_HIT_SCHEMA = "struct<title: string, source: struct<name: string>, publishedAt: string, url: string>"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response's JSON ``body`` into ``is_readable``, ``is_ok`` and ``hits``.

    ``is_readable`` is true if the call succeeded and the body is a single JSON object. ``is_ok`` also requires the
    status ``ok``. ``hits`` holds each article's title, source name, date and URL, and is empty unless ``is_ok``.
    """
    validated = with_json_object(
        responses, "CASE WHEN error_message IS NULL THEN body END", "_json"
    )
    parsed = with_column_evaluated_once(
        validated,
        "_answer",
        F.expr(from_json_sql("_json", f"status string, articles array<{_HIT_SCHEMA}>")),
    )
    # A single non-object entry fails parsing of the typed array, so fall back to parsing each entry separately.
    untyped_sql = from_json_sql("_json", "articles array<string>")
    entries_sql = f"coalesce(_answer.articles, transform({untyped_sql}.articles, entry -> {from_json_sql('entry', _HIT_SCHEMA)}))"
    hits_sql = f"""transform({entries_sql}, hit -> struct(
        hit.title AS title, hit.source.name AS source_name, left(hit.publishedAt, 10) AS published, hit.url AS url))"""
    status_sql = (
        f"coalesce(_answer.status, {from_json_sql('_json', 'status string')}.status)"
    )
    return (
        parsed.selectExpr(
            "*", "_json IS NOT NULL AS is_readable", f"{status_sql} <=> 'ok' AS is_ok"
        )
        .withColumn(
            "hits", F.expr(f"coalesce(CASE WHEN is_ok THEN {hits_sql} END, array())")
        )
        .drop("_json", "_answer")
    )


def explode_search_articles(parsed_responses: DataFrame) -> DataFrame:
    """Explode the output of `parse_responses` into one row per article, with its digest line."""
    # With a non-outer explode, Spark would infer a filter that parses every body a second time.
    articles = parsed_responses.selectExpr(
        "*", "posexplode_outer(hits) AS (index, hit)"
    ).filter("index IS NOT NULL")
    return articles.select(
        "response_id",
        F.expr("index + 1 AS article_no"),
        "run_id",
        "symbol",
        "hit.*",
        digest_line(F.col("hit")).alias("digest_line"),
    )


def build_search_requests(
    resolved_signals: DataFrame, days_back: int = DAYS_BACK
) -> DataFrame:
    """Build one request per run and symbol, using the first selected row's term and a lookback from the run date."""
    return first_per_key(
        resolved_signals.filter("symbol IS NOT NULL"), ["run_id", "symbol"], ["pos"]
    ).selectExpr(
        "run_id",
        "symbol",
        "search_query",
        f"date_sub(date(started_at), {days_back}) AS from_date",
        "date(started_at) AS to_date",
    )


def with_search_results(resolved_signals: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each signal's search ``hits`` and a ``status`` of found, no_news, or error (with a ``message``)."""
    results = parse_responses(responses).selectExpr(
        "run_id",
        "symbol",
        "hits",
        "CASE WHEN NOT is_readable THEN coalesce(error_message, 'unreadable response') END AS message",
    )
    status = F.expr(
        "CASE WHEN message IS NOT NULL THEN 'error' WHEN size(hits) > 0 THEN 'found' ELSE 'no_news' END"
    )
    return (
        skew_aware_join(resolved_signals, results, ["run_id", "symbol"], "left")
        .withColumns(
            {
                "message": F.expr("nvl2(hits, message, 'no response')"),
                "hits": F.expr("nvl(hits, array())"),
            }
        )
        .withColumn("status", status)
    )


def plan_search_requests(
    resolved_signals: DataFrame, daily_quota: int = DAILY_REQUEST_QUOTA
) -> DataFrame:
    """Deduplicate searches per desk and day, number them by first use and flag those within the daily quota."""
    requests = (
        resolved_signals.filter("search_query != ''")
        .groupBy("desk", F.to_date("started_at").alias("to_date"), "search_query")
        .agg(
            F.expr("count(*) AS rows_served"),
            F.expr("count(DISTINCT run_id) AS runs_served"),
            F.expr("min((started_at, run_id, pos)) AS first_use"),
        )
    )
    return number_rows(
        requests, ["desk", "to_date"], ["first_use"], "request_no"
    ).selectExpr(
        "desk",
        "to_date",
        "search_query",
        f"date_sub(to_date, {DAYS_BACK}) AS from_date",
        "rows_served",
        "runs_served",
        "int(request_no) AS request_no",
        f"request_no <= {daily_quota} AS within_quota",
    )


def search_quota(
    responses: DataFrame, runs: DataFrame, daily_quota: int = DAILY_REQUEST_QUOTA
) -> DataFrame:
    """Count requests and errors per desk and day. ``responses`` may be a streaming DataFrame."""
    return (
        responses.join(runs.select("run_id", "desk"), "run_id", "left")
        .groupBy(
            F.expr("coalesce(desk, 'Unknown') AS desk"),
            F.expr("date(received_at) AS request_date"),
        )
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count(error_message) AS errors"),
            F.expr(
                "min(CASE WHEN error_message IS NOT NULL THEN received_at END) AS first_error_at"
            ),
            F.expr(f"count(*) > {daily_quota} AS over_quota"),
        )
    )


def count_repeated_search_hits(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Count, per run, the URLs its desk has already received and the titles duplicated within a response.

    A URL is new only in the first run that receives it, so counting first occurrences avoids a window that would be
    skewed by popular URLs.
    """
    response_hits = stage(
        parse_responses(responses)
        .selectExpr("run_id", "hits.url AS urls", "array_compact(hits.title) AS titles")
        .selectExpr(
            "run_id", "urls", "size(titles) - size(array_distinct(titles)) AS repeats"
        )
        .join(runs.select("run_id", "desk", "started_at"), "run_id")
    )
    totals = response_hits.groupBy("run_id", "desk").agg(
        F.expr("sum(size(urls)) AS hits"), F.expr("sum(repeats) AS repeated_titles")
    )
    run_urls = (
        response_hits.selectExpr("run_id", "desk", "started_at", "explode(urls) AS url")
        .dropna()
        .distinct()
    )
    first_occurrences = first_per_key(
        run_urls, ["desk", "url"], ["started_at", "run_id"]
    )
    return (
        totals.filter("hits > 0")
        .join(
            run_urls.groupBy("run_id").agg(F.expr("count(*) AS distinct_urls")),
            "run_id",
            "left",
        )
        .join(
            first_occurrences.groupBy("run_id").agg(F.expr("count(*) AS new_urls")),
            "run_id",
            "left",
        )
        .fillna(0, ["distinct_urls", "new_urls"])
        .withColumn("known_urls", F.expr("distinct_urls - new_urls"))
        .select(
            "run_id", "desk", "hits", "distinct_urls", "known_urls", "repeated_titles"
        )
    )


def approx_distinct_hits(responses: DataFrame) -> DataFrame:
    """Return each symbol's hit count and HyperLogLog estimates of its distinct URLs and outlets."""

    def approx_distinct_sql(column: str) -> str:
        # Hash the value first because the sketch ignores empty strings.
        return f"hll_sketch_estimate(hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_HLL_PRECISION_BITS}))"

    hits = explode_search_articles(
        parse_responses(responses.filter("symbol IS NOT NULL"))
    )
    return hits.groupBy("symbol").agg(
        F.expr("count(*) AS hits"),
        F.expr(f"{approx_distinct_sql('url')} AS distinct_urls"),
        F.expr(f"{approx_distinct_sql('source_name')} AS distinct_outlets"),
    )
