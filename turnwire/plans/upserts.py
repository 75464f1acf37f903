"""Incremental table upserts. Results are idempotent and independent of batch boundaries and order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import run_concurrently
from turnwire.operators.corpus import flatten_articles
from turnwire.operators.digests import digest_file_name
from turnwire.operators.ordering import first_per_key
from turnwire.operators.signal_history import filter_dated_signals, newest_signals
from turnwire.sinks import catalog
from turnwire.sinks.warehouse import Warehouse


def split_by_time(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a DataFrame into ``num_batches`` equal time ranges, oldest first, that together cover all its rows."""
    min_ts, max_ts = df.agg(F.min(timestamp_col), F.max(timestamp_col)).first()
    if min_ts is None:
        return [df]
    boundaries = [
        f"{timestamp_col} >= timestamp_ntz'{min_ts + (max_ts - min_ts) * i / num_batches}'"
        for i in range(1, num_batches)
    ]
    return [
        df.filter(f"{start} AND NOT {end}")
        for start, end in zip(["true", *boundaries], [*boundaries, "false"])
    ]


def upsert_current_signals(
    runs: DataFrame, signals: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert a batch of runs into the table holding the latest signal per symbol."""
    warehouse.merge(
        catalog.CURRENT_SIGNALS, filter_dated_signals(runs, signals), newest_signals
    )


def upsert_articles(feed: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a batch of crawled articles by URL and quarantine those missing a URL or publication date."""
    rejection_reason = F.expr(
        "CASE WHEN nvl(url, '') = '' THEN 'no_url' WHEN published_date IS NULL THEN 'no_date' END"
    )
    checked_articles = flatten_articles(feed).withColumn("reason", rejection_reason)
    valid_articles = checked_articles.filter("reason IS NULL").withColumn(
        "first_fetched_at", F.col("fetched_at")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.merge(
            catalog.ARTICLE_STORE, valid_articles, _get_latest_revisions
        ),
        lambda: warehouse.update(
            catalog.QUARANTINED_ARTICLES,
            checked_articles.filter("reason IS NOT NULL").distinct(),
        ),
    )


def _get_latest_revisions(articles: DataFrame) -> DataFrame:
    revision_struct = (
        "(fetched_at, article_id, published_date, source_name, lang, title, body)"
    )
    latest = articles.groupBy("url").agg(
        F.expr(f"max_by({revision_struct}, (fetched_at, article_id)) AS revision"),
        F.expr("min(first_fetched_at) AS first_fetched_at"),
    )
    return latest.select("url", "first_fetched_at", "revision.*")


def publish_daily_digests(
    digest_files: DataFrame,
    run_digests: DataFrame,
    runs: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Upsert the latest run's digest per desk and day, falling back to ``digest_files`` for days without a run."""
    key_columns = ["desk", "digest_date"]
    latest_files = first_per_key(
        digest_files.filter("digest_date IS NOT NULL"),
        key_columns,
        [F.desc("modified_at"), F.desc("file_id")],
    )
    desk_digests = run_digests.join(
        runs.select("run_id", "desk", "started_at"), "run_id"
    )
    candidates = desk_digests.selectExpr(
        "desk", "run_date AS digest_date", "digest", "run_id", "started_at"
    ).unionByName(
        warehouse.missing(catalog.DAILY_DIGESTS, latest_files).select(
            *key_columns, "digest"
        ),
        allowMissingColumns=True,
    )
    warehouse.merge(
        catalog.DAILY_DIGESTS,
        candidates.withColumn("file_name", digest_file_name("digest_date")),
        lambda df: first_per_key(
            df, key_columns, [F.desc_nulls_last("started_at"), F.desc("run_id")]
        ),
    )
