"""Queries over the signals of loaded runs and their search terms."""

from pyspark.sql import DataFrame, SparkSession

from turnwire.operators import companies, reports, selection, signal_history, terms
from turnwire.plans import reporting, screening, upserts
from turnwire.queries.wiring import Workspace
from turnwire.schemas import REPORT_COLUMNS
from turnwire.services.model import Model
from turnwire.sinks.catalog import CURRENT_SIGNALS
from turnwire.sources.settings import scan_watchlists

# Maximum number of signals included in a trial run's report.
TRIAL_ROW_LIMIT = 2

_SELECTED_COLUMNS = [
    "run_id",
    "row_no",
    "pos",
    *[column.name for column in REPORT_COLUMNS],
]


def parse_signal_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each signal's raw and parsed date, flagging invalid dates."""
    return Workspace(spark, folder).signals.select(
        "run_id", "row_no", "date_text", "reversal_date", "bad_date"
    )


def validate_runs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate each run before expensive steps: missing columns, invalid dates, latest date and its row count."""
    data = Workspace(spark, folder, output)
    return screening.validate_runs(data.runs, data.signals, data.warehouse).select(
        "run_id",
        "status",
        "loaded_rows",
        "null_dates",
        "bad_dates",
        "latest_date",
        "latest_rows",
        "repeated_symbols",
        "missing_headers",
    )


def select_signals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Select each run's signals according to its mode and row limit, returning the seven report columns."""
    data = Workspace(spark, folder, output)
    return screening.select_signals(
        data.runs, data.signals, data.warehouse
    ).rows.select(*_SELECTED_COLUMNS)


def latest_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return all signals on each run's latest date, ignoring its mode and row limit."""
    data = Workspace(spark, folder)
    validated_runs = selection.with_run_status(
        selection.with_mode(data.runs, selection.DEFAULT_MODE), data.signals
    )
    return selection.latest_signals(validated_runs, data.signals).select(
        "run_id", "row_no", "symbol", "reversal_date"
    )


def big_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest expected moves on each run's latest date, ignoring its mode and row limit."""
    data = Workspace(spark, folder)
    movers = selection.select_signals(
        selection.with_mode(data.runs, selection.BIG_MOVERS), data.signals
    )
    return movers.rows.select(
        "run_id", "row_no", "pos", "symbol", "expected_magnitude_pct"
    )


def limit_signals(
    spark: SparkSession, folder: str, row_limit: int = TRIAL_ROW_LIMIT
) -> DataFrame:
    """Preview a trial run of each workbook: the first ``row_limit`` signals on its latest date."""
    data = Workspace(spark, folder)
    runs = selection.with_mode(data.runs, selection.DEFAULT_MODE, row_limit)
    return selection.select_signals(runs, data.signals).rows.select(*_SELECTED_COLUMNS)


def signal_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Format each selected signal as the seven display strings used in the report table."""
    return reports.signal_listing(Workspace(spark, folder).selection.rows)


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize legal company names into search terms without calling a model."""
    data = Workspace(spark, folder)
    return terms.normalize_names(data.read("signal_rows"), data.lexicon)


def parse_lookup_replies(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the model's lookup replies into a table of search terms, rejecting malformed replies entirely."""
    data = Workspace(spark, folder, output)
    return screening.parse_lookup_replies(
        data.read_spread("lookup_replies"), data.warehouse
    )


def resolve_search_terms(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Resolve each selected signal's search term via ``model`` or recorded lookups, defaulting to the company name."""
    data = Workspace(spark, folder, output)
    resolved = (
        reporting.fetch_search_terms(
            data.selection.staged().rows, model, data.warehouse
        )
        if model
        else data.resolved
    )
    return resolved.select("run_id", "row_no", "symbol", "search_query", "origin")


def search_term_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequently suggested search term for each symbol."""
    return terms.compute_search_term_consensus(
        Workspace(spark, folder).read_spread("lookup_replies")
    )


def upsert_current_signals(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert all runs, in batches split by start time, into the table holding each symbol's latest signal."""
    data = Workspace(spark, folder, output)
    for runs in upserts.split_by_time(data.runs, "started_at", batches):
        upserts.upsert_current_signals(runs, data.signals, data.warehouse)
    return data.warehouse.read(CURRENT_SIGNALS).drop("started_at")


def watchlist_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watchlist's companies with their latest signal and the number of times they were selected."""
    data = Workspace(spark, folder)
    watchlists = scan_watchlists(data.read("config_files"))
    return signal_history.summarize_watchlist_signals(
        watchlists, data.selection.rows, data.current_signals
    )


def signal_changes_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Classify signals as new, dropped, flipped or kept relative to the desk's previous run."""
    return signal_history.classify_changes_between_runs(
        Workspace(spark, folder).selection
    )


def direction_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Group each symbol's history into streaks of consecutive signals with the same direction."""
    return signal_history.find_direction_streaks(Workspace(spark, folder).signals)


def sector_follow_through(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often the price moved in the signaled direction, by week, sector and direction."""
    return signal_history.compute_sector_follow_through(
        Workspace(spark, folder).signals
    )


def approx_sector_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles and outlier fences per sector over all signals, as a baseline for small workbooks."""
    return signal_history.approx_sector_fences(Workspace(spark, folder).signals)


def company_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols that belong to the same company across renames, ticker changes and share classes."""
    data = Workspace(spark, folder)
    return companies.build_identity_groups(data.read("signal_rows"), data.lexicon)
