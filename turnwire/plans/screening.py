"""Jobs that validate raw input and quarantine invalid records so that nothing is dropped silently.

Quarantined records are released once their input has been corrected.
"""

from pyspark.sql import DataFrame

from turnwire.execution import run_concurrently, stage
from turnwire.operators import profiling, search, selection, terms
from turnwire.plans.ingestion import quarantine_files
from turnwire.sinks import catalog
from turnwire.sinks.warehouse import Warehouse
from turnwire.sources import settings
from turnwire.sources.folders import filter_pending_workbooks
from turnwire.sources.mail import IS_UNUSABLE, decode_messages, explode_mime_parts
from turnwire.sources.workbooks import read_sheets


def select_signals(
    runs: DataFrame, signals: DataFrame, warehouse: Warehouse
) -> selection.Selection:
    """Select each run's signals and record failed runs with their failure reason."""
    result = selection.select_signals(runs, signals)
    warehouse.update(catalog.FAILED_RUNS, result.failed, among=result.runs)
    return result


def validate_runs(
    runs: DataFrame, signals: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Validate each run's input and record the rows with invalid dates."""
    warehouse.update(catalog.BAD_DATE_ROWS, signals.filter("bad_date"), among=runs)
    return selection.validate_runs(runs, signals)


def parse_lookup_replies(replies: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse search terms from valid replies and quarantine invalid replies with their raw text."""
    warehouse.update(
        catalog.INVALID_REPLIES,
        terms.validate_lookup_replies(replies).filter("NOT is_valid"),
        among=replies,
    )
    return terms.parse_lookup_replies(replies)


def scan_search_articles(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Extract articles from valid responses and quarantine responses whose body is not a JSON object."""
    parsed = search.parse_responses(responses)
    unreadable = parsed.filter("error_message IS NULL AND NOT is_readable")
    warehouse.update(catalog.UNREADABLE_RESPONSES, unreadable, among=responses)
    return search.explode_search_articles(parsed)


def scan_watchlists(config_files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the entries of readable watchlists and record the unreadable files."""
    warehouse.update(
        catalog.UNREADABLE_WATCHLISTS,
        settings.unreadable_watchlists(config_files),
        among=config_files,
    )
    return settings.scan_watchlists(config_files)


def scan_mail_parts(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the MIME parts of all messages and quarantine messages that cannot be decoded."""
    decoded = stage(decode_messages(messages))
    warehouse.update(
        catalog.QUARANTINED_MESSAGES, decoded.filter(IS_UNUSABLE), among=decoded
    )
    return explode_mime_parts(decoded)


def profile_workbooks(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Profile the columns of pending workbooks, write a preview of each and quarantine the unreadable ones."""
    pending_files = filter_pending_workbooks(files)
    sheets = stage(read_sheets(pending_files))
    readable_sheets = profiling.filter_readable_sheets(sheets)
    errors = sheets.filter("error IS NOT NULL").selectExpr(
        "file_id", "'unreadable' AS reason", "error AS detail"
    )
    # Profiling does not validate dates, so it must not release files that were quarantined for invalid dates.
    bad_date_files = warehouse.read(catalog.QUARANTINED_WORKBOOKS).filter(
        "reason != 'unreadable'"
    )
    checked_files = pending_files.join(bad_date_files, "file_id", "left_anti")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.update(
            catalog.WORKBOOK_PREVIEWS,
            profiling.preview_sheets(readable_sheets),
            among=pending_files,
        ),
        lambda: quarantine_files(errors, checked_files, warehouse),
    )
    return profiling.profile_columns(readable_sheets)
