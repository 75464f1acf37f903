"""Jobs that process workbook files from mailboxes and upload folders.

Each job assigns run IDs differently, so each needs its own warehouse.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import run_concurrently, semi_join, stage
from turnwire.functions.dates import format_iso_seconds
from turnwire.functions.text import concat_ordered
from turnwire.operators import rule_reports
from turnwire.operators.analyses import with_news_evidence
from turnwire.operators.digests import with_corpus_search_results
from turnwire.operators.monitoring import get_latest_workbooks
from turnwire.operators.news import DAYS_BACK, with_search_keys, with_top_articles
from turnwire.operators.reports import MARKDOWN_MAIL_BODY, build_report_mails
from turnwire.operators.selection import (
    DEFAULT_MODE,
    Selection,
    select_signals,
    with_mode,
)
from turnwire.operators.terms import with_company_name_query
from turnwire.plans import reporting
from turnwire.plans.history import assign_run_ids
from turnwire.plans.ingestion import (
    archive_files,
    read_attached_files,
    ingest_mail,
    quarantine_files,
)
from turnwire.plans.reporting import JobResult, ReportSetup
from turnwire.services.model import Model
from turnwire.services.news_search import NewsSearch
from turnwire.sinks import catalog
from turnwire.sinks.warehouse import Warehouse
from turnwire.sources.folders import filter_pending_workbooks
from turnwire.sources.lexicon import Lexicon
from turnwire.sources.mail import SUBJECT_TERM
from turnwire.sources.workbooks import DecodedWorkbooks, read_workbooks


@dataclass(frozen=True)
class Scope:
    """Signal selection options and news look-back window for a workbook's report."""

    mode: str = DEFAULT_MODE
    row_limit: int | None = None
    days_back: int = DAYS_BACK

    def __post_init__(self) -> None:
        if min(self.days_back, self.row_limit or 0) < 0:
            raise ValueError("Neither the row limit nor the look-back may be negative.")


@dataclass(frozen=True)
class RemoteNews:
    """A remote news service, queried with terms from the ``lookup`` model, or with company names if none is set."""

    search: NewsSearch
    lookup: Model | None = None


# A report's news source: either a corpus of searchable articles or a remote service.
NewsSource = DataFrame | RemoteNews


def select_from_workbooks(
    workbooks: DecodedWorkbooks, scope: Scope = Scope()
) -> Selection:
    """Select signals, treating each workbook as a run started at its modification time. Runs of rejected files fail."""
    runs = workbooks.files.selectExpr(
        "file_id AS run_id",
        "desk",
        "file_name AS input_filename",
        "modified_at AS started_at",
        "headers",
        "reason",
    )
    signals = workbooks.signals.withColumnRenamed("file_id", "run_id").withColumn(
        "bad_date", F.lit(False)
    )
    selection = select_signals(with_mode(runs, scope.mode, scope.row_limit), signals)
    runs_with_status = selection.runs.withColumn(
        "status", F.coalesce("reason", "status")
    ).drop("reason")
    return replace(selection, runs=runs_with_status)


def report_uploads(
    files: DataFrame,
    news_source: NewsSource,
    setup: ReportSetup,
    archive_time: datetime,
    scope: Scope = Scope(),
    file_name: str | None = None,
    newest_only: bool = False,
) -> JobResult:
    """Generate reports for all pending workbooks, those named ``file_name``, or the latest one per desk.

    The file ID is used as the run ID. A workbook is archived once its report is written. Failed workbooks stay pending
    and are retried on the next call.
    """
    warehouse = setup.warehouse
    target_files = filter_pending_workbooks(files).withColumn(
        "run_id", F.col("file_id")
    )
    if file_name is not None:
        target_files = target_files.filter(F.col("file_name") == file_name)
    if newest_only:
        target_files = target_files.join(
            get_latest_workbooks(
                reporting.filter_unfinished_runs(target_files, warehouse)
            ),
            "file_id",
            "left_semi",
        )

    pending_files = reporting.filter_unfinished_runs(target_files, warehouse)
    batch_outcomes = warehouse.read(catalog.RUN_OUTCOMES).limit(0)
    if not pending_files.isEmpty():
        _, selection = _load_and_select(pending_files, scope, warehouse)
        batch_outcomes = _with_symbols(
            _generate_reports(selection, news_source, setup, scope), selection.rows
        )
        archive_files(
            _completed_file_ids(batch_outcomes), files, warehouse, archive_time
        )
        warehouse.update(catalog.RUN_OUTCOMES, batch_outcomes)
    return JobResult(
        warehouse.read(catalog.RUN_OUTCOMES).join(target_files, "run_id", "left_semi"),
        batch_outcomes,
    )


def accept_mail(
    messages: DataFrame, warehouse: Warehouse, subject_term: str = SUBJECT_TERM
) -> DataFrame:
    """Ingest workbooks from new messages, assign run IDs and return the accepted runs that have no outcome yet."""
    accepted = ingest_mail(messages, warehouse, subject_term).selectExpr(
        "message_id", "desk", "received_at started_at"
    )
    run_ids = assign_run_ids(
        accepted, catalog.MAIL_RUNS, ["started_at", "message_id"], warehouse
    )
    return stage(
        warehouse.missing(catalog.RUN_OUTCOMES, run_ids).join(accepted, "message_id")
    )


def report_mail(
    runs: DataFrame,
    news_source: NewsSource,
    setup: ReportSetup,
    archive_time: datetime,
    scope: Scope = Scope(),
) -> JobResult:
    """Generate a report for each run from `accept_mail`, archive its workbook and queue the report for the recipients.

    Attachments are immutable, so failed ones are quarantined and not retried.
    """
    warehouse = setup.warehouse
    batch_outcomes = warehouse.read(catalog.RUN_OUTCOMES).limit(0)
    if not runs.isEmpty():
        files = read_attached_files(runs, warehouse)
        _, selection = _load_and_select(files.hint("rebalance"), scope, warehouse)
        batch_outcomes = _generate_reports(selection, news_source, setup, scope)
        report_files = batch_outcomes.filter("status = 'completed'").selectExpr(
            "run_id", "report_name AS file_name"
        )
        runs_with_recipients = batch_outcomes.withColumn(
            "recipients", setup.settings.recipients.scalar()
        )
        run_concurrently(
            warehouse.spark,
            lambda: archive_files(
                _completed_file_ids(batch_outcomes), files, warehouse, archive_time
            ),
            lambda: reporting.queue_mails(
                build_report_mails(
                    runs_with_recipients, report_files, MARKDOWN_MAIL_BODY
                ),
                warehouse,
            ),
        )
        warehouse.write(catalog.RUN_OUTCOMES, batch_outcomes)

    outcomes = (
        warehouse.read(catalog.RUN_OUTCOMES)
        .join(warehouse.read(catalog.MAIL_RUNS), "run_id")
        .join(
            warehouse.read(catalog.OUTBOX).select("run_id", "recipients"),
            "run_id",
            "left",
        )
    )
    return JobResult(outcomes, batch_outcomes)


def report_by_rules(
    files: DataFrame,
    messages: DataFrame,
    articles: DataFrame,
    lexicon: Lexicon,
    warehouse: Warehouse,
    scope: Scope = Scope(),
    subject_term: str = SUBJECT_TERM,
) -> JobResult:
    """Load each new uploaded or emailed workbook as a run with its signal rows, and write its rule-based report.

    The resulting ``signal_runs`` and ``signal_rows`` warehouse tables can replace the input tables in any query.
    """
    uploads = filter_pending_workbooks(files)
    inputs = uploads.selectExpr(
        "'upload' AS origin", "string(file_id) AS input_id", "modified_at"
    ).union(
        ingest_mail(messages, warehouse, subject_term).selectExpr(
            "'mail'", "message_id", "received_at"
        )
    )
    run_ids = assign_run_ids(
        inputs, catalog.WORKBOOK_RUNS, ["modified_at", "origin", "input_id"], warehouse
    )
    pending_runs = stage(warehouse.missing(catalog.RULE_SUMMARIES, run_ids))
    batch_outcomes = warehouse.read(catalog.RULE_SUMMARIES).limit(0)
    if not pending_runs.isEmpty():
        workbooks, selection = _load_and_select(
            _get_run_files(pending_runs, uploads, warehouse), scope, warehouse
        )
        loaded_runs = selection.completed.withColumn(
            "recipients", F.lit(None).cast("string")
        )
        signal_rows = workbooks.signals.withColumn(
            "reversal_date", format_iso_seconds("reversal_date")
        )
        evidence = with_news_evidence(
            selection.rows, articles, lexicon, scope.days_back
        )
        summaries, _ = run_concurrently(
            warehouse.spark,
            lambda: reporting.write_rule_reports(selection, evidence, warehouse),
            lambda: warehouse.write_new(
                catalog.SIGNAL_ROWS, signal_rows.withColumnRenamed("file_id", "run_id")
            ),
        )
        warehouse.write_new(catalog.SIGNAL_RUNS, loaded_runs)
        outcomes = selection.runs.selectExpr(
            "run_id",
            "desk",
            "input_filename AS file_name",
            "if(status = 'ok', 'completed', 'failed') AS status",
        ).join(
            summaries.select("run_id", "loaded_rows", *rule_reports.SUMMARY_COLUMNS),
            "run_id",
            "left",
        )
        batch_outcomes = warehouse.keep(catalog.RULE_SUMMARIES, outcomes)
    return JobResult(
        run_ids.join(warehouse.read(catalog.RULE_SUMMARIES), "run_id"), batch_outcomes
    )


def _get_run_files(
    runs: DataFrame, uploads: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Look up each run's workbook by ``origin`` and ``input_id``, using the ``run_id`` as its ``file_id``."""
    upload_runs = runs.filter("origin = 'upload'").selectExpr(
        "try_cast(input_id AS bigint) AS file_id", "run_id"
    )
    mail_runs = runs.filter("origin = 'mail'").selectExpr(
        "input_id AS message_id", "run_id"
    )
    matched_uploads = semi_join(uploads, upload_runs, ["file_id"]).join(
        upload_runs, "file_id"
    )
    rekeyed_uploads = matched_uploads.drop("file_id").withColumnRenamed(
        "run_id", "file_id"
    )
    return rekeyed_uploads.unionByName(read_attached_files(mail_runs, warehouse)).hint(
        "rebalance"
    )


def _load_and_select(
    files: DataFrame, scope: Scope, warehouse: Warehouse
) -> tuple[DecodedWorkbooks, Selection]:
    workbooks = read_workbooks(files)
    selection, _ = run_concurrently(
        warehouse.spark,
        lambda: select_from_workbooks(workbooks, scope),
        lambda: quarantine_files(workbooks.rejected, files, warehouse),
    )
    return workbooks, selection


def _generate_reports(
    selection: Selection, news_source: NewsSource, setup: ReportSetup, scope: Scope
) -> DataFrame:
    if isinstance(news_source, RemoteNews):
        signals = stage(selection.rows)
        warehouse = setup.warehouse
        signals_with_terms = (
            reporting.fetch_search_terms(signals, news_source.lookup, warehouse)
            if news_source.lookup
            else with_company_name_query(signals)
        )
        signals_with_news = reporting.fetch_articles(
            stage(signals_with_terms), news_source.search, warehouse, scope.days_back
        )
    else:
        signals_with_keys = with_search_keys(selection.rows, setup.lexicon)
        signals_with_news = with_corpus_search_results(
            with_top_articles(signals_with_keys, news_source, days_back=scope.days_back)
        )
    return reporting.report_and_score(selection, signals_with_news, setup)


def _with_symbols(outcomes: DataFrame, selected_signals: DataFrame) -> DataFrame:
    """Add each completed run's selected symbols as a comma-separated list, for display to the report's requester."""
    symbols = concat_ordered(F.expr("coalesce(symbol, 'Unknown')"), "pos", ",")
    joined = outcomes.drop("symbols").join(
        selected_signals.groupBy("run_id").agg(symbols.alias("symbols")),
        "run_id",
        "left",
    )
    return joined.withColumn(
        "symbols",
        F.expr("CASE WHEN status = 'completed' THEN coalesce(symbols, '') END"),
    )


def _completed_file_ids(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("status = 'completed'").selectExpr("run_id AS file_id")
