"""Streaming jobs for mail, uploads and issued reports. Each input is processed once."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnwire.execution import run_concurrently, repartition_small_scan, stage
from turnwire.operators.scoring import QUERY_COLUMNS, score_documents
from turnwire.plans.ingestion import load_workbooks, record_uploads
from turnwire.plans.reporting import ReportSetup
from turnwire.plans.workbook_jobs import (
    NewsSource,
    Scope,
    accept_mail,
    report_mail,
    select_from_workbooks,
)
from turnwire.sinks import catalog
from turnwire.sinks.warehouse import Warehouse
from turnwire.sources.documents import build_document_texts, get_readable_texts
from turnwire.sources.lexicon import Lexicon
from turnwire.sources.mail import SUBJECT_TERM, classify_messages
from turnwire.sources.workbooks import read_workbooks
from turnwire.streaming.runner import start_stream


def start_mailbox_stream(
    messages: DataFrame, warehouse: Warehouse, poll_interval: str | None = None
) -> StreamingQuery:
    """Write the latest signals from each accepted message, then record the message in the mail ledger."""

    def process_batch(batch: DataFrame) -> None:
        classified = stage(
            classify_messages(
                warehouse.missing(
                    catalog.MAIL_LEDGER, repartition_small_scan(batch, "message_id")
                )
            )
        )
        files = classified.filter("status = 'accepted'").selectExpr(
            "message_id AS file_id",
            "desk",
            "file_name",
            "received_at AS modified_at",
            "file_bytes",
        )
        selection = select_from_workbooks(read_workbooks(files))
        signals = warehouse.keep(
            catalog.MAIL_SIGNALS,
            selection.rows.withColumnRenamed("run_id", "message_id"),
        )
        warehouse.write(
            catalog.MAIL_LEDGER,
            _build_mail_ledger(classified, selection.completed, signals),
        )

    return start_stream(messages, process_batch, warehouse, "mailbox", poll_interval)


def _build_mail_ledger(
    classified: DataFrame, completed_runs: DataFrame, signals: DataFrame
) -> DataFrame:
    loaded_messages = completed_runs.selectExpr(
        "run_id AS message_id", "latest_date", "true AS is_loaded"
    )
    status = """CASE WHEN is_loaded THEN 'completed' WHEN status IN ('accepted', 'unparsable') THEN 'failed'
        WHEN status = 'undecodable' THEN status ELSE 'skipped' END"""
    return (
        classified.join(loaded_messages, "message_id", "left")
        .join(signals.groupBy("message_id").count(), "message_id", "left")
        .withColumns(
            {
                "status": F.expr(status),
                "selected_rows": F.expr("CASE WHEN is_loaded THEN nvl(count, 0) END"),
            }
        )
    )


def start_mailbox_reports_stream(
    messages: DataFrame,
    get_news_source: Callable[[], NewsSource],
    setup: ReportSetup,
    poll_interval: str | None = None,
    subject_term: str = SUBJECT_TERM,
    scope: Scope = Scope(),
) -> StreamingQuery:
    """Run the full mailbox job on incoming mail.

    ``get_news_source`` is called for each micro-batch to pick up the latest corpus.
    """

    def process_batch(batch: DataFrame) -> None:
        runs = accept_mail(
            repartition_small_scan(batch, "message_id"), setup.warehouse, subject_term
        )
        report_mail(runs, get_news_source(), setup, datetime.now(), scope)

    return start_stream(
        messages, process_batch, setup.warehouse, "mailbox_reports", poll_interval
    )


def start_uploads_stream(
    files: DataFrame, warehouse: Warehouse, poll_interval: str | None = None
) -> StreamingQuery:
    """Load each new workbook in an upload folder, then record it in the upload ledger."""

    def process_batch(batch: DataFrame) -> None:
        new_files = warehouse.missing(
            catalog.UPLOAD_LEDGER, repartition_small_scan(batch, "file_id")
        )
        record_uploads(load_workbooks(new_files, warehouse), warehouse)

    return start_stream(files, process_batch, warehouse, "uploads", poll_interval)


def start_report_scores_stream(
    documents: DataFrame,
    runs: DataFrame,
    resolved_signals: DataFrame,
    lexicon: Lexicon,
    warehouse: Warehouse,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Score each run's document once against its resolved signals, and quarantine unreadable documents."""
    resolved_signals = stage(
        warehouse.missing(catalog.REPORT_SCORES, resolved_signals).select(
            *QUERY_COLUMNS
        )
    )

    def process_batch(batch: DataFrame) -> None:
        texts = warehouse.missing(
            catalog.REPORT_SCORES,
            get_readable_texts(repartition_small_scan(batch, "run_id")),
        )
        scores = score_documents(
            texts,
            runs,
            stage(resolved_signals.join(texts, "run_id", "left_semi")),
            lexicon,
        )
        unreadable = build_document_texts(batch).filter("status = 'error'")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.write(catalog.REPORT_SCORES, scores),
            lambda: warehouse.update(
                catalog.UNREADABLE_DOCUMENTS, unreadable, among=batch
            ),
        )

    return start_stream(
        documents, process_batch, warehouse, "report_scores", poll_interval
    )
