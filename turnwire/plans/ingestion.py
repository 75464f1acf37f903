"""Ingestion of mail attachments and workbooks, and archiving of processed workbooks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import run_concurrently, semi_join
from turnwire.sinks import catalog
from turnwire.sinks.warehouse import Warehouse
from turnwire.sources.folders import filter_pending_workbooks
from turnwire.sources.mail import SUBJECT_TERM, IS_UNUSABLE, classify_messages
from turnwire.sources.workbooks import DecodedWorkbooks, read_workbooks


def ingest_mail(
    messages: DataFrame, warehouse: Warehouse, subject_term: str = SUBJECT_TERM
) -> DataFrame:
    """Store the workbook from each new accepted message, and return all stored attachments.

    Attachments are stored as rows, so a sender-supplied file name is never used as a path. A single write both stores
    a message's workbook and marks the message as consumed.
    """
    classified = classify_messages(
        warehouse.missing(catalog.CONSUMED_MESSAGES, messages), subject_term
    )
    warehouse.write(
        catalog.CONSUMED_MESSAGES,
        classified.withColumn("sha256", F.sha2("file_bytes", 256)),
    )
    consumed = warehouse.read(catalog.CONSUMED_MESSAGES)
    warehouse.write_new(catalog.QUARANTINED_MESSAGES, consumed.filter(IS_UNUSABLE))
    return consumed.filter("status = 'accepted'").drop("status", "raw_message")


def read_attached_files(runs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Read the stored attachment for each run's ``message_id`` as a pending file, using ``run_id`` as the file ID."""
    # Force a sort-merge join: duplicate workbooks compress so well that Spark would broadcast any number of them.
    run_ids = runs.select("message_id", "run_id").hint("merge")
    attachments = warehouse.pick(catalog.CONSUMED_MESSAGES, runs).join(
        run_ids, "message_id"
    )
    return attachments.selectExpr(
        "run_id AS file_id",
        "desk",
        "'uploads' AS folder",
        "file_name",
        "received_at AS modified_at",
        "file_bytes",
    )


def load_workbooks(files: DataFrame, warehouse: Warehouse) -> DecodedWorkbooks:
    """Store the rows and headers of pending workbooks and quarantine the rejected ones."""
    pending_files = filter_pending_workbooks(files)
    workbooks = read_workbooks(pending_files)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.update(
            catalog.WORKBOOK_SIGNALS, workbooks.signals, among=workbooks.files
        ),
        lambda: quarantine_files(workbooks.rejected, pending_files, warehouse),
    )
    warehouse.update(catalog.WORKBOOKS, workbooks.files)
    return workbooks


def read_loaded_signals(warehouse: Warehouse) -> DataFrame:
    """Read the rows from each workbook's latest load. Workbooks that were empty or rejected in that load have none."""
    return warehouse.read(catalog.WORKBOOK_SIGNALS)


def quarantine_files(
    rejected: DataFrame, files: DataFrame, warehouse: Warehouse
) -> None:
    """Copy the rejected ``files`` to quarantine with their ``reason`` and ``detail``, and remove the others from it."""
    rejected_files = semi_join(files, rejected, ["file_id"]).join(
        rejected.select("file_id", "reason", "detail"), "file_id"
    )
    warehouse.update(catalog.QUARANTINED_WORKBOOKS, rejected_files, among=files)


def record_uploads(workbooks: DecodedWorkbooks, warehouse: Warehouse) -> None:
    """Upsert each workbook into the upload ledger as ``completed`` or ``failed``."""
    status = F.expr("nvl2(reason, 'failed', 'completed')")
    warehouse.update(
        catalog.UPLOAD_LEDGER, workbooks.files.withColumn("status", status)
    )


def archive_files(
    processed: DataFrame, files: DataFrame, warehouse: Warehouse, archived_at: datetime
) -> None:
    """Copy the ``files`` whose ID is in ``processed`` to the archive.

    If the desk has already archived a file with the same name, the ``archived_at`` timestamp is inserted before the
    extension to avoid a name collision.
    """
    archived_files = files.filter("folder = 'completed'").unionByName(
        warehouse.read(catalog.ARCHIVE)
    )
    existing_names = (
        archived_files.select("desk", "file_name")
        .distinct()
        .withColumn("is_taken", F.lit(True))
    )
    timestamped_name = F.regexp_replace(
        "file_name", r"\.xlsx\z", f"_{archived_at:%Y%m%d%H%M%S}.xlsx"
    )
    files_to_archive = (
        semi_join(files, processed, ["file_id"])
        .join(existing_names, ["desk", "file_name"], "left")
        .withColumn(
            "file_name",
            F.when(F.col("is_taken"), timestamped_name).otherwise(F.col("file_name")),
        )
        .withColumn("folder", F.lit("completed"))
    )
    warehouse.write_new(catalog.ARCHIVE, files_to_archive)


def archive_uploads(
    files: DataFrame, warehouse: Warehouse, archived_at: datetime
) -> DataFrame:
    """Archive the pending workbooks that load successfully.

    Returns all files with their resulting folder and name, and a ``moved`` flag.
    """
    workbooks = read_workbooks(
        warehouse.missing(catalog.ARCHIVE, filter_pending_workbooks(files))
    )
    archive_files(workbooks.accepted, files, warehouse, archived_at)
    record_uploads(workbooks, warehouse)
    archived_names = warehouse.read(catalog.ARCHIVE).selectExpr(
        "file_id", "file_name AS archived_name"
    )
    return (
        files.join(archived_names, "file_id", "left")
        .withColumn("moved", F.expr("folder = 'uploads' AND archived_name IS NOT NULL"))
        .withColumn("folder", F.expr("if(moved, 'completed', folder)"))
        .withColumn("file_name", F.expr("if(moved, archived_name, file_name)"))
        .drop("archived_name")
    )
