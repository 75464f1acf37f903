"""Queries over mail, workbook files, stored digests and settings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from turnwire.execution import stage
from turnwire.operators import monitoring, profiling
from turnwire.plans import ingestion, screening
from turnwire.queries.wiring import Workspace
from turnwire.sources import digest_files, settings
from turnwire.sources.folders import filter_pending_workbooks
from turnwire.sources.mail import classify_messages
from turnwire.sources.workbooks import read_sheets

# Default timestamp used to resolve file name collisions in the archive.
ARCHIVE_CLOCK = datetime(2025, 12, 1, 9)


def scan_mail_parts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Decode raw messages into one row per MIME part, including the subject."""
    workspace = Workspace(spark, folder, output)
    return screening.scan_mail_parts(
        workspace.read_spread("mail_messages"), workspace.warehouse
    )


def filter_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each message by whether a mailbox poll would accept it and, if not, which check it fails."""
    classified = classify_messages(
        Workspace(spark, folder).read_spread("mail_messages")
    )
    return classified.select("message_id", "desk", "status", "part_no", "file_name")


def ingest_mail_attachments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the first workbook attached to each unread message whose subject contains the subject term."""
    workspace = Workspace(spark, folder, output)
    return ingestion.ingest_mail(
        workspace.read_spread("mail_messages"), workspace.warehouse
    ).drop("received_at", "file_bytes")


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw value of every non-empty data cell in the readable uploads, across all columns."""
    sheets = stage(
        read_sheets(
            filter_pending_workbooks(
                Workspace(spark, folder).read_spread("stored_files")
            )
        )
    )
    return profiling.explode_sheet_cells(profiling.filter_readable_sheets(sheets))


def profile_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Profile the columns and value types of every uploaded workbook."""
    workspace = Workspace(spark, folder, output)
    return screening.profile_workbooks(
        workspace.read_spread("stored_files"), workspace.warehouse
    )


def load_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded workbooks into one typed signal table, quarantining invalid files."""
    workspace = Workspace(spark, folder, output)
    ingestion.load_workbooks(workspace.read_spread("stored_files"), workspace.warehouse)
    return ingestion.read_loaded_signals(workspace.warehouse)


def archive_uploads(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    clock: datetime = ARCHIVE_CLOCK,
) -> DataFrame:
    """Archive the workbooks that load successfully and return the updated listing of all files."""
    workspace = Workspace(spark, folder, output)
    listing = ingestion.archive_uploads(
        workspace.read_spread("stored_files"), workspace.warehouse, clock
    )
    size_expr = "bigint(length(file_bytes)) AS size_bytes"
    return listing.selectExpr(
        "file_id", "desk", "folder", "file_name", size_expr, "moved"
    )


def newest_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Find each desk's latest workbook, which is the default input for a manual run."""
    return monitoring.summarize_latest_uploads(
        Workspace(spark, folder).read("stored_files")
    )


def pending_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """List unarchived uploads and loaded runs that are missing from the run history."""
    workspace = Workspace(spark, folder)
    return monitoring.find_pending_inputs(
        workspace.read("stored_files"), workspace.runs, workspace.read("run_history")
    )


def scan_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full text of each stored news digest, repairing invalid UTF-8."""
    return digest_files.scan_digests(
        Workspace(spark, folder).read("stored_files")
    ).drop("modified_at")


def parse_digest_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the cited articles from the stored digests."""
    return digest_files.extract_cited_articles(scan_digests(spark, folder))


def scan_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Split the prompt files into numbered prompts with titles."""
    return settings.scan_prompts(Workspace(spark, folder).read("config_files"))


def scan_watchlists(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the named company watchlists."""
    workspace = Workspace(spark, folder, output)
    return screening.scan_watchlists(
        workspace.read("config_files"), workspace.warehouse
    )
