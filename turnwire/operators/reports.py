"""Build each run's Markdown report and notification email."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.functions.dates import format_iso_seconds
from turnwire.functions.numbers import plain_decimal
from turnwire.functions.text import base_name, concat_ordered, split_and_strip
from turnwire.schemas import REPORT_COLUMNS, SheetColumn

# Static text for reports and emails.
NO_DATA_MESSAGE = "No data available."
LISTING_HEADING = "Subset Data Listing"
ANALYSIS_HEADING = "Analysis"
AI_CONTENT_NOTICE = "This content was created with Artificial Intelligence"
_MAIL_SUBJECT = "Summary and Analysis"
PDF_MAIL_BODY = "Please see the attached PDF document."
MARKDOWN_MAIL_BODY = "Please see the attached report."

# Maps each header of the signal listing to its column name.
LISTING_CELLS = {column.header: column.name for column in REPORT_COLUMNS}


def signal_listing(selected: DataFrame) -> DataFrame:
    """Format the seven report columns of each selected signal for display, using empty strings for missing values."""
    return selected.select(
        "run_id",
        "pos",
        *[
            _format_display_value(column).alias(column.name)
            for column in REPORT_COLUMNS
        ],
    )


def _format_display_value(column: SheetColumn) -> Column:
    if column.type == "double":
        return F.coalesce(plain_decimal(column.name), F.lit(""))
    value_sql = (
        f"string(date({column.name}))"
        if column.type == "timestamp_ntz"
        else column.name
    )
    return F.expr(f"coalesce({value_sql}, '')")


def format_table_header(headers: Iterable[str]) -> str:
    """Return the header and separator lines of a Markdown table."""
    headers = list(headers)
    return "\n".join(
        f"| {' | '.join(line)} |" for line in (headers, ["---"] * len(headers))
    )


def format_table_row(cell_exprs: Iterable[str]) -> Column:
    """Build a Markdown table row from SQL expressions, replacing pipes and line breaks in values with spaces."""
    sanitized_exprs = [
        rf"translate(coalesce(string({expr}), ''), '|\r\n', '   ')"
        for expr in cell_exprs
    ]
    return F.expr(f"concat('| ', concat_ws(' | ', {', '.join(sanitized_exprs)}), ' |')")


def build_report_metadata(runs: DataFrame) -> DataFrame:
    """Derive ``run_date``, ``report_name``, ``title`` and ``footer`` from each run's start time."""
    run_date_sql = "string(date(started_at))"
    return runs.select(
        "run_id",
        F.expr("date(started_at) AS run_date"),
        F.expr(f"'Summary-' || {run_date_sql} || '.md' AS report_name"),
        F.expr(f"'Signal Report - ' || {run_date_sql} AS title"),
        F.concat(F.lit("Generated on: "), format_iso_seconds("started_at")).alias(
            "footer"
        ),
    )


def build_model_reports(
    runs: DataFrame, selected: DataFrame, responses: DataFrame, prompts: DataFrame
) -> DataFrame:
    """Build each run's report: the signal listing, followed by the model's response under each prompt's title."""
    table_rows = concat_ordered(format_table_row(LISTING_CELLS.values()), "pos", "\n")
    table = F.concat(F.lit(format_table_header(LISTING_CELLS) + "\n"), table_rows)
    listings = signal_listing(selected).groupBy("run_id").agg(table.alias("listing"))
    sections = concat_ordered(
        F.expr(r"'### ' || title || '\n\n' || response"), "prompt_no", "\n\n"
    )
    analyses = (
        responses.join(prompts, "prompt_no")
        .groupBy("run_id")
        .agg(sections.alias("analysis"))
    )
    report_sql = rf"""concat_ws('\n\n', '# ' || title, '## {LISTING_HEADING}', coalesce(listing, '{NO_DATA_MESSAGE}'),
        '## {ANALYSIS_HEADING}', analysis, '{AI_CONTENT_NOTICE}', footer)"""
    content = (
        build_report_metadata(runs)
        .join(listings, "run_id", "left")
        .join(analyses, "run_id", "left")
    )
    return content.selectExpr(
        "run_id", "run_date", "report_name", f"{report_sql} AS report"
    )


def build_report_mails(
    runs: DataFrame, issued_reports: DataFrame, body: str = PDF_MAIL_BODY
) -> DataFrame:
    """Build one email per run to all of its ``recipients``, attaching the issued report's ``file_name``.

    ``reason`` is null if the email can be queued, otherwise ``no_report`` or ``no_recipients``.
    """
    run_recipients = runs.select(
        "run_id", split_and_strip("recipients", ",").alias("addresses")
    )
    attachments = issued_reports.select(
        "run_id", base_name("file_name").alias("attachment_name")
    )
    return run_recipients.join(attachments, "run_id", "left").select(
        "run_id",
        F.expr("array_join(addresses, ', ') AS recipients"),
        F.expr("size(addresses) AS recipient_count"),
        F.lit(_MAIL_SUBJECT).alias("subject"),
        F.lit(body).alias("body"),
        "attachment_name",
        F.expr(
            """CASE WHEN attachment_name IS NULL THEN 'no_report' WHEN size(addresses) = 0 THEN 'no_recipients' END
            AS reason"""
        ),
    )
