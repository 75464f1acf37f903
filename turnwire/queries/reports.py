"""Queries that call the model, parse its responses, and write and email reports."""

from pyspark.sql import DataFrame, SparkSession

from turnwire.execution import stage
from turnwire.operators import audit, layout, markdown, prompts
from turnwire.operators.reports import build_report_mails
from turnwire.plans import reporting
from turnwire.queries.wiring import Workspace
from turnwire.services.model import Model
from turnwire.sinks.catalog import OUTBOX
from turnwire.sources.documents import IS_READABLE


def signals_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each run's selected signals and their search terms as the JSON array embedded in prompts."""
    data = Workspace(spark, folder)
    return prompts.serialize_signals(data.selection.completed, data.resolved)


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full text of each analysis prompt from the primer and the run's news digest and signals."""
    return Workspace(spark, folder).requests


def generate_responses(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Send each run's prompts to ``model`` (default: the recorded model), converting failures to error messages."""
    return Workspace(spark, folder, output).responses(model)


def write_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Build and write each run's report: dated title, signal table, model responses and footer."""
    data = Workspace(spark, folder, output)
    runs = data.selection.completed
    selected_signals = stage(data.selection.rows)
    return reporting.write_reports(
        runs, selected_signals, data.responses(model), data.settings, data.warehouse
    )


def report_layout(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Build each run's report layout for rendering: ordered blocks, with tables split into cells."""
    data = Workspace(spark, folder, output)
    runs = data.selection.completed
    selected_signals = stage(data.selection.rows)
    return layout.build_report_layout(
        runs, selected_signals, data.responses(model), data.settings.prompts
    )


def audit_answer_coverage(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Report how much of each selected symbol's news was sent to the model and whether the responses mention it."""
    data = Workspace(spark, folder, output)
    search_results = data.answered.select(
        "run_id", "pos", "symbol", "search_query", "status", "hits", "message"
    )
    return audit.compute_answer_coverage(stage(search_results), data.responses(model))


def build_outbox(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Queue one email per issued report, addressed to all of the run's recipients."""
    data = Workspace(spark, folder, output)
    reporting.queue_mails(
        build_report_mails(
            data.runs, data.read("report_documents").filter(IS_READABLE)
        ),
        data.warehouse,
    )
    return data.warehouse.read(OUTBOX)


def markdown_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Parse model responses into headings, bullets, blank lines, tables and paragraphs with emphasis tags."""
    return markdown.parse_markdown_blocks(
        Workspace(spark, folder).model_answers, ["call_id"]
    )


def markdown_table_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the Markdown tables in model responses into rectangular grids of cells."""
    return markdown.parse_table_cells(
        Workspace(spark, folder).model_answers, ["call_id"]
    )


def model_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract ratings from the tables in model responses and flag tickers missing from the run's workbook."""
    data = Workspace(spark, folder)
    ratings = markdown.extract_model_ratings(
        data.model_answers, data.read("signal_rows")
    )
    return ratings.select(
        "call_id", "table_no", "row_no", "run_id", "symbol", "rating", "in_workbook"
    )
