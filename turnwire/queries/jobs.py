"""End-to-end jobs. If no ``model`` is given, jobs without recorded responses to replay use the offline model."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from turnwire.operators.selection import BIG_MOVERS
from turnwire.plans.reporting import run_report_job
from turnwire.plans.workbook_jobs import (
    RemoteNews,
    Scope,
    accept_mail,
    report_by_rules,
    report_mail,
    report_uploads,
)
from turnwire.queries.wiring import Workspace
from turnwire.schemas import SCORE_COLUMNS
from turnwire.services.model import Model, latest_recorded_runs
from turnwire.services.news_search import NewsSearch, RecentSearch
from turnwire.services.offline import OFFLINE_MODEL
from turnwire.sinks.catalog import DIGESTS


def mailbox_to_outbox(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: Model = OFFLINE_MODEL,
) -> DataFrame:
    """Generate scored reports from workbooks in unread mail, archive the workbooks and queue the report emails."""
    workspace = Workspace(spark, folder, output)
    runs = accept_mail(workspace.read_spread("mail_messages"), workspace.warehouse)
    result = report_mail(
        runs, workspace.articles, workspace.report_setup(model), datetime.now()
    )
    return result.outcomes.selectExpr(
        "message_id",
        "desk",
        "input_filename AS file_name",
        "status",
        "loaded_rows",
        "selected_rows",
        "articles",
        "report_name",
        "recipients",
    )


def mailbox_to_searched_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    lookup: Model | None = None,
    news: NewsSearch | None = None,
    model: Model | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Generate scored reports from emailed workbooks using name lookup and remote news search.

    Workbooks are archived and reports are queued in the outbox. Omitted services are replayed: the model from the
    desk's latest recorded run, and the search from responses received within the look-back window.
    """
    workspace = Workspace(spark, folder, output)
    runs = accept_mail(workspace.read_spread("mail_messages"), workspace.warehouse)
    if not (lookup and model):
        recorded_model = replace(
            workspace.recorded_model,
            stand_ins=latest_recorded_runs(runs, workspace.runs),
        )
        lookup = lookup or recorded_model
        model = model or recorded_model
    remote_news = RemoteNews(
        news or RecentSearch(workspace.read("search_responses")), lookup
    )
    result = report_mail(
        runs, remote_news, workspace.report_setup(model), datetime.now(), scope
    )
    count_columns = [
        "selected_rows",
        "looked_up_rows",
        "rows_with_news",
        "answered_prompts",
    ]
    outcomes_with_digests = result.outcomes.join(
        workspace.warehouse.read(DIGESTS), "run_id", "left"
    )
    return outcomes_with_digests.select(
        "message_id",
        "desk",
        "status",
        *count_columns,
        "digest",
        "report_name",
        *SCORE_COLUMNS
    )


def workbooks_to_rule_reports(
    spark: SparkSession, folder: str, output: str | None = None, scope: Scope = Scope()
) -> DataFrame:
    """Load uploaded and emailed workbooks as runs for the analysis queries, and write a rule-based report for each."""
    workspace = Workspace(spark, folder, output)
    files = workspace.read("stored_files")
    messages = workspace.read_spread("mail_messages")
    return report_by_rules(
        files,
        messages,
        workspace.articles,
        workspace.lexicon,
        workspace.warehouse,
        scope,
    ).outcomes.drop("run_id")


def upload_folder_to_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: Model = OFFLINE_MODEL,
) -> DataFrame:
    """Generate scored big-mover reports from pending workbooks in the upload folders, and archive the workbooks."""
    workspace = Workspace(spark, folder, output)
    files = workspace.read_spread("stored_files")
    result = report_uploads(
        files,
        workspace.articles,
        workspace.report_setup(model),
        datetime.now(),
        Scope(BIG_MOVERS),
    )
    return result.outcomes.selectExpr(
        "run_id AS file_id",
        "desk",
        "input_filename AS file_name",
        "status",
        "selected_rows",
        "symbols",
        "rows_with_news",
        "report_name",
    )


def runs_to_scored_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Generate a scored report for every loaded run, replaying recorded responses for the model and news search."""
    workspace = Workspace(spark, folder, output)
    result = run_report_job(
        workspace.runs,
        workspace.signals,
        workspace.recorded_search,
        workspace.report_setup(workspace.recorded_model),
    )
    return result.outcomes.select(
        "run_id",
        "status",
        "selected_rows",
        "rows_with_news",
        "answered_prompts",
        "report_name",
        *SCORE_COLUMNS
    )
