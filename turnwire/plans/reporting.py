"""Pipeline steps that turn selected signals into scored reports for a batch of runs."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import run_concurrently, repartition_small_scan, stage
from turnwire.operators import prompts, reports, rule_reports, search
from turnwire.operators.digests import take_leading_sections, build_news_digests
from turnwire.operators.layout import build_report_layout
from turnwire.operators.news import DAYS_BACK
from turnwire.operators.scoring import score_reports
from turnwire.operators.selection import Selection
from turnwire.operators.terms import resolve_search_terms
from turnwire.plans import screening
from turnwire.plans.history import append_history
from turnwire.schemas import SCORE_COLUMNS
from turnwire.services.model import Model
from turnwire.services.news_search import NewsSearch
from turnwire.sinks import catalog
from turnwire.sinks.warehouse import Warehouse
from turnwire.sources.lexicon import Lexicon
from turnwire.sources.settings import MAX_CONTEXT_CHARS, Settings


class ExitStatus(IntEnum):
    """Exit code that a job reports to the scheduler."""

    SUCCESS = 0
    NO_INPUT = 2
    FAILED_RUNS = 3


@dataclass(frozen=True)
class JobResult:
    """Result of a job. ``outcomes`` has one row per input; ``handled`` has only those processed by this call."""

    outcomes: DataFrame
    handled: DataFrame

    def exit_status(self) -> ExitStatus:
        handled_count, failed_count = self.handled.selectExpr(
            "count(*)", "count_if(status = 'failed')"
        ).first()
        if not handled_count:
            return ExitStatus.NO_INPUT
        return ExitStatus.FAILED_RUNS if failed_count else ExitStatus.SUCCESS


@dataclass(frozen=True)
class ReportSetup:
    """Dependencies and configuration shared by the report jobs."""

    warehouse: Warehouse
    model: Model
    settings: Settings
    lexicon: Lexicon


def fetch_search_terms(
    selected_signals: DataFrame, model: Model, warehouse: Warehouse
) -> DataFrame:
    """Add search terms to the selected signals, calling the model once per run. Raw replies are persisted first."""
    replies = warehouse.recall(
        catalog.LOOKUP_REPLIES,
        prompts.build_lookup_requests(selected_signals),
        model.look_up,
    )
    return resolve_search_terms(selected_signals, replies.filter("outcome = 'ok'"))


def fetch_articles(
    signals_with_terms: DataFrame,
    news_search: NewsSearch,
    warehouse: Warehouse,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Add news search results to the signals, calling the search service only for uncached requests."""
    results = warehouse.recall(
        catalog.SEARCH_ANSWERS,
        search.build_search_requests(signals_with_terms, days_back),
        news_search.search,
    )
    return search.with_search_results(signals_with_terms, results)


def write_digests(
    runs: DataFrame, signals_with_news: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write each run's news digest under its run date, overwriting any previous digest for that run."""
    return warehouse.keep(catalog.DIGESTS, build_news_digests(runs, signals_with_news))


def generate_responses(
    requests: DataFrame, model: Model, warehouse: Warehouse
) -> DataFrame:
    """Return the response to each analysis request, calling the model only for uncached requests."""
    return prompts.format_responses(
        warehouse.recall(catalog.MODEL_REPLIES, requests, model.analyse)
    )


def prepare_analysis_requests(
    runs: DataFrame, signals_with_news: DataFrame, settings: Settings
) -> DataFrame:
    """Build each run's full prompts, assembling only as much of its digest as the context limit allows."""
    digests = build_news_digests(
        runs, take_leading_sections(signals_with_news, MAX_CONTEXT_CHARS)
    )
    return prompts.build_analysis_requests(
        digests, prompts.serialize_signals(runs, signals_with_news), settings
    )


def write_reports(
    runs: DataFrame,
    selected_signals: DataFrame,
    responses: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write each run's report under its run date, along with its typesetting layout, overwriting previous versions.

    Returns the result of applying ``then`` to the stored reports. The callback may run concurrently with the layout write.
    """
    report_inputs = runs, selected_signals, responses, settings.prompts
    result, _ = run_concurrently(
        warehouse.spark,
        lambda: then(
            warehouse.keep(catalog.REPORTS, reports.build_model_reports(*report_inputs))
        ),
        lambda: warehouse.write(
            catalog.REPORT_BLOCKS, build_report_layout(*report_inputs)
        ),
    )
    return result


def write_rule_reports(
    selection: Selection, evidence: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the rule-based report for each successful run and return those runs with their summaries."""
    findings = rule_reports.analyse(evidence, selection.big_runs)
    summaries = stage(rule_reports.summarize_runs(selection.completed, findings))
    warehouse.write(
        catalog.RULE_REPORTS, rule_reports.build_report_lines(summaries, findings)
    )
    return summaries


def queue_mails(mails: DataFrame, warehouse: Warehouse) -> None:
    """Add emails to the outbox unless already queued, and record the runs that get no email. Nothing is sent."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write_new(catalog.OUTBOX, mails.filter("reason IS NULL")),
        lambda: warehouse.update(
            catalog.UNMAILED_RUNS, mails.filter("reason IS NOT NULL"), among=mails
        ),
    )


def report_and_score(
    selection: Selection, signals_with_news: DataFrame, setup: ReportSetup
) -> DataFrame:
    """Write the digest, report and history record for each successful run, and return the outcomes of all runs.

    ``signals_with_news`` holds the selected signals and their search results. The caller persists the outcomes after
    completing its own steps.
    """
    runs = selection.completed
    warehouse = setup.warehouse
    signals_with_news = stage(signals_with_news)
    responses, _ = run_concurrently(
        warehouse.spark,
        lambda: generate_responses(
            prepare_analysis_requests(runs, signals_with_news, setup.settings),
            setup.model,
            warehouse,
        ),
        lambda: warehouse.write(
            catalog.DIGESTS, build_news_digests(runs, signals_with_news)
        ),
    )

    def build_scored_outcomes(stored_reports: DataFrame) -> DataFrame:
        return stage(
            _build_outcomes(
                selection,
                signals_with_news,
                responses,
                repartition_small_scan(stored_reports, "run_id"),
                setup.lexicon,
            )
        )

    outcomes = write_reports(
        runs,
        signals_with_news,
        responses,
        setup.settings,
        warehouse,
        then=build_scored_outcomes,
    )
    history_records = outcomes.selectExpr(
        "*", "report_name AS output_filename", "started_at AS created_at"
    )
    append_history(history_records.filter("status = 'completed'"), warehouse)
    return outcomes


def _build_outcomes(
    selection: Selection,
    signals_with_news: DataFrame,
    responses: DataFrame,
    stored_reports: DataFrame,
    lexicon: Lexicon,
) -> DataFrame:
    scores = score_reports(
        stored_reports.selectExpr("run_id", "report_name", "report AS text"),
        signals_with_news,
        lexicon,
    )
    signal_counts = signals_with_news.groupBy("run_id").agg(
        F.expr("count(*) AS selected_rows"),
        F.expr("count_if(status = 'found') AS rows_with_news"),
        F.expr("sum(size(hits)) AS articles"),
        F.expr("count_if(origin = 'lookup') AS looked_up_rows"),
    )
    response_counts = responses.groupBy("run_id").agg(
        F.expr("count_if(status = 'ok') AS answered_prompts")
    )
    count_columns = [
        "selected_rows",
        "looked_up_rows",
        "rows_with_news",
        "articles",
        "answered_prompts",
    ]
    return (
        selection.runs.join(signal_counts, "run_id", "left")
        .join(response_counts, "run_id", "left")
        .join(scores, "run_id", "left")
        .selectExpr(
            "run_id",
            "desk",
            "input_filename",
            "started_at",
            "if(status = 'ok', 'completed', 'failed') AS status",
            "nullif(status, 'ok') AS reason",
            "CASE WHEN status = 'ok' THEN loaded_rows END AS loaded_rows",
            *[
                f"CASE WHEN status = 'ok' THEN coalesce({name}, 0) END AS {name}"
                for name in count_columns
            ],
            "string(NULL) AS symbols",
            "report_name",
            *SCORE_COLUMNS,
        )
    )


def filter_unfinished_runs(runs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the runs that have not completed. Failed runs are retried because their input may have been fixed."""
    return runs.join(
        warehouse.read(catalog.RUN_OUTCOMES).filter("status = 'completed'"),
        "run_id",
        "left_anti",
    )


def run_report_job(
    runs: DataFrame,
    signals: DataFrame,
    news_search: NewsSearch,
    setup: ReportSetup,
    days_back: int = DAYS_BACK,
) -> JobResult:
    """Run the core pipeline on loaded runs: signal selection, name lookup, news search, analysis and report scoring."""
    warehouse = setup.warehouse
    selection = screening.select_signals(
        filter_unfinished_runs(runs, warehouse), signals, warehouse
    ).staged()
    signals_with_terms = stage(
        fetch_search_terms(selection.rows, setup.model, warehouse)
    )
    outcomes = report_and_score(
        selection,
        fetch_articles(signals_with_terms, news_search, warehouse, days_back),
        setup,
    )
    warehouse.update(catalog.RUN_OUTCOMES, outcomes)
    return JobResult(
        warehouse.read(catalog.RUN_OUTCOMES).join(runs, "run_id", "left_semi"), outcomes
    )
