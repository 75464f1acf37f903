"""Command-line interface. Exit status: 0 success, 1 invalid usage or an error, 2 no input, 3 some runs failed."""

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.operators.corpus import english_articles, to_searchable_articles
from turnwire.operators.monitoring import get_recent_runs
from turnwire.operators.news import DAYS_BACK
from turnwire.operators.selection import BIG_MOVERS, DEFAULT_MODE
from turnwire.plans import workbook_jobs
from turnwire.plans.history import read_history
from turnwire.plans.reporting import ExitStatus, JobResult, run_report_job
from turnwire.plans.workbook_jobs import NewsSource, RemoteNews, Scope
from turnwire.queries import (
    analyses,
    intake,
    jobs,
    news,
    reports,
    scores,
    searches,
    signals,
    streams,
)
from turnwire.queries.wiring import Workspace
from turnwire.services.calling import Pace
from turnwire.services.model import LiveModel, Model
from turnwire.services.news_search import LiveSearch, NewsSearch
from turnwire.services.offline import OFFLINE_MODEL
from turnwire.session import build_session
from turnwire.sinks import catalog
from turnwire.sinks.text_files import export_text_files
from turnwire.sinks.warehouse import Warehouse
from turnwire.sources.folders import read_folder
from turnwire.sources.mail import SUBJECT_TERM
from turnwire.streaming.arrivals import start_mailbox_reports_stream

# Export name -> (table, file name column, text expression, sort columns for text that spans multiple rows).
_EXPORTS = {
    "digests": (catalog.DIGESTS, "file_name", "digest", ()),
    "reports": (catalog.REPORTS, "report_name", "report", ()),
    "rule_reports": (
        catalog.RULE_REPORTS,
        "report_name",
        r"line || '\n'",
        ("section_no", "place", "line"),
    ),
}
_EXIT_MESSAGES = {
    ExitStatus.NO_INPUT: "no new workbook or run is waiting",
    ExitStatus.FAILED_RUNS: "some runs failed; the tables run_outcomes and quarantined_workbooks have the reasons",
}


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    return {
        name: func
        for module in (
            jobs,
            intake,
            signals,
            searches,
            reports,
            scores,
            news,
            analyses,
            streams,
        )
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    return int(options.run(options) or ExitStatus.SUCCESS)


def _mailbox(options: argparse.Namespace) -> ExitStatus | None:
    workspace = _build_workspace(options)
    scope = _build_scope(options)
    setup = workspace.report_setup(
        OFFLINE_MODEL if options.dry_run else _build_model(options)
    )
    if options.watch:
        stream_df = workspace.stream("mail_messages")
        query = start_mailbox_reports_stream(
            stream_df,
            lambda: _build_news_source(workspace, options),
            setup,
            options.watch,
            options.subject_term,
            scope,
        )
        return query.awaitTermination()
    runs = workbook_jobs.accept_mail(
        workspace.read_spread("mail_messages"),
        workspace.warehouse,
        options.subject_term,
    )
    return _get_exit_status(
        workbook_jobs.report_mail(
            runs, _build_news_source(workspace, options), setup, datetime.now(), scope
        )
    )


def _uploads(options: argparse.Namespace) -> ExitStatus:
    workspace = _build_workspace(options)
    scope = _build_scope(options)
    setup = workspace.report_setup(
        OFFLINE_MODEL if options.dry_run else _build_model(options)
    )
    result = workbook_jobs.report_uploads(
        _read_files(workspace, options),
        _build_news_source(workspace, options),
        setup,
        datetime.now(),
        scope,
        options.file,
        options.newest,
    )
    return _get_exit_status(result)


def _workbooks(options: argparse.Namespace) -> ExitStatus:
    workspace = _build_workspace(options)
    scope = _build_scope(options)
    files_df = _read_files(workspace, options)
    messages_df = workspace.read_spread("mail_messages")
    articles_df = _read_articles(workspace, options)
    result = workbook_jobs.report_by_rules(
        files_df,
        messages_df,
        articles_df,
        workspace.lexicon,
        workspace.warehouse,
        scope,
        options.subject_term,
    )
    return _get_exit_status(result)


def _runs(options: argparse.Namespace) -> ExitStatus:
    workspace = Workspace(
        build_session(), (options.data, options.loaded), options.output
    )
    setup = workspace.report_setup(_build_model(options) or workspace.recorded_model)
    search = _build_search(options) or workspace.recorded_search
    return _get_exit_status(
        run_report_job(
            workspace.runs, workspace.signals, search, setup, options.days_back
        )
    )


def _query(options: argparse.Namespace) -> None:
    query = named_queries()[options.name]
    optional_args = {
        "output": options.output,
        "model": _build_model(options),
        "news": _build_search(options),
    }
    kwargs = {name: value for name, value in optional_args.items() if value}
    if unsupported_args := kwargs.keys() - inspect.signature(query).parameters.keys():
        sys.exit(
            f"turnwire: {options.name} takes no {' and no '.join(sorted(unsupported_args))}"
        )
    result_df = query(build_session(), (options.data, options.loaded), **kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)


def _history(options: argparse.Namespace) -> None:
    get_recent_runs(read_history(Warehouse(build_session(), options.output))).show(
        truncate=False
    )


def _export(options: argparse.Namespace) -> None:
    table, name_col, text_expr, sort_cols = _EXPORTS[options.table]
    file_count = export_text_files(
        Warehouse(build_session(), options.output).read(table),
        name_col,
        F.expr(text_expr),
        options.to,
        sort_cols,
    )
    print(f"{file_count} files written to {options.to}")


def _compact(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.output)
    for table in filter(warehouse.exists, catalog.TABLES):
        warehouse.compact(table)
        print(
            f"{table.name}: batches before {warehouse.batches(table)[0]} are no longer read"
        )


def _build_workspace(options: argparse.Namespace) -> Workspace:
    return Workspace(build_session(), options.data, options.output)


def _build_scope(options: argparse.Namespace) -> Scope:
    return Scope(options.mode, options.limit, options.days_back)


def _read_files(data: Workspace, options: argparse.Namespace) -> DataFrame:
    return (
        read_folder(data.spark, options.folder)
        if options.folder
        else data.read_spread("stored_files")
    )


def _build_news_source(data: Workspace, options: argparse.Namespace) -> NewsSource:
    return (
        RemoteNews(_build_search(options), _build_model(options))
        if options.search
        else _read_articles(data, options)
    )


def _read_articles(data: Workspace, options: argparse.Namespace) -> DataFrame:
    if options.article_store:
        return to_searchable_articles(
            Warehouse(data.spark, options.article_store).read(catalog.ARTICLE_STORE)
        )
    return english_articles(data.read_spread("news_articles"))


def _client(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(
            f"{text} is not a whole number of zero or more"
        )
    return int(text)


def _build_model(options: argparse.Namespace) -> Model | None:
    return LiveModel(options.model, Pace(options.model_rate)) if options.model else None


def _build_search(options: argparse.Namespace) -> NewsSearch | None:
    return (
        LiveSearch(options.search, Pace(options.search_rate))
        if options.search
        else None
    )


def _get_exit_status(result: JobResult) -> ExitStatus:
    status = result.exit_status()
    if status in _EXIT_MESSAGES:
        print(f"turnwire: {_EXIT_MESSAGES[status]}", file=sys.stderr)
    return status


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        """Exit with status 1 on usage errors, since argparse's default of 2 means "no input" in this CLI."""
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def _build_parser() -> argparse.ArgumentParser:
    (
        data_args,
        loaded_args,
        output_args,
        model_args,
        report_args,
        search_args,
        corpus_args,
        days_args,
        scope_args,
        mail_args,
        folder_args,
    ) = (_ArgumentParser(add_help=False) for _ in range(11))
    data_args.add_argument("--data", required=True, help="folder of the input tables")
    output_args.add_argument(
        "--output",
        required=True,
        help="folder of the job's output tables; one per kind of job",
    )
    client_kwargs = {"type": _client, "metavar": "MODULE:FUNCTION"}
    loaded_args.add_argument(
        "--loaded",
        help="output folder of the workbooks job, whose runs replace those of --data",
    )
    model_group = report_args.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--dry-run",
        action="store_true",
        help="fill the reports without a model; use a spare --output",
    )
    for model_container, rate_container in (
        (model_args, model_args),
        (model_group, report_args),
    ):
        model_container.add_argument(
            "--model",
            **client_kwargs,
            help="function from a prompt to the model's answer",
        )
        rate_container.add_argument(
            "--model-rate",
            type=float,
            help="model calls per second, over all executors",
        )
    search_args.add_argument(
        "--search",
        **client_kwargs,
        help="function from a search request to the JSON answer",
    )
    search_args.add_argument(
        "--search-rate",
        type=float,
        default=1.0,
        help="searches per second, over all executors",
    )
    corpus_args.add_argument(
        "--article-store",
        help="output folder whose article store is searched instead of the feed",
    )
    days_args.add_argument(
        "--days-back",
        type=_count,
        default=DAYS_BACK,
        help="days of news before each run's date",
    )
    scope_args.add_argument(
        "mode", nargs="?", choices=[DEFAULT_MODE, BIG_MOVERS], default=DEFAULT_MODE
    )
    scope_args.add_argument(
        "--limit", type=_count, help="report on at most this many signals per workbook"
    )
    mail_args.add_argument(
        "--subject-term", default=SUBJECT_TERM, help="word that the subject must hold"
    )
    folder_args.add_argument(
        "--folder", help="read the uploads from this folder instead of the table"
    )
    workbook_parents = data_args, output_args, scope_args, days_args, corpus_args

    parser = _ArgumentParser(prog="turnwire", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    mailbox_parser = add_command(
        "mailbox",
        _mailbox,
        "report on workbooks in unread mail",
        *workbook_parents,
        report_args,
        search_args,
        mail_args,
    )
    mailbox_parser.add_argument(
        "--watch",
        metavar="INTERVAL",
        help="keep polling, for example every '10 minutes'",
    )

    uploads_parser = add_command(
        "uploads",
        _uploads,
        "report on uploaded workbooks",
        *workbook_parents,
        report_args,
        search_args,
        folder_args,
    )
    file_group = uploads_parser.add_mutually_exclusive_group()
    file_group.add_argument("--file", help="take only the workbook of this name")
    file_group.add_argument(
        "--newest",
        action="store_true",
        help="take only each desk's newest waiting workbook",
    )

    add_command(
        "workbooks",
        _workbooks,
        "load workbooks as runs and report by rules",
        *workbook_parents,
        mail_args,
        folder_args,
    )
    summary = "report on loaded runs; services default to their recordings"
    add_command(
        "runs",
        _runs,
        summary,
        data_args,
        loaded_args,
        output_args,
        days_args,
        model_args,
        search_args,
    )

    query_parser = add_command(
        "query",
        _query,
        "run a ready-made query",
        data_args,
        loaded_args,
        model_args,
        search_args,
    )
    query_parser.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output", help="folder for the tables that the query keeps"
    )
    query_parser.add_argument(
        "--save",
        help="new folder for the whole result as Parquet, instead of a preview",
    )

    add_command(
        "history", _history, "show a job's ten newest history records", output_args
    )
    add_command(
        "compact",
        _compact,
        "merge the batches of each output table while no job writes to it",
        output_args,
    )

    export_parser = add_command(
        "export",
        _export,
        "write a job's digests or reports as plain files",
        output_args,
    )
    export_parser.add_argument("table", choices=list(_EXPORTS))
    export_parser.add_argument(
        "--to", required=True, help="path or URI that all executors can write to"
    )
    return parser
