"""Check that jobs and streams restarted after a failure produce the same output as an uninterrupted run."""

from datetime import datetime
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import append_input_file, write_tables
from tests.support.compare import assert_rows_equal, collect_records, stated
from tests.support.parallel import run_selected
from turnwire.plans.reporting import ExitStatus, run_report_job
from turnwire.plans.workbook_jobs import (
    accept_mail,
    report_by_rules,
    report_mail,
    report_uploads,
)
from turnwire.queries import streams
from turnwire.queries.wiring import Workspace
from turnwire.services.offline import OFFLINE_MODEL
from turnwire.sinks import catalog
from turnwire.sinks.warehouse import Warehouse

FIXED_NOW = datetime(2025, 12, 1)


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def stop_at():
    """Yield a function that injects a failure just before or after the next write to a table in an output folder."""
    original_write = Warehouse.write
    pending_failures = {}

    def interrupted_write(warehouse, table, df):
        when = pending_failures.pop((warehouse.folder, table.name), None)
        if when is None:
            return original_write(warehouse, table, df)
        if when == "after":
            original_write(warehouse, table, df)
        raise Stopped(table.name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "write", interrupted_write)
        yield lambda when, output_dir, table: pending_failures.update(
            {(str(output_dir), table.name): when}
        )


def list_batch_dirs(output_dir) -> list[Path]:
    return sorted(Path(output_dir).glob("*/batch=*"))


def mailbox_job(data: Workspace):
    runs = accept_mail(data.read("mail_messages"), data.warehouse)
    return report_mail(runs, data.articles, data.report_setup(OFFLINE_MODEL), FIXED_NOW)


def rule_job(data: Workspace):
    files_df = data.read("stored_files")
    messages_df = data.read("mail_messages")
    return report_by_rules(
        files_df, messages_df, data.articles, data.lexicon, data.warehouse
    )


def upload_job(data: Workspace):
    return report_uploads(
        data.read("stored_files"),
        data.articles,
        data.report_setup(OFFLINE_MODEL),
        FIXED_NOW,
    )


def core_job(data: Workspace):
    return run_report_job(
        data.runs,
        data.signals,
        data.recorded_search,
        data.report_setup(data.recorded_model),
    )


def restarted_job(job, stops, last_status, spark, awkward, tmp_path, stop_at):
    baseline, interrupted = (
        Workspace(spark, awkward, tmp_path / name)
        for name in ("undisturbed", "disturbed")
    )
    job(baseline)
    for table in stops:
        stop_at("before", interrupted.warehouse.folder, table)
        with pytest.raises(Stopped):
            job(interrupted)
        assert interrupted.warehouse.exists(
            catalog.REPORTS
        ) or not interrupted.warehouse.exists(catalog.ARCHIVE)

    assert job(interrupted).exit_status() == ExitStatus.FAILED_RUNS
    batch_dirs_before = list_batch_dirs(interrupted.warehouse.folder)
    rerun_result = job(interrupted)
    assert list_batch_dirs(interrupted.warehouse.folder) == batch_dirs_before
    assert rerun_result.exit_status() == last_status
    assert rerun_result.handled.filter("status = 'completed'").isEmpty()
    for table in filter(baseline.warehouse.exists, catalog.TABLES):
        assert_rows_equal(
            interrupted.warehouse.read(table),
            collect_records(baseline.warehouse.read(table)),
        )


def restarted_stream(query, source, stop, spark, awkward, tmp_path, stop_at):
    """Check recovery when rows arrive out of order in two batches and the second batch is interrupted."""
    tables = generate_edge_case_tables()
    shuffled_rows = Random(9).sample(tables[source], len(tables[source]))
    input_dir = write_tables(
        tmp_path / "input", **{**tables, source: shuffled_rows[0::2]}
    )
    output_dir = tmp_path / "output"
    query(spark, input_dir, output_dir)

    append_input_file(input_dir, source, shuffled_rows[1::2])
    stop_at("after", output_dir, stop)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        query(spark, input_dir, output_dir)

    expected = collect_records(query(spark, awkward))
    for _ in range(2):
        assert_rows_equal(query(spark, input_dir, output_dir), expected)


def widened_stream(query, source, spark, awkward, tmp_path, stop_at):
    """Check that a stream backfills results for runs or watchlists added after it has consumed all articles."""
    tables = generate_edge_case_tables()
    input_dir = write_tables(
        tmp_path / "input", **{**tables, source: tables[source][:3]}
    )
    output_dir = tmp_path / "output"
    expected = stated(awkward, query.__name__)
    assert query(spark, input_dir, output_dir).count() != len(expected)
    append_input_file(input_dir, source, tables[source][3:])
    assert_rows_equal(query(spark, input_dir, output_dir), expected)


CASES = {
    restarted_job: [
        (
            mailbox_job,
            [catalog.CONSUMED_MESSAGES, catalog.RUN_OUTCOMES],
            ExitStatus.NO_INPUT,
        ),
        (upload_job, [catalog.REPORTS, catalog.RUN_OUTCOMES], ExitStatus.FAILED_RUNS),
        (rule_job, [catalog.RULE_SUMMARIES], ExitStatus.NO_INPUT),
        (
            core_job,
            [catalog.MODEL_REPLIES, catalog.RUN_OUTCOMES],
            ExitStatus.FAILED_RUNS,
        ),
    ],
    restarted_stream: [
        (streams.stream_ingest, "mail_messages", catalog.REPORTS),
        (streams.stream_mailbox_once, "mail_messages", catalog.MAIL_SIGNALS),
        (streams.stream_upload_ledger, "stored_files", catalog.WORKBOOK_SIGNALS),
        (streams.stream_report_scores, "report_documents", catalog.REPORT_SCORES),
        (streams.stream_top_articles, "news_articles", catalog.TOP_ARTICLES),
        (streams.stream_watchlist_news, "news_articles", catalog.WATCHLIST_MENTIONS),
        (streams.stream_contrary_news_alerts, "news_articles", catalog.ALERTS),
        (streams.stream_search_quota, "search_responses", catalog.SEARCH_QUOTA),
    ],
    widened_stream: [
        (streams.stream_top_articles, "signal_runs"),
        (streams.stream_watchlist_news, "config_files"),
        (streams.stream_contrary_news_alerts, "signal_runs"),
    ],
}
SCENARIOS = {
    f"{scenario.__name__}-{case[0].__name__}": partial(scenario, *case)
    for scenario, cases in CASES.items()
    for case in cases
}


@pytest.fixture(scope="module")
def played(request, spark, awkward, tmp_path_factory, stop_at):
    base_dir = tmp_path_factory.mktemp("restarts")
    return run_selected(
        request, lambda name: SCENARIOS[name](spark, awkward, base_dir / name, stop_at)
    )


@pytest.mark.parametrize("name", SCENARIOS)
def test_restart_does_not_lose_or_duplicate_rows(played, name):
    played[name].result()
