"""Check every query's physical plans for scalability, and its behaviour on empty input."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support.builders import build_email, raw, table, build_workbook, write_tables
from tests.support.parallel import run_selected
from turnwire.cli import named_queries
from turnwire.operators.scoring import match_keywords
from turnwire.plans.ingestion import read_attached_files
from turnwire.plans.workbook_jobs import accept_mail
from turnwire.queries import intake, news, signals
from turnwire.sinks.warehouse import Warehouse

QUERIES = named_queries()
# A single-partition exchange is only allowed for merging the fixed-size runtime Bloom filters that Spark adds to joins.
UNSCALABLE_PLAN_PATTERNS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    r"Exchange SinglePartition.*\n(?!.*partial_bloom_filter_agg)",
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df):
    plan = get_executed_plan(df)
    assert [
        pattern for pattern in UNSCALABLE_PLAN_PATTERNS if re.search(pattern, plan)
    ] == []
    return df


@pytest.fixture(scope="module")
def large_input_session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate planning for large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture(scope="module")
def results_without_input(request, large_input_session, tmp_path_factory):
    """Run the queries on empty tables, checking the plan of every DataFrame they checkpoint, write or return."""
    empty_input_dir = write_tables(tmp_path_factory.mktemp("empty"), word_lists=[])
    checkpoint = DataFrame.checkpoint
    write = Warehouse.write
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "checkpoint", lambda df: checkpoint(assert_scalable_plan(df))
        )
        patch.setattr(
            Warehouse,
            "write",
            lambda warehouse, table, df: write(
                warehouse, table, assert_scalable_plan(df)
            ),
        )
        return run_selected(
            request,
            lambda name: assert_scalable_plan(
                QUERIES[name](large_input_session, empty_input_dir)
            ).collect(),
        )


@pytest.mark.parametrize("name", QUERIES)
def test_plans_avoid_cross_joins_and_single_partition_shuffles(
    results_without_input, name
):
    assert results_without_input[name].result() == []


def test_news_search_pushes_down_filters_and_ranks_before_shuffle(
    large_input_session, samples
):
    plan = get_executed_plan(
        news.top_articles(large_input_session, samples / "sf0.001")
    )
    (scan,) = re.findall(r"FileScan parquet.*", plan)
    assert "EqualTo(lang,en)" in scan and "fetched_at" not in scan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(published_at,2025-.*LessThan\(published_at,2025-",
        scan,
    )
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)
    assert plan.count("regexp_extract_all") == 1


def test_reports_are_not_broadcast_despite_small_file_size(spark, tmp_path):
    runs_df = spark.range(200).withColumnRenamed("id", "run_id")
    runs_df.selectExpr("run_id", "repeat('Acme rose. ', 500) AS text").write.parquet(
        str(tmp_path / "reports")
    )
    # Use enough signals that Spark estimates the reports to be the smaller side of the join.
    signals_df = spark.range(100_000).selectExpr(
        "id % 200 AS run_id",
        "'Acme' AS search_query",
        "'Acme' AS company_name",
        "'ACM' AS symbol",
    )
    matches_df = match_keywords(
        spark.read.parquet(str(tmp_path / "reports")), signals_df
    )
    assert not re.search(
        r"BroadcastExchange.*\n.* AS words#", get_executed_plan(matches_df)
    )
    assert sorted(matches_df.groupBy("keyword", "is_found").count().collect()) == [
        ("acm", False, 200),
        ("acme", True, 200),
    ]


def test_attachments_are_not_broadcast_despite_small_file_size(spark, warehouse):
    # The email is synthetic test data.
    content = build_workbook(["Symbol"], ["ACM"])
    message = raw(build_email("DOW30", ("signals.xlsx", content)))
    messages_df = table(
        spark,
        "mail_messages",
        [{"message_id": message_id, "raw_message": message} for message_id in "abc"],
    )
    files_df = read_attached_files(accept_mail(messages_df, warehouse), warehouse)
    assert not re.search(r"BroadcastHashJoin.*BuildLeft", get_executed_plan(files_df))
    assert sorted(files_df.select("file_id", "file_bytes").collect()) == [
        (run_id, content) for run_id in (1, 2, 3)
    ]


def test_file_listing_prunes_file_bytes_column(large_input_session, samples):
    assert "file_bytes" not in get_executed_plan(
        intake.newest_upload(large_input_session, samples / "sf0.001")
    )


@pytest.mark.parametrize(
    "query, limit", [(signals.big_movers, 10), (signals.limit_signals, 2)]
)
def test_per_run_limit_is_applied_before_shuffle(spark, samples, query, limit):
    selected_df = query(spark, samples / "sf0.001")
    assert re.search(
        rf"WindowGroupLimit .* {limit}, Partial", get_executed_plan(selected_df)
    )
