"""Job monitoring: run history, remote service health and pending inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import with_column_evaluated_once
from turnwire.functions.dates import parse_date_prefix, week_start
from turnwire.functions.numbers import finite
from turnwire.operators.ordering import first_per_key
from turnwire.operators.search import parse_responses
from turnwire.operators.terms import validate_lookup_replies
from turnwire.sources.folders import IS_PENDING_WORKBOOK, filter_pending_workbooks

RECENT_RUN_COUNT = 10


def get_recent_runs(history: DataFrame, count: int = RECENT_RUN_COUNT) -> DataFrame:
    """Return the latest history records, numbered from 1. Each task emits only its local top ``count`` rows."""
    latest = history.orderBy(F.desc("created_at"), F.desc("record_id")).limit(count)
    sorted_records = latest.selectExpr(
        "sort_array(collect_list((created_at, record_id, struct(*) AS record)), false) AS few"
    )
    return sorted_records.selectExpr(
        "posexplode(few.record) AS (index, record)"
    ).selectExpr("index + 1 AS pos", "record.*")


def compute_history_trends(history: DataFrame) -> DataFrame:
    """Compute mean scores per week and feed, along with the previous week's mean relevance.

    The feed is the input filename up to its first underscore.
    """
    previous_week_window = "PARTITION BY feed ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return (
        history.withColumn("week_start", week_start(parse_date_prefix("created_at")))
        .filter("week_start IS NOT NULL")
        .groupBy(
            F.expr("substring_index(input_filename, '_', 1) AS feed"), "week_start"
        )
        .agg(
            F.expr("count(*) AS records"),
            F.expr("avg(word_count) AS mean_words"),
            F.avg(finite("flesch_kincaid_grade")).alias("mean_grade"),
            F.avg(finite("cosine_relevance")).alias("mean_relevance"),
            F.expr("avg(relevance_keywords_found) AS mean_keywords"),
            F.expr("count_if(cosine_relevance = 0) AS irrelevant_reports"),
        )
        .withColumn(
            "previous_mean_relevance",
            F.expr(f"max(mean_relevance) OVER ({previous_week_window})"),
        )
    )


def compute_service_health(
    responses: DataFrame, replies: DataFrame, calls: DataFrame
) -> DataFrame:
    """Count daily calls, failures and affected runs for the news search, name lookup and analysis services."""
    search = parse_responses(responses).selectExpr(
        "'search' AS service",
        "date(received_at) AS call_date",
        "run_id",
        "NOT is_ok AS failed",
    )
    lookup = validate_lookup_replies(replies).selectExpr(
        "'lookup'", "date(received_at)", "run_id", "NOT is_valid"
    )
    distinct_calls = calls.drop("reply").distinct()
    analysis = distinct_calls.selectExpr(
        "'analysis'", "date(called_at)", "run_id", "outcome != 'ok'"
    )
    return (
        search.union(lookup)
        .union(analysis)
        .groupBy("service", "call_date", "run_id")
        .agg(F.expr("count(*) AS made"), F.expr("count_if(failed) AS failures"))
        .groupBy("service", "call_date")
        .agg(
            F.expr("sum(made) AS calls"),
            F.expr("sum(failures) AS failed_calls"),
            F.expr("sum(failures) / sum(made) AS failure_rate"),
            F.expr("count(*) AS runs"),
            F.expr("count_if(failures > 0) AS affected_runs"),
        )
    )


def get_latest_workbooks(files: DataFrame) -> DataFrame:
    """Return the metadata of each desk's most recently modified pending workbook, without the file contents."""
    pending = filter_pending_workbooks(files).select(
        "desk", "file_id", "file_name", "modified_at"
    )
    return first_per_key(
        pending, ["desk"], [F.desc("modified_at"), "file_name", "file_id"]
    )


def summarize_latest_uploads(files: DataFrame) -> DataFrame:
    """Return each desk's pending workbook count and the workbook a manual run would use by default."""
    desk_summary = files.groupBy("desk").agg(
        F.expr(f"if(any({IS_PENDING_WORKBOOK}), 'ok', 'no_workbook') AS status"),
        F.expr(f"count_if({IS_PENDING_WORKBOOK}) AS waiting_files"),
    )
    return desk_summary.join(get_latest_workbooks(files), "desk", "left")


def find_pending_inputs(
    files: DataFrame, runs: DataFrame, history: DataFrame
) -> DataFrame:
    """Return uploads whose content hash is not in their desk's archive, and loaded runs missing from the history."""
    hashed = with_column_evaluated_once(files, "sha256", F.sha2("file_bytes", 256))
    archived_hashes = (
        hashed.filter("folder = 'completed'").select("desk", "sha256").distinct()
    )
    pending_uploads = filter_pending_workbooks(hashed).join(
        archived_hashes, ["desk", "sha256"], "left_anti"
    )
    pending_runs = runs.join(
        history.select("run_id").dropna().distinct(), "run_id", "left_anti"
    )
    return pending_uploads.selectExpr(
        "'upload' AS kind",
        "file_id AS input_id",
        "desk",
        "file_name AS input_name",
        "modified_at AS arrived_at",
    ).union(
        pending_runs.selectExpr(
            "'run'", "run_id", "desk", "input_filename", "started_at"
        )
    )
