"""Test calls to live services, using fake clients instead of the network."""

import json
import time
import uuid
from pathlib import Path

import pytest

from tests.support.builders import (
    HEADERS,
    NOON,
    build_email,
    raw,
    build_workbook,
    write_tables,
)
from tests.support.compare import rows, stated
from turnwire.operators.prompts import LOOKUP_INSTRUCTIONS
from turnwire.plans import reporting
from turnwire.plans.workbook_jobs import Scope
from turnwire.queries import jobs, reports
from turnwire.services.calling import (
    TRANSIENT_OUTCOMES,
    Pace,
    RetryPolicy,
    ServiceError,
    call_service,
    split_into_batches,
)
from turnwire.services.model import LiveModel
from turnwire.services.news_search import LiveSearch
from turnwire.sinks import catalog

NO_WAIT_RETRIES = RetryPolicy(first_wait=0)


@pytest.fixture
def call_log(tmp_path):
    """Return two functions: one records a call from any process and returns its count, the other lists all calls."""
    log_dir = tmp_path / "calls"
    log_dir.mkdir()

    def list_calls() -> list[str]:
        return sorted(file.read_text() for file in log_dir.iterdir())

    def record_call(call: str) -> int:
        Path(log_dir, uuid.uuid4().hex).write_text(call)
        return list_calls().count(call)

    return record_call, list_calls


def test_retries_use_capped_exponential_backoff():
    def raise_quota_error() -> str:
        raise ServiceError("slow down", "quota")

    delays = []
    assert RetryPolicy(attempts=7, sleep=delays.append).run(
        raise_quota_error, TRANSIENT_OUTCOMES
    ) == ("quota", 7, "slow down")
    assert delays == [5, 10, 20, 40, 60, 60]


def test_analysis_retries_only_transient_failures_and_reuses_stored_replies(
    spark, warehouse, call_log
):
    record_call, list_calls = call_log

    def fake_model(prompt: str) -> str:
        attempt = record_call(prompt)
        if prompt == "down" or (prompt == "flaky" and attempt < 3):
            raise ServiceError("busy", "unavailable")
        if prompt == "refused":
            raise ValueError("not allowed")
        return prompt.upper()

    request_rows = [
        (1, prompt_no, prompt)
        for prompt_no, prompt in enumerate(
            ["fine", "flaky", "down", "refused", "later"], 1
        )
    ]
    requests_df = spark.createDataFrame(
        request_rows, "run_id bigint, prompt_no int, full_prompt string"
    )
    model = LiveModel(fake_model, retries=NO_WAIT_RETRIES)
    reporting.generate_responses(requests_df.filter("prompt_no < 5"), model, warehouse)
    assert rows(
        reporting.generate_responses(requests_df, model, warehouse).drop("run_id")
    ) == [
        (1, "ok", 1, "FINE"),
        (2, "ok", 3, "FLAKY"),
        (
            3,
            "exhausted",
            3,
            "Content generation failed due to API errors after multiple retries.",
        ),
        (4, "error", 1, "An unexpected error occurred: not allowed"),
        (5, "ok", 1, "LATER"),
    ]
    assert list_calls() == ["down"] * 3 + ["fine"] + ["flaky"] * 3 + [
        "later",
        "refused",
    ]


def test_lookup_retries_any_failure_and_falls_back_to_company_name(
    spark, warehouse, call_log
):
    record_call, _ = call_log

    def fake_model(prompt: str) -> str:
        if record_call(prompt) < 2 or "Broken" in prompt:
            raise KeyError("anything")
        return '```json\n[{"Symbol": "ACM", "SearchQuery": "Acme Rockets"}]\n```'

    selected_df = spark.createDataFrame(
        [(1, "ACM", "Acme Inc."), (1, "OO", "Oh Oh Co"), (2, "ACM", "Broken Ltd")],
        "run_id bigint, symbol string, company_name string",
    )
    resolved_df = reporting.fetch_search_terms(
        selected_df, LiveModel(fake_model, retries=NO_WAIT_RETRIES), warehouse
    )
    assert rows(resolved_df, "run_id", "search_query") == [
        (1, "Acme Rockets"),
        (1, "Oh Oh Co"),
        (2, "Broken Ltd"),
    ]
    replies_df = warehouse.read(catalog.LOOKUP_REPLIES)
    assert rows(replies_df, "run_id", "outcome", "attempts") == [
        (1, "ok", 2),
        (2, "error", 3),
    ]


def test_searches_are_deduplicated_and_errors_are_isolated_per_symbol(
    spark, warehouse, call_log
):
    record_call, list_calls = call_log

    def fake_search(request) -> str:
        record_call(" ".join(map(str, request)))
        if request.query == "bad":
            raise ServiceError("refused")
        return json.dumps(
            {
                "status": "ok",
                "articles": [{"title": "Up"}] if request.query == "acme" else [],
            }
        )

    signals = [
        (1, 1, "A", "acme"),
        (1, 2, "A", "acme"),
        (1, 3, "B", "bad"),
        (1, 4, "C", "calm"),
        (1, 5, "D", ""),
    ]
    signals.append((2, 1, "A", "acme"))
    resolved_df = spark.createDataFrame(
        [(*signal, NOON) for signal in signals],
        "run_id bigint, pos int, symbol string, search_query string, started_at timestamp_ntz",
    )
    for _ in range(2):
        results_df = reporting.fetch_articles(
            resolved_df, LiveSearch(fake_search, Pace()), warehouse
        )
        assert [
            row[2:] for row in rows(results_df, "run_id", "pos", "status", "message")
        ] == [
            ("found", None),
            ("found", None),
            ("error", "refused"),
            ("no_news", None),
            ("error", "no response"),
            ("found", None),
        ]
    assert list_calls() == [
        f"{term} 2025-10-03 2025-10-10 en relevancy 5"
        for term in ("acme", "bad", "calm")
    ]


def test_rate_limit_is_enforced_across_tasks(spark):
    requests_df = spark.range(24).selectExpr("id", "'x' AS prompt")
    replies_df = call_service(
        requests_df,
        ["id"],
        lambda _: str(time.time()),
        Pace(10, tasks=3),
        NO_WAIT_RETRIES,
    )
    call_times = sorted(float(reply) for (reply,) in rows(replies_df, "reply"))
    assert call_times[-1] - call_times[0] >= (24 - 3) / 10 - 0.01


def test_stored_batches_are_not_requested_again_after_restart(
    spark, warehouse, call_log
):
    record_call, list_calls = call_log
    model = LiveModel(
        lambda prompt: str(record_call(prompt)),
        Pace(calls_per_second=1000, lot_seconds=0.004),
    )
    requests_df = spark.range(12).selectExpr(
        "id AS run_id", "1 AS prompt_no", "string(id) AS full_prompt"
    )
    warehouse.write(catalog.MODEL_REPLIES, next(model.analyse(requests_df)))
    assert 0 < len(list_calls()) < 12
    assert (
        rows(reporting.generate_responses(requests_df, model, warehouse), "response")
        == [("1",)] * 12
    )


def test_unthrottled_job_repeats_at_most_one_batch_after_late_failure(
    spark, warehouse, tmp_path
):
    log_path = tmp_path / "calls"

    def fake_model(prompt: str) -> str:
        with log_path.open("ab", buffering=0) as file:
            file.write(b".")
            if file.tell() == 200:
                raise SystemExit("stopped")
        return prompt

    requests_df = spark.range(200).selectExpr(
        "id AS run_id", "1 AS prompt_no", "string(id) AS full_prompt"
    )
    with pytest.raises(Exception, match="stopped"):
        reporting.generate_responses(requests_df, LiveModel(fake_model), warehouse)
    assert (
        reporting.generate_responses(requests_df, LiveModel(fake_model), warehouse)
        .filter("response = run_id")
        .count()
        == 200
    )
    assert (
        200
        < log_path.stat().st_size
        <= 200 + Pace().lot_size(spark.sparkContext.defaultParallelism)
    )


def test_batches_read_disjoint_files(spark):
    batches = [
        (batch_df.inputFiles(), rows(batch_df))
        for batch_df in split_into_batches(spark.range(100), ["id"], Pace(lot_calls=25))
    ]
    files = [file for batch_files, _ in batches for file in batch_files]
    assert len(batches) == 4 and len(set(files)) == len(files)
    assert sorted(row for _, batch_rows in batches for row in batch_rows) == [
        (number,) for number in range(100)
    ]


def test_custom_model_receives_full_prompts(spark, awkward):
    responses_df = reports.generate_responses(
        spark, awkward, model=LiveModel(lambda prompt: prompt)
    )
    expected = [
        (row["run_id"], row["prompt_no"], row["full_prompt"])
        for row in stated(awkward, "build_prompts")
    ]
    assert rows(responses_df, "run_id", "prompt_no", "response") == sorted(expected)


def test_mailbox_job_uses_custom_lookup_search_and_model(
    spark, tmp_path, warehouse, call_log
):
    record_call, list_calls = call_log

    def fake_model(prompt: str) -> str:
        is_lookup = prompt.startswith(LOOKUP_INSTRUCTIONS)
        record_call("lookup" if is_lookup else "analysis")
        return (
            '[{"Symbol": "ACM", "SearchQuery": "Acme Rockets"}]'
            if is_lookup
            else f"Seen: {'Lift-off' in prompt}"
        )

    def fake_search(request) -> str:
        record_call(f"search {request.query} {request.from_date} {request.to_date}")
        return '{"status": "ok", "articles": [{"title": "Lift-off"}]}'

    workbook = build_workbook(
        HEADERS,
        ["ACM", "Acme Inc.", NOON],
        ["OO", "Oh Oh Co", NOON],
        ["CUT", "Beyond the limit", NOON],
    )
    input_dir = write_tables(
        tmp_path / "input",
        mail_messages=[
            {
                "message_id": "m",
                "raw_message": raw(build_email("DOW30", ("a.xlsx", workbook))),
            }
        ],
        config_files=[
            {"file_path": "prompts/analysis.txt", "file_text": "Outlook"},
            {"file_path": "recipients.txt", "file_text": "desk@north.example"},
        ],
    )
    services = (
        LiveModel(fake_model),
        LiveSearch(fake_search, Pace()),
        LiveModel(fake_model),
    )
    scope = Scope(row_limit=2, days_back=3)
    for _ in range(2):
        result_df = jobs.mailbox_to_searched_reports(
            spark, input_dir, warehouse.folder, *services, scope
        )
        assert rows(
            result_df,
            "selected_rows",
            "looked_up_rows",
            "rows_with_news",
            "answered_prompts",
        ) == [(2, 1, 2, 1)]
    expected_searches = [
        f"search {term} 2025-10-07 2025-10-10" for term in ("Acme Rockets", "Oh Oh Co")
    ]
    assert list_calls() == ["analysis", "lookup", *expected_searches]
    assert "Seen: True" in warehouse.read(catalog.REPORTS).first().report
    assert rows(warehouse.read(catalog.OUTBOX), "recipients") == [
        ("desk@north.example",)
    ]
