"""Tests that end-to-end batch jobs match the results of processing each input independently."""

from collections import Counter

import pytest

from tests.support import plain
from tests.support.builders import write_tables
from tests.support.compare import (
    assert_rows_equal,
    read_table,
    collect_records,
    rows,
    stated,
)
from tests.support.plain import group_rows, pick
from turnwire.queries import analyses, jobs, reports, streams
from turnwire.schemas import REPORT_COLUMNS, SCORE_COLUMNS
from turnwire.sinks import catalog


def outcome(results: dict, failed: object) -> dict:
    return (
        {"status": "failed", **dict.fromkeys(results)}
        if failed
        else {"status": "completed", **results}
    )


def expected_mail_outcomes(folder: str) -> list[dict]:
    config_files = {
        file["file_path"]: file["file_text"]
        for file in read_table(folder, "config_files")
    }
    expected = []
    for message in plain.messages(folder):
        if attachment := message["attachment"]:
            sheet, day = (
                plain.read_sheet(attachment["content"]),
                message["received_at"].date(),
            )
            article_counts = [
                plain.article_count(folder, row["company_name"], day)
                for row in sheet.selected()
            ]
            results = {
                "loaded_rows": len(sheet.signals),
                "selected_rows": len(article_counts),
                "articles": sum(min(count, 5) for count in article_counts),
                "report_name": f"Summary-{day}.md",
                "recipients": ", ".join(
                    config_files["recipients.txt"].replace(",", " ").split()
                ),
            }
            identifiers = {
                **pick(message, "message_id", "desk"),
                "file_name": attachment["file_name"],
            }
            expected.append({**identifiers, **outcome(results, sheet.reason)})
    return expected


def test_mailbox_to_outbox(spark, folder):
    assert_rows_equal(
        jobs.mailbox_to_outbox(spark, folder), expected_mail_outcomes(folder)
    )


def test_stream_ingest(spark, awkward, warehouse):
    columns = ["message_id", "status", "selected_rows", "articles", "report_name"]
    expected = [pick(row, *columns) for row in expected_mail_outcomes(awkward)]
    result_df = streams.stream_ingest(spark, awkward, warehouse.folder)
    assert_rows_equal(result_df.select(*columns), expected)

    reports_df = warehouse.read(catalog.REPORTS).join(
        warehouse.read(catalog.MAIL_RUNS), "run_id"
    )
    attachments = {
        message["message_id"]: message["attachment"]
        for message in plain.messages(awkward)
    }
    expected_scores = []
    for message_id, report in rows(reports_df, "message_id", "report"):
        selected = plain.read_sheet(attachments[message_id]["content"]).selected()
        signals = [
            {
                **row,
                "search_query": plain.normalize_company_name(
                    awkward, row["company_name"]
                ),
            }
            for row in selected
        ]
        expected_scores.append(
            {
                "message_id": message_id,
                **pick(
                    plain.reference_scores(awkward, report, signals), *SCORE_COLUMNS
                ),
            }
        )
    assert_rows_equal(
        result_df.filter("status = 'completed'").select("message_id", *SCORE_COLUMNS),
        expected_scores,
    )


def test_upload_folder_to_reports(spark, folder):
    expected = []
    for file in plain.uploads(folder):
        big_movers, day = (
            file["sheet"].selected(big_movers=True),
            file["modified_at"].date(),
        )
        results = {
            "selected_rows": len(big_movers),
            "symbols": ",".join(row["symbol"] or "Unknown" for row in big_movers),
            "rows_with_news": sum(
                plain.article_count(folder, row["company_name"], day) > 0
                for row in big_movers
            ),
            "report_name": f"Summary-{day}.md",
        }
        expected.append(
            {
                **pick(file, "file_id", "desk", "file_name"),
                **outcome(results, file["sheet"].reason),
            }
        )
    assert_rows_equal(jobs.upload_folder_to_reports(spark, folder), expected)


def test_runs_to_scored_reports(spark, folder, warehouse):
    reports_by_run = {
        report["run_id"]: report for report in stated(folder, "write_reports")
    }
    signals_by_run = group_rows(stated(folder, "answered_signals"), "run_id")
    responses_by_run = group_rows(stated(folder, "generate_responses"), "run_id")
    expected = []
    for run_id in group_rows(read_table(folder, "signal_runs"), "run_id"):
        report = reports_by_run.get(run_id, {"report": "", "report_name": None})
        results = {
            "selected_rows": len(signals_by_run[run_id]),
            "rows_with_news": sum(
                row["status"] == "found" for row in signals_by_run[run_id]
            ),
            "answered_prompts": sum(
                row["status"] == "ok" for row in responses_by_run[run_id]
            ),
            "report_name": report["report_name"],
            **pick(
                plain.reference_scores(
                    folder, report["report"], signals_by_run[run_id]
                ),
                *SCORE_COLUMNS,
            ),
        }
        expected.append(
            {"run_id": run_id, **outcome(results, run_id not in reports_by_run)}
        )

    assert_rows_equal(
        jobs.runs_to_scored_reports(spark, folder, warehouse.folder), expected
    )
    assert_rows_equal(warehouse.read(catalog.REPORTS), stated(folder, "write_reports"))
    assert_rows_equal(
        warehouse.read(catalog.REPORT_BLOCKS), expected_report_blocks(folder)
    )
    assert_rows_equal(
        warehouse.read(catalog.DIGESTS), stated(folder, "write_news_digests")
    )
    assert rows(warehouse.read(catalog.RUN_HISTORY), "run_id") == [
        (run_id,) for run_id in sorted(reports_by_run)
    ]
    failures = [
        (run["run_id"], run["status"])
        for run in stated(folder, "validate_runs")
        if run["status"] != "ok"
    ]
    assert rows(warehouse.read(catalog.FAILED_RUNS), "run_id", "reason") == sorted(
        failures
    )


def expected_report_blocks(folder: str) -> list[dict]:
    listings_by_run, responses_by_run = (
        group_rows(stated(folder, name), "run_id")
        for name in ("signal_listing", "generate_responses")
    )
    prompt_titles = {
        row["prompt_no"]: row["title"] for row in stated(folder, "build_prompts")
    }
    expected = []
    for run in stated(folder, "sound_runs"):
        signals = sorted(listings_by_run[run["run_id"]], key=lambda row: row["pos"])
        listing_table = [
            [c.header for c in REPORT_COLUMNS],
            *([row[c.name] for c in REPORT_COLUMNS] for row in signals),
        ]
        blocks = [
            (None, "heading1", f"Signal Report - {run['run_date']}"),
            (None, "heading2", "Subset Data Listing"),
            (
                (None, "table", (listing_table, True))
                if signals
                else (None, "paragraph", "No data available.")
            ),
            (None, "heading2", "Analysis"),
        ]
        for number, response in sorted(
            (row["prompt_no"], row["response"])
            for row in responses_by_run[run["run_id"]]
        ):
            blocks += [
                (number, *block)
                for block in [
                    ("heading3", prompt_titles[number]),
                    *plain.parse_markdown_blocks(response),
                ]
            ]
        blocks.append(
            (None, "footer", "This content was created with Artificial Intelligence")
        )
        blocks.append(
            (None, "footer", f"Generated on: {run['started_at']:%Y-%m-%d %H:%M:%S}")
        )
        for block_no, (prompt_no, kind, content) in enumerate(blocks, 1):
            (block_rows, has_header), start_index = (
                (content, 1) if kind == "table" else (([[content]], False), 0)
            )
            expected += [
                (
                    run["run_id"],
                    block_no,
                    row_no,
                    column_no,
                    prompt_no,
                    kind,
                    has_header and row_no == 1,
                    cell,
                )
                for row_no, cells in enumerate(block_rows, start_index)
                for column_no, cell in enumerate(cells, start_index)
            ]
    return [dict(zip(catalog.REPORT_BLOCKS.fields.names, row)) for row in expected]


def test_report_layout(spark, folder):
    assert_rows_equal(
        reports.report_layout(spark, folder), expected_report_blocks(folder)
    )


def test_backtest_writes_outcome_counts(spark, samples, warehouse):
    analyses.backtest_signal_ratings(spark, samples / "sf0.01", warehouse.folder)
    backtest_rows = stated(str(samples / "sf0.01"), "backtest_signal_ratings")
    outcome_counts = Counter(
        (row["potential"], row["outcome"]) for row in backtest_rows
    )
    assert rows(warehouse.read(catalog.RATING_OUTCOMES)) == sorted(
        (*key, count) for key, count in outcome_counts.items()
    )


def load_workbooks(folder: str) -> list[dict]:
    """Return the uploaded and emailed workbooks, each with its parsed ``sheet`` and a synthetic ``run_id``."""
    workbooks = [
        {
            **file,
            "origin": "upload",
            "input_id": str(file["file_id"]),
            "started_at": file["modified_at"],
        }
        for file in plain.uploads(folder)
    ]
    for message in plain.messages(folder):
        if attachment := message["attachment"]:
            identifiers = {
                "origin": "mail",
                "input_id": message["message_id"],
                "file_name": attachment["file_name"],
            }
            sheet = plain.read_sheet(attachment["content"])
            workbooks.append(
                {
                    **identifiers,
                    "desk": message["desk"],
                    "started_at": message["received_at"],
                    "sheet": sheet,
                }
            )
    return [{**workbook, "run_id": run_id} for run_id, workbook in enumerate(workbooks)]


@pytest.fixture(scope="module")
def as_runs(folder, tmp_path_factory) -> str:
    """Write input tables with one loaded run per valid workbook, plus the recorded responses to replay for it."""
    copied_tables = {
        name: read_table(folder, name)
        for name in ("news_articles", "config_files", "word_lists")
    }
    generated_tables = {
        name: []
        for name in (
            "signal_runs",
            "signal_rows",
            "lookup_replies",
            "model_calls",
            "search_responses",
        )
    }
    recordings = {
        name: group_rows(read_table(folder, name), "run_id")
        for name in ("lookup_replies", "model_calls")
    }
    runs_by_desk = group_rows(read_table(folder, "signal_runs"), "desk")
    responses_by_symbol = group_rows(
        sorted(
            read_table(folder, "search_responses"), key=lambda row: row["response_id"]
        ),
        "symbol",
    )
    for workbook in load_workbooks(folder):
        sheet, run_key, started_at = (
            workbook["sheet"],
            pick(workbook, "run_id"),
            workbook["started_at"],
        )
        if sheet.reason:
            continue
        generated_tables["signal_runs"].append(
            {**workbook, "headers": list(sheet.headers.values())}
        )
        for row in sheet.signals:
            date_text = row["reversal_date"] and str(row["reversal_date"])
            generated_tables["signal_rows"].append(
                {**row, **run_key, "reversal_date": date_text}
            )
        prior_runs = [
            (run["started_at"], run["run_id"])
            for run in runs_by_desk[workbook["desk"]]
            if run["started_at"] <= started_at
        ]
        for name, rows_by_run in recordings.items():
            generated_tables[name] += (
                [{**row, **run_key} for row in rows_by_run[max(prior_runs)[1]]]
                if prior_runs
                else []
            )
        for row in (
            row
            for symbol in {row["symbol"] for row in sheet.signals}
            for row in responses_by_symbol[symbol]
        ):
            if 0 <= (started_at.date() - row["received_at"].date()).days <= 7:
                generated_tables["search_responses"].append(
                    {
                        **row,
                        **run_key,
                        "response_id": len(generated_tables["search_responses"]),
                    }
                )
    return write_tables(
        tmp_path_factory.mktemp("as_runs"), **copied_tables, **generated_tables
    )


def test_emailed_workbook_reports_match_equivalent_loaded_runs(
    spark, folder, as_runs, warehouse
):
    signals_by_run, responses_by_run, digests_by_run, reports_by_run = (
        group_rows(stated(as_runs, name), "run_id")
        for name in (
            "answered_signals",
            "generate_responses",
            "write_news_digests",
            "write_reports",
        )
    )
    expected = []
    for workbook in (
        workbook for workbook in load_workbooks(folder) if workbook["origin"] == "mail"
    ):
        run_signals = signals_by_run[workbook["run_id"]]
        (digest,) = digests_by_run.get(workbook["run_id"], [{"digest": None}])
        (report,) = reports_by_run.get(
            workbook["run_id"], [{"report": "", "report_name": None}]
        )
        results = {
            "selected_rows": len(run_signals),
            "looked_up_rows": sum(row["origin"] == "lookup" for row in run_signals),
            "rows_with_news": sum(row["status"] == "found" for row in run_signals),
            "answered_prompts": sum(
                row["status"] == "ok" for row in responses_by_run[workbook["run_id"]]
            ),
            "digest": digest["digest"],
            "report_name": report["report_name"],
            **pick(
                plain.reference_scores(folder, report["report"], run_signals),
                *SCORE_COLUMNS,
            ),
        }
        identifiers = {"message_id": workbook["input_id"], "desk": workbook["desk"]}
        expected.append({**identifiers, **outcome(results, workbook["sheet"].reason)})
    assert_rows_equal(
        jobs.mailbox_to_searched_reports(spark, folder, warehouse.folder), expected
    )
    completed_count = sum(row["status"] == "completed" for row in expected)
    for table in (
        catalog.REPORTS,
        catalog.RUN_HISTORY,
        catalog.ARCHIVE,
        catalog.OUTBOX,
    ):
        assert warehouse.read(table).count() == completed_count


def test_loaded_workbooks_are_available_to_downstream_analyses(
    spark, folder, as_runs, warehouse
):
    summaries_by_run = {
        row["run_id"]: row for row in stated(as_runs, "rule_based_reports")
    }
    columns = list(next(iter(summaries_by_run.values())))[1:]
    expected = []
    for workbook in load_workbooks(folder):
        summary = summaries_by_run.get(workbook["run_id"], dict.fromkeys(columns))
        results = outcome(
            {"loaded_rows": len(workbook["sheet"].signals), **pick(summary, *columns)},
            workbook["sheet"].reason,
        )
        expected.append(
            {**pick(workbook, "origin", "input_id", "desk", "file_name"), **results}
        )
    assert_rows_equal(
        jobs.workbooks_to_rule_reports(spark, folder, warehouse.folder), expected
    )

    workbooks_by_input = {
        (workbook["origin"], workbook["input_id"]): workbook
        for workbook in load_workbooks(folder)
    }
    workbooks_by_run = {
        run_id: workbooks_by_input[origin, input_id]
        for origin, input_id, run_id in rows(warehouse.read(catalog.WORKBOOK_RUNS))
    }
    setups = collect_records(analyses.top_setups(spark, (folder, warehouse.folder)))
    assert_rows_equal(
        [{**row, **pick(workbooks_by_run[row["run_id"]], "run_id")} for row in setups],
        stated(as_runs, "top_setups"),
    )
    quarantine_reasons = {
        run_id: workbook["sheet"].reason
        for run_id, workbook in workbooks_by_run.items()
        if workbook["sheet"].reason
    }
    assert (
        dict(rows(warehouse.read(catalog.QUARANTINED_WORKBOOKS), "file_id", "reason"))
        == quarantine_reasons
    )
    assert {
        run_id for (run_id,) in rows(warehouse.read(catalog.RULE_REPORTS), "run_id")
    } == workbooks_by_run.keys() - quarantine_reasons
