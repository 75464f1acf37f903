"""Test sources other than the input tables, and how jobs quarantine invalid input."""

import json
from collections import defaultdict
from datetime import date, datetime

from tests.support import plain
from tests.support.builders import (
    NOON,
    RawCell,
    raw,
    build_shared_strings_xml,
    build_styles_xml,
    table,
    build_workbook,
    write_tables,
)
from tests.support.compare import assert_rows_equal, read_table, rows, stated
from turnwire.operators.profiling import explode_sheet_cells
from turnwire.plans import ingestion
from turnwire.queries import analyses, intake, reports, searches, signals, streams
from turnwire.schemas import REPORT_COLUMNS
from turnwire.sinks import catalog
from turnwire.sources.digest_files import scan_digests
from turnwire.sources.documents import decode_documents, build_document_texts
from turnwire.sources.folders import read_folder
from turnwire.sources.mail import (
    WORKBOOK_MIME_TYPE,
    decode_messages,
    explode_mime_parts,
    classify_messages,
)
from turnwire.sources.tables import InputTables
from turnwire.sources.workbooks import read_sheets


def files(spark, *contents):
    records = [
        {"file_id": file_id, "file_bytes": content}
        for file_id, content in enumerate(contents, 1)
    ]
    return table(spark, "stored_files", records)


def test_cell_kind_is_inferred_from_type_and_number_format(spark):
    parts = {
        "xl/styles.xml": build_styles_xml(
            '<numFmts><numFmt numFmtId="164" formatCode="d\\-mmm"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
        ),
        "xl/sharedStrings.xml": build_shared_strings_xml(
            "<si><t>東京</t><rPh><t>トウキョウ</t></rPh></si>"
        ),
    }
    expected = {
        's="1"><v>45000</v>': ("date", "45000"),
        's="2"><v>3</v>': ("number", "3"),
        't="s"><v>0</v>': ("text", "東京"),
        't="str"><f>A1</f><v>result</v>': ("text", "result"),
        't="b"><v>0</v>': ("boolean", "FALSE"),
        't="d"><v>1900-01-01T12:00:00</v>': ("date", "2.5"),
        't="e"><v>#REF!</v>': ("error", "#REF!"),
    }
    content = build_workbook(
        ["A"], [*map(RawCell, expected), RawCell("><f>NOW()</f>")], extra_parts=parts
    )
    actual = rows(
        explode_sheet_cells(read_sheets(files(spark, content))),
        "column_no",
        "kind",
        "cell_value",
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_reloading_a_file_replaces_its_rows(spark, warehouse):
    ingestion.load_workbooks(
        files(spark, *[build_workbook(["Symbol"], ["A"], ["B"])] * 4), warehouse
    )
    # The third workbook deliberately has malformed XML after many valid rows.
    corrupt_workbook = build_workbook(
        ["Symbol"], *[["C"]] * 5000, [RawCell("><v>1</x>")]
    )
    ingestion.load_workbooks(
        files(
            spark,
            build_workbook(["Ticker"], ["C"]),
            build_workbook(["Symbol"]),
            corrupt_workbook,
        ),
        warehouse,
    )
    assert rows(ingestion.read_loaded_signals(warehouse), "file_id", "symbol") == [
        (1, "C"),
        (4, "A"),
        (4, "B"),
    ]
    assert rows(
        warehouse.read(catalog.QUARANTINED_WORKBOOKS), "reason", "file_bytes"
    ) == [("unreadable", corrupt_workbook)]
    assert rows(warehouse.read(catalog.WORKBOOKS), "file_id", "headers")[0] == (
        1,
        ["Ticker"],
    )


def test_reads_workbooks_and_digests_from_filesystem(spark, tmp_path, warehouse):
    inbox = tmp_path / "in box"
    (inbox / "completed").mkdir(parents=True)
    contents = {
        "a b.xlsx": build_workbook(["Reversal Date"], [NOON]),
        "empty.xlsx": b"",
        "completed/old.xlsx": b"old",
    }
    contents |= {"_dow30.xlsx": build_workbook(["Symbol"]), ".lock.xlsx": b"?"}
    for name, content in {**contents, "NewsSummary-2025-10-01.txt": b"a\r\n"}.items():
        (inbox / name).write_bytes(content)

    loaded = ingestion.load_workbooks(read_folder(spark, inbox), warehouse)
    expected_reasons = {
        "a b.xlsx": None,
        "_dow30.xlsx": None,
        "empty.xlsx": "unreadable",
        ".lock.xlsx": "unreadable",
    }
    assert rows(loaded.files, "file_name", "reason") == sorted(expected_reasons.items())
    assert rows(loaded.signals, "reversal_date") == [(NOON,)]
    digests_df = scan_digests(
        read_folder(spark, inbox / "NewsSummary-2025-10-01.txt", folder="digests")
    )
    assert rows(digests_df, "digest_date", "digest") == [(date(2025, 10, 1), "a\n")]


def test_documents_are_read_with_custom_decoder(spark):
    documents_df = decode_documents(
        files(spark, b"one\ftwo", b"\xff"), lambda content: content.decode().split("\f")
    )
    actual = rows(
        build_document_texts(documents_df),
        "run_id",
        "status",
        "page_count",
        "document_text",
    )
    assert actual == [(1, "ok", 2, "onetwo"), (2, "error", None, None)]


def test_parses_unusual_mail_headers_and_mime_parts(spark):
    # A synthetic message with raw UTF-8 in its subject, an encoded file name and a delivery status report.
    message = (
        "Subject: Clôture\r\n\tDOW30\r\nContent-Type: Multipart/Mixed; boundary=b\r\n\r\n"
        '--b\r\nContent-Type: text/csv; name="=?utf-8?q?caf=C3=A9.csv?="\r\n\r\na\r\nb\r\n'
        "--b\r\nContent-Type: message/delivery-status\r\n\r\nAction: failed\r\n--b--\r\n"
    )
    messages_df = table(
        spark,
        "mail_messages",
        [{"message_id": "m", "raw_message": raw(message.encode())}],
    )
    assert rows(
        explode_mime_parts(decode_messages(messages_df)).drop("message_id")
    ) == [
        (0, "Clôture\tDOW30", "multipart/mixed", None, None),
        (1, "Clôture\tDOW30", "text/csv", "café.csv", 4),
        (2, "Clôture\tDOW30", "message/delivery-status", None, 14),
    ]


def test_mail_ingestion_is_idempotent(spark, awkward, warehouse):
    first_rows, second_rows = (
        rows(intake.ingest_mail_attachments(spark, awkward, warehouse.folder))
        for _ in range(2)
    )
    statuses = sorted(
        (message["message_id"], message["status"])
        for message in plain.messages(awkward)
    )
    assert first_rows == second_rows
    assert (
        rows(warehouse.read(catalog.CONSUMED_MESSAGES), "message_id", "status")
        == statuses
    )
    undecodable_ids = [
        (message_id,) for message_id, status in statuses if status == "undecodable"
    ]
    assert (
        rows(warehouse.read(catalog.QUARANTINED_MESSAGES), "message_id")
        == undecodable_ids
    )


def test_archiving_is_idempotent(spark, awkward, warehouse):
    files_df = InputTables(spark, awkward).read("stored_files")
    first_df = ingestion.archive_uploads(files_df, warehouse, NOON)
    second_df = ingestion.archive_uploads(
        first_df.drop("moved"), warehouse, datetime(2026, 1, 1)
    )
    assert second_df.filter("moved").isEmpty()
    assert rows(second_df.drop("moved")) == rows(first_df.drop("moved"))
    assert rows(warehouse.read(catalog.ARCHIVE)) == rows(
        first_df.filter("moved").drop("moved")
    )
    assert rows(first_df, "file_id", "desk", "file_bytes") == rows(
        files_df, "file_id", "desk", "file_bytes"
    )


def test_invalid_input_is_quarantined(spark, awkward, warehouse):
    def get_expected_ids(statement_name: str, key: str, predicate) -> list[tuple]:
        return sorted(
            (row[key],) for row in stated(awkward, statement_name) if predicate(row)
        )

    for query in (
        signals.validate_runs,
        signals.parse_lookup_replies,
        searches.scan_search_articles,
        intake.scan_watchlists,
        intake.profile_workbooks,
    ):
        query(spark, awkward, warehouse.folder)

    bad_date_run_ids = get_expected_ids(
        "parse_signal_dates", "run_id", lambda row: row["bad_date"]
    )
    assert rows(warehouse.read(catalog.BAD_DATE_ROWS), "run_id") == bad_date_run_ids
    invalid_reply_run_ids = get_expected_ids(
        "judged_replies", "run_id", lambda row: not row["is_valid"]
    )
    assert (
        rows(warehouse.read(catalog.INVALID_REPLIES), "run_id") == invalid_reply_run_ids
    )
    unreadable_response_ids = get_expected_ids(
        "judged_responses",
        "response_id",
        lambda row: row["error_message"] is None and not row["is_readable"],
    )
    assert (
        rows(warehouse.read(catalog.UNREADABLE_RESPONSES), "response_id")
        == unreadable_response_ids
    )
    unreadable_watchlists = rows(
        warehouse.read(catalog.UNREADABLE_WATCHLISTS), "file_path"
    )
    assert unreadable_watchlists == [
        ("watchlists/mixed.json",),
        ("watchlists/trailing.json",),
    ]
    sheets = {file["file_id"]: file["sheet"] for file in plain.uploads(awkward)}
    unreadable_file_ids = [
        (file_id,) for file_id, sheet in sheets.items() if sheet.reason == "unreadable"
    ]
    assert (
        rows(warehouse.read(catalog.QUARANTINED_WORKBOOKS), "file_id")
        == unreadable_file_ids
    )
    expected_previews = [
        (file_id, row_no)
        for file_id, sheet in sheets.items()
        for row_no in list(sheet.data_rows)[:5]
    ]
    assert (
        rows(warehouse.read(catalog.WORKBOOK_PREVIEWS), "file_id", "row_no")
        == expected_previews
    )


def test_every_run_is_queued_once_or_recorded_as_unmailed(spark, awkward, warehouse):
    for _ in range(2):
        queued_run_ids = rows(
            reports.build_outbox(spark, awkward, warehouse.folder), "run_id"
        )
    unmailed_df = warehouse.read(catalog.UNMAILED_RUNS)
    assert sorted(queued_run_ids + rows(unmailed_df, "run_id")) == rows(
        InputTables(spark, awkward).read("signal_runs"), "run_id"
    )
    assert set(rows(unmailed_df, "reason")) == {("no_report",), ("no_recipients",)}


def test_rule_based_reports_contain_summary_listing_and_analyses(
    spark, awkward, warehouse
):
    signal_counts = dict(
        rows(
            analyses.rule_based_reports(spark, awkward, warehouse.folder),
            "run_id",
            "signals",
        )
    )
    reports_by_run = defaultdict(str)
    for run_id, *_, line in rows(
        warehouse.read(catalog.RULE_REPORTS), "run_id", "section_no", "place", "line"
    ):
        reports_by_run[run_id] += f"{line}\n"
    setups = plain.group_rows(
        sorted(stated(awkward, "top_setups"), key=lambda row: row["setup_rank"]),
        "run_id",
    )
    outliers = plain.group_rows(stated(awkward, "signal_outliers"), "run_id")
    sectors = plain.group_rows(stated(awkward, "sector_pressure"), "run_id")
    assert reports_by_run.keys() == signal_counts.keys()
    for run_id, report in reports_by_run.items():
        _, summary, listing, *sections = report.split("\n## ")
        assert f"Signals: {signal_counts[run_id]} (" in summary
        assert listing.count("\n|") == (
            signal_counts[run_id] + 2 if signal_counts[run_id] else 0
        )
        row_counts = [
            len(sectors[run_id]),
            signal_counts[run_id],
            signal_counts[run_id],
            len(setups[run_id]),
            len(outliers[run_id]),
        ]
        assert [section.count("\n|") for section in sections] == [
            row_count and row_count + 2 for row_count in row_counts
        ]
        assert [line.split(" | ")[1] for line in sections[3].split("\n|")[3:]] == [
            (row["symbol"] or "").replace("|", " ") for row in setups[run_id]
        ]


def test_attachment_file_names_are_preserved_verbatim(spark):
    # Synthetic messages that each consist of a single attachment.
    names = [" a.xlsx", "b.xlsx ", "<c.xlsx>"]
    header = f'Subject: DOW30\nContent-Type: {WORKBOOK_MIME_TYPE}\nContent-Disposition: attachment; filename="%s"\n\n'
    messages = [
        {"message_id": name, "raw_message": raw((header % name).encode())}
        for name in names
    ]
    messages_df = table(spark, "mail_messages", messages)
    assert dict(
        rows(
            explode_mime_parts(decode_messages(messages_df)), "message_id", "file_name"
        )
    ) == dict(zip(names, names))
    assert rows(
        classify_messages(messages_df), "message_id", "status", "file_name"
    ) == [
        (" a.xlsx", "accepted", " a.xlsx"),
        ("<c.xlsx>", "no_workbook", None),
        ("b.xlsx ", "no_workbook", None),
    ]


def test_unparsable_mail_is_quarantined_with_distinct_status(spark, warehouse):
    nested_message = raw(b"Content-Type: message/rfc822\n\n" * 5000)
    messages = [
        {"message_id": "deep", "raw_message": nested_message},
        {"message_id": "garbled", "raw_message": "?"},
    ]
    ingestion.ingest_mail(table(spark, "mail_messages", messages), warehouse)
    quarantined = rows(
        warehouse.read(catalog.QUARANTINED_MESSAGES),
        "message_id",
        "status",
        "raw_message",
    )
    assert quarantined == [
        ("deep", "unparsable", nested_message),
        ("garbled", "undecodable", "?"),
    ]


def test_handles_very_large_config_files(spark, tmp_path):
    texts = {
        "primer.txt": "é" * 9_000_000,
        "prompts/analysis.txt": "Short\n\nLong\n" + "x" * 9_000_000,
    }
    config_files = [
        {"file_path": path, "file_text": text} for path, text in texts.items()
    ]
    input_dir = write_tables(
        tmp_path, signal_runs=[{"run_id": 1}], config_files=config_files
    )
    (_, short_prompt), (_, long_prompt) = rows(
        reports.build_prompts(spark, input_dir), "prompt_no", "full_prompt"
    )
    assert short_prompt.count("é") == 10_000 and short_prompt.endswith(
        "\nDATA: []\nTASK: Short"
    )
    assert (
        long_prompt == short_prompt.removesuffix("Short") + "Long\n" + "x" * 9_000_000
    )


def test_parses_json_with_large_values_and_duplicate_keys(spark, tmp_path):
    large_text = "x" * 21_000_000
    bodies = [
        json.dumps(
            {
                "status": "ok",
                "articles": [
                    {"title": "small", "content": large_text},
                    {"title": large_text},
                ],
            }
        ),
        '{"status": "error", "status": "ok", "totalResults": 1, "totalResults": 2, "articles": [{"title": "twice é"}]}',
        '{"%s": %s, "deep": %s, "status": "ok", "articles": [{"title": "odd"}]}'
        % ("k" * 60_000, "9" * 5000, "[" * 1500 + "]" * 1500),
        '{"status": "ok", "status": "ok", "articles": [{"title": NaN}]}',
    ]
    replies = [
        '[{"Symbol": "A", "SearchQuery": "a", "note": 1, "note": 2}]',
        '[{"Symbol": "B", "SearchQuery": 1, "SearchQuery": "last"}]',
        '[{"Symbol": "C", "SearchQuery": "first", "SearchQuery": 2}]',
    ]
    input_dir = write_tables(
        tmp_path,
        search_responses=[
            {"response_id": response_id, "body": body}
            for response_id, body in enumerate(bodies)
        ],
        lookup_replies=[
            {"run_id": run_id, "reply": reply} for run_id, reply in enumerate(replies)
        ],
        config_files=[
            {
                "file_path": "watchlists/w.json",
                "file_text": '[{"Ticker": "OLD", "Ticker": "NEW"}]',
            }
        ],
    )
    titles_df = searches.scan_search_articles(spark, input_dir).selectExpr(
        "response_id", "left(title, 7)", "length(title)"
    )
    assert rows(titles_df) == [
        (0, "small", 5),
        (0, "xxxxxxx", 21_000_000),
        (1, "twice é", 7),
        (2, "odd", 3),
    ]
    assert rows(signals.parse_lookup_replies(spark, input_dir)) == [
        (0, "A", 1, "a"),
        (1, "B", 1, "last"),
    ]
    assert rows(intake.scan_watchlists(spark, input_dir)) == [("w", 1, "NEW", None)]


def test_corrected_input_is_removed_from_error_tables(spark, tmp_path, warehouse):
    def run_and_get_error_keys(dir_name: str, corrected: bool) -> list[list[tuple]]:
        runs = [
            {
                "run_id": 1,
                "row_limit": 1 if corrected else -1,
                "recipients": "a@b.example",
            },
            {"run_id": 2},
        ]
        input_dir = write_tables(
            tmp_path / dir_name,
            signal_runs=[*runs, {"run_id": 3, "row_limit": -1}],
            signal_rows=[
                {
                    "run_id": 2,
                    "row_no": 2,
                    "reversal_date": "2025-10-09" if corrected else "soon",
                }
            ],
            report_documents=[{"run_id": 1, "page_texts": []}] if corrected else [],
            stored_files=[
                {
                    "file_id": 7,
                    "file_bytes": build_workbook(["Symbol"]) if corrected else b"?",
                }
            ],
        )
        for query in (
            signals.select_signals,
            signals.validate_runs,
            reports.build_outbox,
            intake.load_workbooks,
        ):
            query(spark, input_dir, warehouse.folder)
        error_tables = (
            catalog.FAILED_RUNS,
            catalog.BAD_DATE_ROWS,
            catalog.UNMAILED_RUNS,
            catalog.QUARANTINED_WORKBOOKS,
        )
        return [
            [key for (key,) in rows(warehouse.read(error_table), *error_table.key)]
            for error_table in error_tables
        ]

    assert run_and_get_error_keys("faulty", corrected=False) == [
        [1, 2, 3],
        [2],
        [1, 2, 3],
        [7],
    ]
    assert run_and_get_error_keys("mended", corrected=True) == [[3], [], [2, 3], []]
    assert run_and_get_error_keys("faulty again", corrected=False)[:2] == [
        [1, 2, 3],
        [2],
    ]


def test_mail_stream_stores_latest_signals_per_accepted_workbook(
    spark, awkward, warehouse
):
    streams.stream_mailbox_once(spark, awkward, warehouse.folder)
    column_names = [column.name for column in REPORT_COLUMNS]
    expected = [
        {
            "message_id": message["message_id"],
            "row_no": row["row_no"],
            "pos": pos,
            **plain.pick(row, *column_names),
        }
        for message in plain.messages(awkward)
        if message["attachment"]
        for pos, row in enumerate(
            plain.read_sheet(message["attachment"]["content"]).selected(), 1
        )
    ]
    assert_rows_equal(warehouse.read(catalog.MAIL_SIGNALS), expected)


def test_scoring_stream_records_unreadable_documents(spark, awkward, warehouse):
    streams.stream_report_scores(spark, awkward, warehouse.folder)
    expected = [
        (
            row["run_id"],
            row["file_name"],
            "no pages" if row["error_message"] is None else row["error_message"],
        )
        for row in read_table(awkward, "report_documents")
        if row["error_message"] is not None or row["page_texts"] is None
    ]
    assert expected and rows(warehouse.read(catalog.UNREADABLE_DOCUMENTS)) == sorted(
        expected
    )
