"""Tests that compare mail, workbook and stored digest queries with per-file reference implementations."""

import hashlib
import re
from collections import Counter
from datetime import date

from tests.support import plain
from tests.support.compare import assert_rows_equal, read_table, stated
from tests.support.plain import group_rows, pick
from turnwire.queries import intake, searches, streams


def test_scan_mail_parts(spark, folder):
    expected = [
        {
            **pick(message, "message_id"),
            **pick(
                part, "part_no", "subject", "content_type", "file_name", "size_bytes"
            ),
        }
        for message in plain.messages(folder)
        for part in message["parts"]
    ]
    assert_rows_equal(intake.scan_mail_parts(spark, folder), expected)


def test_filter_inbox(spark, folder):
    null_attachment = {"part_no": None, "file_name": None}
    expected = [
        {
            **pick(message, "message_id", "desk", "status"),
            **pick(message["attachment"] or null_attachment, *null_attachment),
        }
        for message in plain.messages(folder)
    ]
    assert_rows_equal(intake.filter_inbox(spark, folder), expected)


def test_ingest_mail_attachments(spark, folder):
    expected = [
        {
            **pick(message, "message_id", "desk"),
            **pick(message["attachment"], "part_no", "file_name", "size_bytes"),
            "sha256": hashlib.sha256(message["attachment"]["content"]).hexdigest(),
        }
        for message in plain.messages(folder)
        if message["attachment"]
    ]
    assert_rows_equal(intake.ingest_mail_attachments(spark, folder), expected)


def test_stream_mailbox_once(spark, folder):
    expected = []
    for message in plain.messages(folder):
        entry = {**pick(message, "message_id", "desk"), "status": "skipped"}
        entry.update(file_name=None, latest_date=None, selected_rows=None)
        if message["status"] == "undecodable":
            entry.update(status="undecodable")
        elif message["attachment"]:
            sheet = plain.read_sheet(message["attachment"]["content"])
            entry.update(status="failed", file_name=message["attachment"]["file_name"])
            if not sheet.reason:
                entry.update(
                    status="completed",
                    latest_date=sheet.latest_date,
                    selected_rows=len(sheet.selected()),
                )
        expected.append(entry)
    assert_rows_equal(streams.stream_mailbox_once(spark, folder), expected)


def test_scan_workbooks(spark, folder):
    expected = [
        {
            "file_id": file["file_id"],
            "row_no": row_no,
            "column_no": column_no,
            "header": file["sheet"].headers.get(column_no),
            "kind": kind,
            "cell_value": value,
        }
        for file in plain.uploads(folder)
        for row_no, row in file["sheet"].data_rows.items()
        for column_no, (kind, value) in row.items()
    ]
    assert_rows_equal(intake.scan_workbooks(spark, folder), expected)


def test_profile_workbooks(spark, folder):
    expected = []
    for file in plain.uploads(folder):
        data_rows = file["sheet"].data_rows.values()
        for column_no, header in file["sheet"].headers.items():
            type_counts = Counter(
                row[column_no][0] for row in data_rows if column_no in row
            )
            del type_counts["error"]
            expected.append(
                {
                    "file_id": file["file_id"],
                    "column_no": column_no,
                    "header": header,
                    "data_rows": len(data_rows),
                    **{
                        f"{kind}_cells": type_counts[kind]
                        for kind in ("date", "number", "text")
                    },
                    "other_cells": len(data_rows) - type_counts.total(),
                    "inferred_type": (
                        "mixed"
                        if len(type_counts) > 1
                        else next(iter(type_counts), "empty")
                    ),
                }
            )
    assert_rows_equal(intake.profile_workbooks(spark, folder), expected)


def test_load_workbooks(spark, folder):
    expected = [
        {"file_id": file["file_id"], **row}
        for file in plain.uploads(folder)
        for row in file["sheet"].signals
    ]
    assert_rows_equal(intake.load_workbooks(spark, folder), expected)


def test_stream_upload_ledger(spark, folder):
    expected = [
        {
            **pick(file, "file_id", "desk", "file_name"),
            "status": "failed" if file["sheet"].reason else "completed",
            "reason": file["sheet"].reason,
            "loaded_rows": None if file["sheet"].reason else len(file["sheet"].signals),
        }
        for file in plain.uploads(folder)
    ]
    assert_rows_equal(streams.stream_upload_ledger(spark, folder), expected)


def test_archive_uploads(spark, folder):
    files = read_table(folder, "stored_files")
    valid_upload_ids = {
        file["file_id"] for file in plain.uploads(folder) if not file["sheet"].reason
    }
    archived_names = {
        (file["desk"], file["file_name"])
        for file in files
        if file["folder"] == "completed"
    }
    expected = []
    for file in files:
        entry = pick(file, "file_id", "desk", "folder", "file_name")
        entry.update(
            size_bytes=len(file["file_bytes"]),
            moved=file["file_id"] in valid_upload_ids,
        )
        if entry["moved"]:
            timestamp_suffix = (
                "_20251201090000"
                if (file["desk"], file["file_name"]) in archived_names
                else ""
            )
            entry.update(
                folder="completed",
                file_name=f"{file['file_name'][:-5]}{timestamp_suffix}.xlsx",
            )
        expected.append(entry)
    assert_rows_equal(intake.archive_uploads(spark, folder), expected)


def test_newest_upload(spark, folder):
    uploads_by_desk = group_rows(plain.uploads(folder), "desk")
    null_upload = dict.fromkeys(["file_id", "file_name", "modified_at"])
    expected = []
    for desk in group_rows(read_table(folder, "stored_files"), "desk"):
        sorted_uploads = sorted(
            uploads_by_desk[desk], key=lambda file: file["file_name"]
        )
        latest_upload = max(
            sorted_uploads, key=lambda file: file["modified_at"], default=null_upload
        )
        status = "ok" if sorted_uploads else "no_workbook"
        expected.append(
            {
                "desk": desk,
                "status": status,
                "waiting_files": len(sorted_uploads),
                **pick(latest_upload, *null_upload),
            }
        )
    assert_rows_equal(intake.newest_upload(spark, folder), expected)


def test_pending_inputs(spark, folder):
    files = read_table(folder, "stored_files")
    archived_contents = {
        (file["desk"], file["file_bytes"])
        for file in files
        if file["folder"] == "completed"
    }
    processed_run_ids = {
        record["run_id"] for record in read_table(folder, "run_history")
    }
    pending = [
        ("upload", *pick(file, "file_id", "desk", "file_name", "modified_at").values())
        for file in plain.uploads(folder)
        if (file["desk"], file["file_bytes"]) not in archived_contents
    ] + [
        ("run", *pick(run, "run_id", "desk", "input_filename", "started_at").values())
        for run in read_table(folder, "signal_runs")
        if run["run_id"] not in processed_run_ids
    ]
    columns = ["kind", "input_id", "desk", "input_name", "arrived_at"]
    assert_rows_equal(
        intake.pending_inputs(spark, folder),
        [dict(zip(columns, row)) for row in pending],
    )


def expected_stored_digests(folder: str) -> list[dict]:
    def parse_digest_date(file_name: str) -> date | None:
        try:
            return date.fromisoformat(
                re.sub(r"\ANewsSummary-(.{10})\.txt\Z", r"\1", file_name)
            )
        except ValueError:
            return None

    return [
        {
            **pick(file, "file_id", "desk"),
            "digest_date": parse_digest_date(file["file_name"]),
            "digest": file["file_bytes"]
            .decode(errors="replace")
            .replace("\r\n", "\n")
            .replace("\r", "\n"),
            "repaired": file["file_bytes"].decode(errors="replace").encode()
            != file["file_bytes"],
        }
        for file in read_table(folder, "stored_files")
        if file["folder"] == "digests"
    ]


def test_scan_digests(spark, folder):
    assert_rows_equal(
        intake.scan_digests(spark, folder), expected_stored_digests(folder)
    )


def test_parse_digest_articles(spark, folder):
    expected = []
    for file in expected_stored_digests(folder):
        lines = file["digest"].split("\n")
        section_match = None
        for line_no, (line, next_line) in enumerate(zip(lines, [*lines[1:], ""]), 1):
            if line.startswith(("## ", "Error fetching news for ")):
                section_match = re.fullmatch(
                    r"## News for (?P<symbol>.*?) \((?P<term>.*)\)", line
                )
            article_match = re.fullmatch(
                r"- \*\*(.*?)\*\* \((.*)\) - (\d{4}-\d\d-\d\d)", line
            )
            if section_match and article_match:
                expected.append(
                    {
                        "file_id": file["file_id"],
                        "line_no": line_no,
                        **section_match.groupdict(),
                        **dict(
                            zip(
                                ["title", "source_name", "published"],
                                article_match.groups(),
                            )
                        ),
                        "url": next_line[2:] if next_line.startswith("  ") else None,
                    }
                )
    assert expected
    assert_rows_equal(intake.parse_digest_articles(spark, folder), expected)


def test_publish_daily_digests(spark, folder):
    latest_digests = {
        (file["desk"], file["digest_date"]): (None, file["digest"])
        for file in expected_stored_digests(folder)
    }
    digests_by_run = {
        row["run_id"]: row["digest"] for row in stated(folder, "write_news_digests")
    }
    for run in sorted(
        stated(folder, "sound_runs"), key=lambda run: (run["started_at"], run["run_id"])
    ):
        latest_digests[run["desk"], run["run_date"]] = (
            run["run_id"],
            digests_by_run[run["run_id"]],
        )
    expected = [
        {
            "desk": desk,
            "digest_date": day,
            "file_name": f"NewsSummary-{day}.txt",
            "run_id": run_id,
            "digest": digest,
        }
        for (desk, day), (run_id, digest) in latest_digests.items()
        if day
    ]
    assert_rows_equal(searches.publish_daily_digests(spark, folder), expected)
