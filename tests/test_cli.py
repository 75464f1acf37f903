"""End-to-end CLI tests using real input and output files."""

import os

import pytest

from tests.support.builders import (
    HEADERS,
    NOON,
    build_email,
    raw,
    build_workbook,
    write_tables,
)
from tests.support.compare import rows
from turnwire import cli
from turnwire.sinks import catalog

PROMPTS = [
    {"file_path": "prompts/analysis.txt", "file_text": "Outlook\nSay how it looks."}
]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def build_signal_row(symbol: str, magnitude: float) -> list:
    return [symbol, f"{symbol} Inc.", NOON, "up", 1, 1, 1, magnitude]


def test_uploads_job_ingests_folder_and_exports_reports(tmp_path, warehouse, capsys):
    data_dir = write_tables(tmp_path / "data", config_files=PROMPTS)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    command = [
        "uploads",
        "big_movers",
        "--data",
        data_dir,
        "--output",
        warehouse.folder,
        "--folder",
        str(inbox),
    ]
    assert cli.main([*command, "--dry-run"]) == 2
    assert "waiting" in capsys.readouterr().err

    (inbox / "old.xlsx").write_bytes(b"no workbook")
    os.utime(inbox / "old.xlsx", (1e9, 1e9))
    (inbox / "new.xlsx").write_bytes(
        build_workbook(
            HEADERS, build_signal_row("SMALL", 1), build_signal_row("BIG", 9)
        )
    )
    assert (
        cli.main([*command, "--newest", "--limit", "1", "--model", "string:capwords"])
        == 0
    )
    assert cli.main([*command, "--file", "old.xlsx", "--dry-run"]) == 3
    outcomes = rows(
        warehouse.read(catalog.RUN_OUTCOMES), "input_filename", "reason", "symbols"
    )
    assert outcomes == [("new.xlsx", None, "BIG"), ("old.xlsx", "unreadable", None)]
    assert sorted(file.name for file in inbox.iterdir()) == ["new.xlsx", "old.xlsx"]

    assert (
        cli.main(
            [
                "export",
                "reports",
                "--output",
                warehouse.folder,
                "--to",
                str(tmp_path / "files"),
            ]
        )
        == 0
    )
    (report,) = (tmp_path / "files").rglob("Summary-*.md")
    assert "| BIG | BIG Inc. | 2025-10-10 | up |" in report.read_text()
    assert "### Outlook\n\nYou Are A Financial Analyst." in report.read_text()
    assert cli.main(["history", "--output", warehouse.folder]) == 0
    assert report.name in capsys.readouterr().out


def test_mailbox_job_uses_custom_subject_term_and_article_store(tmp_path, warehouse):
    message = build_email(
        "Fwd: s&p500 today",
        ("today.xlsx", build_workbook(HEADERS, build_signal_row("Acme", 1))),
    )
    revisions = [
        {
            "article_id": article_id,
            "url": "https://news.example/1",
            "title": "Acme rose",
        }
        for article_id in (1, 2)
    ]
    mailbox = [{"message_id": "m", "raw_message": raw(message)}]
    data_dir = write_tables(
        tmp_path / "data", mail_messages=mailbox, news_articles=revisions
    )
    store_path = str(tmp_path / "store")
    assert (
        cli.main(
            [
                "query",
                "upsert_article_store",
                "--data",
                data_dir,
                "--output",
                store_path,
            ]
        )
        == 0
    )
    options = [
        "--output",
        warehouse.folder,
        "--subject-term",
        "S&P500",
        "--article-store",
        store_path,
    ]
    assert cli.main(["mailbox", "--data", data_dir, "--dry-run", *options]) == 0
    assert rows(warehouse.read(catalog.RUN_OUTCOMES), "run_id", "articles") == [(1, 1)]
    assert rows(warehouse.read(catalog.UNMAILED_RUNS)) == [(1, "no_recipients")]


def test_empty_input_and_usage_error_have_distinct_exit_codes(tmp_path, warehouse):
    assert (
        cli.main(
            [
                "runs",
                "--data",
                write_tables(tmp_path / "data"),
                "--output",
                warehouse.folder,
            ]
        )
        == 2
    )
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["uploads", "no_such_mode"])
    assert exc_info.value.code == 1


@pytest.mark.parametrize("job", ["mailbox", "uploads"])
def test_report_jobs_require_model_or_dry_run(tmp_path, awkward, capsys, job):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--data", awkward, "--output", str(tmp_path / "output")])
    assert (
        exc_info.value.code == 1
        and "--dry-run --model is required" in capsys.readouterr().err
    )
    assert not (tmp_path / "output").exists()


def test_workbooks_job_ingests_folder_for_rule_report_export_and_queries(
    tmp_path, warehouse, capsys
):
    articles = [{"article_id": 1, "title": "Big rose", "published_at": "2025-09-25"}]
    data_dir = write_tables(tmp_path / "data", news_articles=articles)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "_dow30.xlsx").write_bytes(
        build_workbook(
            HEADERS,
            build_signal_row("SMALL", 1),
            [*build_signal_row("BIG", 9), 6, 5, 2, "Energy"],
        )
    )
    os.utime(inbox / "_dow30.xlsx", (NOON.timestamp(), NOON.timestamp()))
    options = [
        "--data",
        data_dir,
        "--output",
        warehouse.folder,
        "--folder",
        str(inbox),
        "--limit=1",
        "--days-back=20",
    ]
    assert [cli.main(["workbooks", "big_movers", *options]) for _ in range(2)] == [0, 2]

    assert (
        cli.main(
            [
                "export",
                "rule_reports",
                "--output",
                warehouse.folder,
                "--to",
                str(tmp_path / "a b"),
            ]
        )
        == 0
    )
    (report,) = (tmp_path / "a b").rglob("Summary-*.md")
    assert [
        line
        for line in report.read_text().splitlines()
        if line.startswith(("| BIG", "| 1 ", "No data"))
    ] == [
        "| BIG | BIG Inc. | 2025-10-10 | up | 1.0 | 1.0 | 1.0 |",
        "| 1 | Energy | 1 | 0 |  |  |",
        "| BIG | High | 0.33 | Big rose |  |",
        "| BIG | 0.67 | supported | no |",
        "| 1 | BIG | 2.0 | 1 |",
        "No data available.",
    ]
    assert (
        cli.main(
            [
                "query",
                "latest_signals",
                "--data",
                data_dir,
                "--loaded",
                warehouse.folder,
            ]
        )
        == 0
    )
    assert "SMALL" in capsys.readouterr().out
