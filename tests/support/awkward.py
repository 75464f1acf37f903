"""Small input tables sampled from pools of edge cases. All text, including malformed input, is synthetic."""

import json
import math
from datetime import datetime, timedelta
from random import Random

from tests.support.builders import (
    HEADERS,
    RawCell,
    build_email,
    raw,
    word_lists,
    build_workbook,
)

NUM_RUNS = 40
SYMBOLS = [
    "ACM",
    "ACM",
    "acm",
    "KV.B",
    "OO",
    "Q",
    "É",
    "C",
    "",
    "A|B",
    "\U0001d538",
    "Ａ",
    None,
]
COMPANY_NAMES = [
    "Acme Inc.",
    " ACME\xa0CORP ",
    "Acme Health, Ltd",
    "Kel-Varro Holdings, Ltd.",
    "Oh Oh Co",
    "7Q",
    "Group Inc.",
    "Café & Fils",
    'The "Quote" \\ Works\r\nInc',
    "Co Op Group Bank",
    "Health",
    "100%s \U0001f680",
    "",
    "&",
    None,
]
DATES = ["2025-10-30", "10/30/2025", "2025-10-30 00:00:00"] * 4 + [
    "2025-10-29 23:59:59",
    "2025-10-20",
    None,
]
INVALID_DATES = [
    "2025-02-30",
    "2025-10-30\n",
    "2025-10-30T00:00:00",
    "1/2/2025",
    "",
    "0000-01-01",
    "2025-10-30 24:00:00",
]
NUMBERS = [
    1.0,
    2.5,
    2.5,
    3.0,
    4.25,
    5.0,
    0.0,
    -0.0,
    -9.5,
    80.0,
    1e-5,
    12345678.9,
    math.nan,
    math.inf,
    None,
]
TEXT_FRAGMENTS = [
    "Acme",
    "ACME's",
    "acme\xa0health",
    "Acmes",
    "Kel\nVarro",
    "kel",
    "oh oh oh",
    "7Q",
    "café, fils",
    "cafe",
    "group",
    "co-op group bank",
    "rose",
    "Strong",
    "fell.",
    "weak!",
    "lawsuit",
    "rates",
    "tariffs?!",
    "peers",
    "earnings",
    "the",
    "don't",
    "Acme Inc.",
    "inc.x",
    "KV.B",
    "acm_1",
    "generalizations",
    "ponies",
    "ies",
    "ﬁrm",
    "|",
    "x\x1fy",
    "C",
]
MARKDOWN_FRAGMENTS = [
    "# Title",
    "## ",
    "### **Deep**",
    "#### Four",
    " # indented",
    "* **x**",
    "- **x** *y* *",
    "****",
    "**a\r",
    "",
    " \u2003",
    "| Ticker | **Reversal Potential** | ticker |\n|:--|--:|\n"
    "| **ACM** | high |\n| Q || Low\n| ZZZ | so-so |\n| ** | Low |",
    "|ticker|reversal potential|\r\n| lost | High |\r\n| --- |\r\n| OO | MEDIUM |\r\n| ACM | *Low* |\r\n|-|-|\r",
    "\xa0 | a |  | c \\| d |",
    "|---|",
    "|",
    "text | with | pipes",
    "Plain. Words!\u2028| not a line",
]
TIMESTAMPS = [
    datetime(2025, 10, 28, 9) + timedelta(hours=hours)
    for hours in (0, 0, 5, 24, 72, 96, 112.5, 170)
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "signal_runs": _generate_runs(rng),
        "signal_rows": _generate_signal_rows(rng),
        "news_articles": _add_duplicates(rng, _generate_articles(rng)),
        "search_responses": _generate_responses(rng),
        "lookup_replies": _generate_lookup_replies(rng),
        "model_calls": _add_duplicates(rng, _generate_model_calls(rng)),
        "report_documents": _generate_documents(rng),
        "run_history": _generate_history(rng),
        "mail_messages": _add_duplicates(rng, _generate_messages(rng)),
        "stored_files": _generate_stored_files(rng),
        "config_files": _generate_config_files(),
        "word_lists": word_lists(),
    }


def _generate_rows(rng: Random, key: str, ids, **pools) -> list[dict]:
    """Generate one row per ID, sampling each column from its pool, or calling the pool if it is a function."""
    return [
        {
            key: value,
            **{
                name: pool() if callable(pool) else rng.choice(pool)
                for name, pool in pools.items()
            },
        }
        for value in ids
    ]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate every fourth row, add skew by repeating the first until it is a third of the table, and shuffle."""
    duplicated_rows = rows + rows[::4] + [rows[0]] * (len(rows) * 5 // 8)
    return rng.sample(duplicated_rows, len(duplicated_rows))


def _generate_text(rng: Random, max_fragments: int) -> str | None:
    return (
        None
        if rng.random() < 0.1
        else " ".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))
    )


def _generate_runs(rng: Random) -> list[dict]:
    partial_headers = [
        [name for name in HEADERS if name != missing]
        for missing in ("Reversal Date", "Expected Magnitude %")
    ]
    return _generate_rows(
        rng,
        "run_id",
        range(1, NUM_RUNS + 1),
        desk=["north", "north", "south", "Unknown"],
        input_filename=["DOW30_a.xlsx", "in/box/FOCUS_b.xlsx"],
        started_at=TIMESTAMPS,
        run_mode=["default", "big_movers", "big_movers", "Big_Movers", None],
        row_limit=[None] * 8 + [0, 2, 12, -1],
        headers=[HEADERS] * 4 + partial_headers + [["Ticker", *HEADERS[1:]], []],
        recipients=[
            "a@desk.example",
            " A@desk.example ,\x1fb c@desk.example\u3000,,a@desk.example",
            " , ",
            None,
        ],
    )


def _generate_signal_rows(rng: Random) -> list[dict]:
    rows = []
    for run_id in range(3, NUM_RUNS + 3):
        run_rows = _generate_rows(
            rng,
            "row_no",
            rng.sample(range(2, 60), rng.choice([1, 5, 18, 25])),
            run_id=[run_id],
            symbol=SYMBOLS,
            company_name=COMPANY_NAMES,
            reversal_date=[None] if run_id == 3 else DATES,
            direction=["up", "UP", "down", "Down", "flat", "", None],
            sector=["Food", "food", "Unknown", "", None],
            expected_duration_days=[5, 6, 7, 8, 90, None],
            remaining_days=[-2, 0, 3, 7, None],
            **dict.fromkeys(
                ["reversal_price", "hr1_value", "last_close_price"], NUMBERS
            ),
            **dict.fromkeys(
                ["expected_magnitude_pct", "remaining_magnitude_pct"], [*NUMBERS, 2e23]
            ),
        )
        if run_id - 4 in range(len(INVALID_DATES)):
            run_rows[0]["reversal_date"] = INVALID_DATES[run_id - 4]
        rows += run_rows
    # A long chain of renames whose endpoints are only connected transitively, through every intermediate step.
    rename_chain = [
        (f"L{step + offset:02}", f"Link {step} Inc")
        for step in range(20)
        for offset in (0, 1)
    ]
    return rows + [
        {"run_id": 0, "row_no": row_no, "symbol": symbol, "company_name": name}
        for row_no, (symbol, name) in enumerate(rename_chain + [("ALONE", None)])
    ]


def _generate_articles(rng: Random) -> list[dict]:
    days = [
        f"{datetime(2025, 10, 19) + timedelta(days=day):%Y-%m-%d}" for day in range(20)
    ]
    return _generate_rows(
        rng,
        "article_id",
        range(160),
        url=[f"https://news.example/{i}" for i in range(30)] + ["", None],
        news_source=[
            {"name": "Wire"},
            {"name": "wire"},
            {"name": "Unknown"},
            {"name": None},
            None,
        ],
        title=lambda: _generate_text(rng, 3),
        body=lambda: _generate_text(rng, 14),
        lang=["en"] * 9 + ["EN", "en-GB", None],
        published_at=days
        + [f"{day}T23:30:00-05:00" for day in days]
        + ["2025-10-32", "2025-1-5", "today", "", None],
        fetched_at=TIMESTAMPS,
    )


def _generate_responses(rng: Random) -> list[dict]:
    def generate_body() -> str | None:
        articles = _generate_rows(
            rng,
            "extra",
            range(rng.choice([0, 1, 3, 7])),
            source=[{"id": None, "name": "Wire (US)"}, {"name": ""}, {}, None],
            title=["Up 5%s", "Café\n\U0001f680", "x" * 900, "", None],
            url=[
                "https://news.example/1",
                "https://news.example/2",
                f"https://news.example/{rng.random()}",
                "",
                None,
            ],
            publishedAt=["2025-10-28T10:00:00Z", "soon", None],
        )
        valid = json.dumps({"status": "ok", "articles": articles})
        edge_cases = [
            valid[:-1],
            valid + "]",
            valid + " ok",
            f"{valid},{valid}",
            f"[{valid}]",
            valid.replace("ok", "OK"),
            f"\n{valid} ",
            '{"status": "ok", "articles": "none"}',
            '{"status": "ok", "articles": [null, 3]}',
            "{}",
            "<html>",
            "null",
            "",
            None,
        ]
        return rng.choice([valid] * 14 + edge_cases)

    return _generate_rows(
        rng,
        "response_id",
        range(500),
        run_id=range(1, NUM_RUNS + 3),
        symbol=SYMBOLS,
        received_at=TIMESTAMPS,
        body=generate_body,
        error_message=[None] * 9 + ["quota", ""],
    )


def _generate_lookup_replies(rng: Random) -> list[dict]:
    def generate_reply() -> str | None:
        entries = _generate_rows(
            rng,
            "note",
            range(6),
            Symbol=SYMBOLS,
            SearchQuery=["Acme", " acme ", "Oh OR Oh", "", None],
        )
        valid = json.dumps(entries, indent=1)
        invalid_entries = [
            {"Symbol": "Q"},
            {"symbol": "Q", "SearchQuery": "q"},
            {"Symbol": 7, "SearchQuery": "q"},
            None,
            [],
        ]
        malformed_replies = [
            f"Here: {valid}",
            f"{valid} Done.",
            f"{valid}]",
            valid[:-2],
            repr(entries),
            json.dumps(entries[0]),
        ]
        valid_replies = [valid, f"\x1c```json\n{valid}\n```\xa0", f"```{valid}```"]
        return rng.choice(
            valid_replies * 5
            + malformed_replies
            + ["[]", "", None]
            + [json.dumps([*entries, entry]) for entry in invalid_entries]
        )

    return _generate_rows(
        rng,
        "run_id",
        range(2, NUM_RUNS + 30),
        reply=generate_reply,
        received_at=TIMESTAMPS,
    )


def _generate_model_calls(rng: Random) -> list[dict]:
    return _generate_rows(
        rng,
        "call_id",
        range(260),
        run_id=range(1, NUM_RUNS + 3),
        prompt_no=[1, 1, 2, 9],
        called_at=TIMESTAMPS,
        outcome=[
            "ok",
            "ok",
            "ok",
            "quota",
            "server_error",
            "unavailable",
            "blocked",
            "OK",
        ],
        reply=lambda: (
            None
            if rng.random() < 0.1
            else "\n".join(rng.choices(MARKDOWN_FRAGMENTS, k=rng.randint(0, 7)))
        ),
    )


def _generate_documents(rng: Random) -> list[dict]:
    return _generate_rows(
        rng,
        "run_id",
        range(2, NUM_RUNS + 3),
        file_name=["Summary.pdf", "out/dir/Summary 2.pdf"],
        created_at=[*TIMESTAMPS, datetime(2025, 3, 9, 2, 30, 0, 120000)],
        page_texts=lambda: (
            None
            if rng.random() < 0.1
            else [_generate_text(rng, 25) for _ in range(rng.randint(0, 3))]
        ),
        error_message=[None] * 12 + ["locked", ""],
    )


def _generate_history(rng: Random) -> list[dict]:
    around_midnight = [
        "2025-10-05T23:59:59",
        "2025-10-06T00:00:00",
        "2025-10-06T00:00:00.5",
    ]
    return _generate_rows(
        rng,
        "record_id",
        range(5, 95, 3),
        run_id=[None, None, 20, 21, 22, 99],
        input_filename=["DOW30_a_b.xlsx", "dow30_a.xlsx", "plain.xlsx", "_x"],
        output_filename=["Summary.pdf"],
        word_count=[0, 10, None],
        flesch_kincaid_grade=NUMBERS,
        cosine_relevance=[0.0, -0.0, 0.5, math.nan, None],
        relevance_keywords_found=[3, None],
        created_at=[*around_midnight, "2025-10-27", "2025-13-01", "x"],
    )


def _generate_workbooks(rng: Random) -> list[bytes]:
    def generate_sheet_rows(count: int) -> list[list]:
        dates = [
            datetime(2025, 10, 30),
            "2025-10-30",
            "10/30/2025",
            45960,
            datetime(2025, 10, 29, 9, 30),
            None,
        ]
        numeric_cells = [
            3,
            7.5,
            -2,
            40,
            "n/a",
            "12",
            None,
            RawCell('t="e"><v>#N/A</v>'),
            RawCell("><f>1+1</f><v>2</v>"),
        ]
        names = [name for name in COMPANY_NAMES if "\r" not in str(name)] + [
            RawCell('t="s"><v>0</v>')
        ]
        pools = [
            SYMBOLS,
            names,
            dates,
            ["up", "Down"],
            *[numeric_cells] * 7,
            ["Food", 12],
        ]
        return [[rng.choice(pool) for pool in pools] for _ in range(count)]

    valid_workbook = build_workbook(HEADERS, *generate_sheet_rows(25))
    return [
        valid_workbook,
        build_workbook(
            HEADERS, *generate_sheet_rows(2), [], [""], *generate_sheet_rows(2)
        ),
        build_workbook(
            ["Ticker", "Company Name", None, "Company Name"], *generate_sheet_rows(12)
        ),
        build_workbook(
            ["Ticker", "Symbol", "Symbol", "Reversal Date"],
            ["T", None, "S"],
            ["T", "S", "U"],
        ),
        build_workbook(HEADERS),
        build_workbook([], *generate_sheet_rows(2)),
        build_workbook(),
        build_workbook(HEADERS, *generate_sheet_rows(3), ["ACM", "Acme", "2025-02-30"]),
        build_workbook(HEADERS, ["ACM", "Acme", 1e12]),
        valid_workbook[:-40],
        b"Symbol,Company Name",
        b"",
    ]


def _generate_messages(rng: Random) -> list[dict]:
    workbooks = _generate_workbooks(rng)
    attachment = ("signals.xlsx", workbooks[0])
    forwarded = build_email("Fwd: dow30")
    forwarded.add_attachment(build_email("Inner", attachment))
    subjects = [
        "Clôture – DOW30",
        "word " * 20 + "[DOW30]",
        "DOW300",
        "DOW30_x",
        "éDOW30",
        None,
    ]
    messages = [
        *[build_email("DOW30", ("signals.xlsx", content)) for content in workbooks],
        *[build_email(subject, attachment) for subject in subjects],
        build_email(
            "DOW30",
            ("A.XLSX", workbooks[1]),
            ("../../clôture.xlsx", workbooks[2]),
            attachment,
        ),
        build_email("DOW30", attachment, content_type="application/octet-stream"),
        build_email("DOW30"),
        forwarded,
    ]
    valid = raw(messages[0])
    raw_messages = [
        *map(raw, messages),
        valid.rstrip("="),
        valid,
        valid,
        valid[:41],
        valid[:40] + "+/+/",
        valid + "\n",
        "",
        None,
    ]
    rows = _generate_rows(
        rng,
        "raw_message",
        raw_messages,
        desk=["north", "south"],
        received_at=TIMESTAMPS,
    )
    rows[-7]["label_ids"], rows[-6]["label_ids"] = ["INBOX", None], None
    return [{"message_id": f"m{i}", **row} for i, row in enumerate(rows)]


def _generate_stored_files(rng: Random) -> list[dict]:
    workbooks = _generate_workbooks(rng)
    digest = (
        "News Summary\r\n- **Outside** (Wire) - 2025-10-01\r\n## News for A (B) (C (D))\r\n- **T** (x** (Wire (US)) - "
        "2025-10-01\r\n  https://news.example/1\r- **** () - 9999-99-99\n x\n## No news found for Z (z)\n- **Closed** "
        "(Wire) - 2025-10-01\n## News for Q ()\n- **Cut** (Wire) - 2025-10\n- **Last\u2028** (Wire) - 2025-10-02"
    ).encode()
    invalid_utf8 = b"\xc9c \xe2\x82 \xed\xa0\x80"
    digests = {
        "2025-10-01": digest,
        "2025-10-28": invalid_utf8,
        "2025-02-30": b"",
        "2025-10-02x": b"x",
    }
    files = [
        *[
            {"file_name": f"sheet {i}.xlsx.v2.xlsx", "file_bytes": content}
            for i, content in enumerate(workbooks)
        ],
        {"file_name": "twin.xlsx", "file_bytes": workbooks[0]},
        {"file_name": "twin.xlsx", "file_bytes": workbooks[0], "desk": "south"},
        {"file_name": "LOUD.XLSX", "file_bytes": workbooks[0], "desk": "east"},
        {"file_name": "twin.xlsx", "file_bytes": workbooks[1], "folder": "completed"},
        {
            "file_name": "sheet 2.xlsx.v2.xlsx",
            "file_bytes": workbooks[0],
            "folder": "completed",
        },
        *[
            {
                "file_name": f"NewsSummary-{day}.txt",
                "file_bytes": content,
                "folder": "digests",
            }
            for day, content in digests.items()
        ],
    ]
    return [
        {"file_id": file_id, "modified_at": rng.choice(TIMESTAMPS), **file}
        for file_id, file in enumerate(files)
    ]


def _generate_config_files() -> list[dict]:
    watchlist = [
        {"Ticker": symbol, "Company Name": name}
        for symbol, name in zip(SYMBOLS, COMPANY_NAMES)
    ]
    text_by_path = {
        "prompts/analysis.txt": "\r\n 1. It's 100%s \\ \r\nBody\r\n \r\nmore\r\n\r\n\r\n2. Second\x1c\r\r\t\r\r",
        "prompts/empty.txt": "",
        "primer.txt": "\U0001f680 %d " * 2100,
        "recipients.txt": " a@desk.example,,\tb@desk.example\n",
        "watchlists/all.json": json.dumps(
            [
                *watchlist,
                {"ticker": "x"},
                {"Ticker": "NEW", "Company Name": "Peers Inc"},
            ]
        ),
        "watchlists/one.json": json.dumps(watchlist[:1]),
        "watchlists/mixed.json": json.dumps([*watchlist, 3]),
        "watchlists/trailing.json": json.dumps(watchlist) + "x",
        "watchlists/notes.txt": json.dumps(watchlist),
    }
    return [
        {"file_path": path, "file_text": text} for path, text in text_by_path.items()
    ]
