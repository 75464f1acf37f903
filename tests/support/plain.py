"""Pure Python reference implementations of logic that SQL cannot express, computed per file or per run."""

import base64
import email
import email.message
import email.policy
import html
import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import cache
from itertools import groupby

from tests.support.compare import read_table, stated
from turnwire.functions.porter import stem
from turnwire.schemas import SHEET_COLUMNS
from turnwire.sources.mail import WORKBOOK_MIME_TYPE


def group_rows(rows: list[dict], key: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def pick(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


@cache
def word_list(folder: str, name: str) -> set[str]:
    return {
        row["word"]
        for row in read_table(folder, "word_lists")
        if row["list_name"] == name
    }


def reference_tokens(folder: str, text: str) -> list[str]:
    tokens = re.sub(r"[^a-z\s]", "", text.lower()).split()
    return [
        token
        for token in tokens
        if len(token) > 1 and token not in word_list(folder, "stop")
    ]


def english_texts(folder: str) -> dict[int, str]:
    articles = read_table(folder, "news_articles")
    return {
        row["article_id"]: f"{row['title'] or ''} {row['body'] or ''}"
        for row in articles
        if row["lang"] == "en"
    }


def reference_term_weights(folder: str, report: str, signals: list[dict]) -> list[dict]:
    """Compute TF-IDF weights with the general formula, over a two-document corpus of the report and its query."""
    texts = {"report": report, "query": " ".join(_get_query_phrases(signals))}
    term_counts = {
        doc: Counter(s for s in map(stem, reference_tokens(folder, text)) if len(s) > 1)
        for doc, text in texts.items()
    }
    if not all(term_counts.values()):
        return []
    doc_freqs = Counter(term for counts in term_counts.values() for term in counts)
    idf = {
        term: 1 + math.log((1 + len(texts)) / (1 + doc_freq))
        for term, doc_freq in doc_freqs.items()
    }
    l2_norms = {
        doc: math.hypot(*(n * idf[term] for term, n in term_counts[doc].items()))
        for doc in texts
    }
    return [
        {
            "term": term,
            **{f"{doc}_count": term_counts[doc][term] for doc in texts},
            **{
                f"{doc}_weight": term_counts[doc][term] * idf[term] / l2_norms[doc]
                for doc in texts
            },
        }
        for term in idf
    ]


def reference_scores(folder: str, report: str, signals: list[dict]) -> dict:
    words = report.split()
    num_sentences = max(1, sum(word[-1] in ".!?" for word in words))
    num_syllables = sum(
        max(1, len(re.findall("[aeiouyAEIOUY]+", word))) for word in words
    )
    grade = (
        0.39 * len(words) / num_sentences + 11.8 * num_syllables / len(words) - 15.59
        if words
        else 0.0
    )
    weights = reference_term_weights(folder, report, signals)
    keywords = sorted(
        {
            term
            for phrase in map(str.lower, _get_query_phrases(signals))
            for term in (phrase, *phrase.split())
        }
    )
    matched_keywords = [
        keyword
        for keyword in keywords
        if re.search(rf"\b{re.escape(keyword)}\b", report.lower())
    ]
    return {
        "word_count": len(words),
        "flesch_kincaid_grade": grade,
        "cosine_relevance": math.fsum(
            row["report_weight"] * row["query_weight"] for row in weights
        ),
        "relevance_keywords_found": len(matched_keywords) if weights else 0,
        "keywords": keywords if weights else None,
    }


def _get_query_phrases(signals: list[dict]) -> list[str]:
    return [
        row[column]
        for row in signals
        for column in ("search_query", "company_name", "symbol")
        if row[column]
    ]


@cache
def scored_documents(folder: str) -> list[dict]:
    """Return the readable documents of valid runs, each with its text, signals, file names and scores."""
    runs_by_id = {run["run_id"]: run for run in stated(folder, "sound_runs")}
    signals_by_run = group_rows(stated(folder, "resolved_signals"), "run_id")
    scored = []
    for document in read_table(folder, "report_documents"):
        run_id = document["run_id"]
        if (
            run_id in runs_by_id
            and document["error_message"] is None
            and document["page_texts"] is not None
        ):
            text = "".join(filter(None, document["page_texts"]))
            file_names = {
                "input_filename": runs_by_id[run_id]["input_filename"],
                "output_filename": document["file_name"],
            }
            content = {"text": text, "signals": signals_by_run[run_id]}
            scored.append(
                {
                    **document,
                    **file_names,
                    **content,
                    **reference_scores(folder, text, signals_by_run[run_id]),
                }
            )
    return scored


@dataclass
class ParsedSheet:
    """A workbook's cells as ``{row: {column: (kind, value)}}``, with its parsed signals or a rejection reason."""

    cells: dict[int, dict[int, tuple[str, str]]] = field(default_factory=dict)
    signals: list[dict] = field(default_factory=list)
    reason: str | None = None

    @property
    def headers(self) -> dict[int, str]:
        return {column: value for column, (_, value) in self.cells.get(1, {}).items()}

    @property
    def data_rows(self) -> dict[int, dict]:
        return {row_no: row for row_no, row in self.cells.items() if row_no > 1}

    @property
    def latest_date(self) -> datetime | None:
        return max(
            filter(None, (row["reversal_date"] for row in self.signals)), default=None
        )

    def selected(self, big_movers: bool = False) -> list[dict]:
        signals = self.signals
        if "Reversal Date" in self.headers.values():
            signals = [
                row
                for row in signals
                if row["reversal_date"] and row["reversal_date"] == self.latest_date
            ]
        if big_movers and "Expected Magnitude %" in self.headers.values():
            sort_column = "expected_magnitude_pct"
            signals = sorted(
                signals,
                key=lambda row: (
                    math.inf if row[sort_column] is None else -row[sort_column]
                ),
            )[:10]
        return signals


def read_sheet(content: bytes) -> ParsedSheet:
    """Parse the first sheet of a simple test workbook using regular expressions instead of an XML parser."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return ParsedSheet(reason="unreadable")
    parts = {
        name.rpartition("/")[2]: archive.read(name).decode()
        for name in archive.namelist()
    }
    relationship_id = re.search(r'r:id="(\w+)"', parts["workbook.xml"])[1]
    sheet_part = re.search(
        rf'Id="{relationship_id}"[^>]*/(\w+\.xml)"', parts["workbook.xml.rels"]
    )[1]
    shared_strings = [
        _inner_text(item)
        for item in re.findall("<si>.*?</si>", parts["sharedStrings.xml"], re.DOTALL)
    ]

    sheet = ParsedSheet()
    for column_letter, row, attrs, inner_xml in re.findall(
        r'<c r="([A-Z])(\d+)"(.*?)>(.*?)</c>', parts[sheet_part], re.DOTALL
    ):
        value = (
            shared_strings[int(_inner_text(inner_xml))]
            if 't="s"' in attrs
            else _inner_text(inner_xml)
        )
        kind = (
            "error"
            if 't="e"' in attrs
            else "text" if "t=" in attrs else "date" if "s=" in attrs else "number"
        )
        if value:
            sheet.cells.setdefault(int(row), {})[ord(column_letter) - ord("A") + 1] = (
                kind,
                value,
            )

    first_column_by_header = {
        header: column for column, header in sorted(sheet.headers.items(), reverse=True)
    }
    first_column_by_header.setdefault("Symbol", first_column_by_header.get("Ticker"))
    try:
        sheet.signals = [
            {
                "row_no": row_no,
                **{
                    c.name: _parse_cell_value(
                        row.get(first_column_by_header.get(c.header)), c.type
                    )
                    for c in SHEET_COLUMNS
                },
            }
            for row_no, row in sheet.data_rows.items()
        ]
    except (ValueError, OverflowError):
        sheet.reason = "bad_date"
    return sheet


def _inner_text(xml: str) -> str:
    return html.unescape(re.sub("<f>.*?</f>|<[^>]*>", "", xml))


def _parse_cell_value(cell: tuple[str, str] | None, data_type: str) -> object:
    kind, value = cell or ("error", None)
    if kind == "error":
        return None
    if data_type == "string":
        return value
    if data_type != "timestamp_ntz":
        return (
            None
            if kind == "text"
            else int(float(value)) if data_type == "int" else float(value)
        )
    if kind != "text":
        return datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86400))
    date_format = (
        "%m/%d/%Y"
        if "/" in value
        else "%Y-%m-%d %H:%M:%S" if " " in value else "%Y-%m-%d"
    )
    timestamp = datetime.strptime(value, date_format)
    if timestamp.strftime(date_format) != value:
        raise ValueError(value)
    return timestamp


@cache
def uploads(folder: str) -> list[dict]:
    """Return the pending workbook uploads, each with its parsed ``sheet``."""
    return [
        {**file, "sheet": read_sheet(file["file_bytes"])}
        for file in read_table(folder, "stored_files")
        if file["folder"] == "uploads" and file["file_name"].endswith(".xlsx")
    ]


@cache
def messages(folder: str) -> list[dict]:
    """Return messages deduplicated by ID, each with its ``parts``, ``status`` and accepted ``attachment``, if any."""
    messages_by_id = {
        row["message_id"]: row for row in read_table(folder, "mail_messages")
    }
    return [{**row, **_classify_message(row)} for row in messages_by_id.values()]


def _get_header_params(
    part: email.message.EmailMessage, header: str = "content-type"
) -> dict:
    return part[header].params if header in part else {}


def _classify_message(row: dict) -> dict:
    raw_message = row["raw_message"]
    if raw_message is None or not re.fullmatch(
        r"([\w-]{4})*([\w-]{2}(==)?|[\w-]{3}=?)?", raw_message, re.ASCII
    ):
        return {"parts": [], "status": "undecodable", "attachment": None}
    message = email.message_from_bytes(
        base64.urlsafe_b64decode(raw_message + "=="), policy=email.policy.default
    )
    subject = None if message["subject"] is None else str(message["subject"])
    parts = [
        {
            "part_no": part_no,
            "subject": subject,
            "content_type": part.get_content_type(),
            "file_name": _get_header_params(part, "content-disposition").get(
                "filename", _get_header_params(part).get("name")
            ),
            "size_bytes": (
                None if part.is_multipart() else len(part.get_payload(decode=True))
            ),
            "content": part.get_payload(decode=True),
        }
        for part_no, part in enumerate(message.walk())
    ]
    workbooks = [
        p
        for p in parts
        if p["content_type"] == WORKBOOK_MIME_TYPE
        and (p["file_name"] or "").endswith(".xlsx")
    ]
    checks = {
        "already_read": "UNREAD" in (row["label_ids"] or []),
        "other_subject": "dow30" in re.findall(r"\w+", (subject or "").lower()),
        "no_workbook": workbooks,
    }
    status = next(
        (failure_status for failure_status, passed in checks.items() if not passed),
        "accepted",
    )
    return {
        "parts": parts,
        "status": status,
        "attachment": workbooks[0] if status == "accepted" else None,
    }


def normalize_company_name(folder: str, company_name: str | None) -> str:
    words = re.findall(r"[^\W_]+", (company_name or "").lower())
    while len(words) > 1 and words[-1] in word_list(folder, "suffix"):
        words.pop()
    return " ".join(words)


@cache
def article_count(folder: str, company_name: str | None, as_of: date) -> int:
    """Count the English articles that mention a company, published on ``as_of`` or in the seven days before."""
    words = normalize_company_name(folder, company_name).split()
    return sum(
        f" {' '.join(words)} " in f" {' '.join(article['words'])} "
        for article in stated(folder, "english_articles")
        if article["published_date"]
        and 0 <= (as_of - article["published_date"]).days <= 7
    )


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    """Compute ROC AUC: the probability that a positive example scores above a negative one, counting ties as half."""
    counts = Counter(zip(scores, labels))
    u_statistic = cumulative_negatives = 0
    for score in sorted(set(scores)):
        u_statistic += counts[score, True] * (
            cumulative_negatives + counts[score, False] / 2
        )
        cumulative_negatives += counts[score, False]
    return u_statistic / (sum(labels) * cumulative_negatives)


def parse_markdown_blocks(text: str) -> list[tuple[str, object]]:
    """Parse Markdown into ``(kind, content)`` blocks. Content is the text, or ``(rows, has_header)`` for a table."""
    blocks = []
    for is_table, group in groupby(
        text.split("\n"), lambda line: line.lstrip().startswith("|")
    ):
        lines = list(group)
        if not is_table:
            blocks += map(_parse_text_block, lines)
            continue
        separator_indexes = [
            index for index, line in enumerate(lines) if re.fullmatch(r"[-|:\s]*", line)
        ]
        lines = (
            [lines[0], *lines[separator_indexes[0] + 1 :]]
            if separator_indexes
            else lines
        )
        table_rows = [
            [cell.strip() for cell in line.split("|") if cell.strip()] for line in lines
        ]
        num_columns = max(1, *map(len, table_rows))
        blocks.append(
            (
                "table",
                (
                    [cells + [""] * (num_columns - len(cells)) for cells in table_rows],
                    bool(separator_indexes),
                ),
            )
        )
    return blocks


def _parse_text_block(line: str) -> tuple[str, str]:
    for prefix, kind in {
        "# ": "heading1",
        "## ": "heading2",
        "### ": "heading3",
        "* ": "bullet",
    }.items():
        if line.startswith(prefix):
            return kind, line.removeprefix(prefix)
    html_line = re.sub(
        r"\*(.*?)\*", r"<i>\1</i>", re.sub(r"\*\*(.*?)\*\*", r"<b>\1</b>", line)
    )
    return ("paragraph", html_line) if line.strip() else ("blank", "")
