"""Builders for test rows, workbooks and emails. All companies, articles, addresses and model replies are synthetic."""

import base64
import io
import zipfile
from datetime import datetime, timedelta
from email.message import EmailMessage
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnwire.schemas import INPUT_TABLES, SHEET_COLUMNS
from turnwire.sources.mail import WORKBOOK_MIME_TYPE

NOON = datetime(2025, 10, 10, 12)
HEADERS = [column.header for column in SHEET_COLUMNS]
DEFAULT_WORD_LISTS = {
    "stop": "the of and on don't the",
    "suffix": "inc corp ltd holdings group co",
    "positive": "rose strong strong",
    "negative": "fell weak lawsuit",
    "macro": "rates tariffs",
    "sector": "peers tariffs",
    "company": "earnings lawsuit",
}

_DEFAULTS = {
    "signal_runs": {
        "desk": "north",
        "input_filename": "DOW30_a.xlsx",
        "started_at": NOON,
        "headers": HEADERS,
    },
    "signal_rows": {"run_id": 1, "reversal_date": "2025-10-09"},
    "news_articles": {"lang": "en", "published_at": "2025-10-09", "fetched_at": NOON},
    "search_responses": {"run_id": 1, "received_at": NOON},
    "lookup_replies": {"received_at": NOON},
    "model_calls": {"run_id": 1, "prompt_no": 1, "called_at": NOON, "outcome": "ok"},
    "report_documents": {"file_name": "Summary.pdf", "created_at": NOON},
    "mail_messages": {"desk": "north", "received_at": NOON, "label_ids": ["UNREAD"]},
    "stored_files": {
        "desk": "north",
        "folder": "uploads",
        "file_name": "signals.xlsx",
        "modified_at": NOON,
    },
}
_SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def word_lists(word_lists: dict[str, str] = DEFAULT_WORD_LISTS) -> list[dict]:
    return [
        {"list_name": name, "word": word}
        for name, words in word_lists.items()
        for word in words.split()
    ]


def _build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    rows_with_defaults = [{**_DEFAULTS.get(name, {}), **row} for row in rows]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with their default or null."""
    return spark.createDataFrame(_build_arrow_table(name, rows), INPUT_TABLES[name])


def append_input_file(folder: Path | str, name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _build_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except ``word_lists``, which uses the default lists."""
    for name in INPUT_TABLES:
        append_input_file(
            folder, name, tables.get(name, word_lists() if name == "word_lists" else [])
        )
    return str(folder)


class RawCell(str):
    """A cell given as the XML that follows its address, such as ``t="e"><v>#N/A</v>``."""


def build_workbook(*rows: list, extra_parts: dict[str, str] | None = None) -> bytes:
    """Build an .xlsx file with the rows in its first sheet.

    The second sheet is stored before the first in the archive. Style 1 is a date format.
    """

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        namespace = (
            'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
        )
        return f"<Relationships {namespace}>{entries}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook {_SHEET_NAMESPACE} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>
            <sheet name="Signals" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": build_styles_xml(
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'
        ),
        "xl/sharedStrings.xml": build_shared_strings_xml(
            "<si><r><t>Ri</t></r><r><t>ch</t></r></si>"
        ),
        "xl/worksheets/sheet1.xml": _build_sheet_xml([["Symbol"], ["WRONG TAB"]]),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows),
        **(extra_parts or {}),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def build_styles_xml(content: str) -> str:
    return f"<styleSheet {_SHEET_NAMESPACE}>{content}</styleSheet>"


def build_shared_strings_xml(content: str) -> str:
    return f"<sst {_SHEET_NAMESPACE}>{content}</sst>"


def _build_sheet_xml(rows) -> str:
    row_elements = []
    for row_no, values in enumerate(rows, 1):
        non_null_cells = [
            (chr(ord("A") + index), value)
            for index, value in enumerate(values)
            if value is not None
        ]
        cells_xml = "".join(
            f'<c r="{column}{row_no}" {_build_cell_xml(value)}</c>'
            for column, value in non_null_cells
        )
        row_elements.append(f'<row r="{row_no}">{cells_xml}</row>')
    return f"<worksheet {_SHEET_NAMESPACE}><sheetData>{''.join(row_elements)}</sheetData></worksheet>"


def _build_cell_xml(value: object) -> str:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, str):
        return f't="inlineStr"><is><t>{escape(value)}</t></is>'
    if isinstance(value, datetime):
        return f's="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v>'
    return f"><v>{value}</v>"


def build_email(
    subject: str | None,
    *attachments: tuple[str, bytes],
    content_type: str = WORKBOOK_MIME_TYPE,
) -> EmailMessage:
    message = EmailMessage()
    if subject is not None:
        message["Subject"] = subject
    message.set_content("Today's sheet.")
    main_type, sub_type = content_type.split("/")
    for file_name, content in attachments:
        message.add_attachment(content, main_type, sub_type, filename=file_name)
    return message


def raw(message: EmailMessage | bytes) -> str:
    return base64.urlsafe_b64encode(bytes(message)).decode()
