"""Schemas of the input tables and the columns of a signal sheet."""

from typing import NamedTuple


class SheetColumn(NamedTuple):
    name: str
    header: str
    type: str


# The columns of a signal workbook, under their sheet headers.
SHEET_COLUMNS = (
    SheetColumn("symbol", "Symbol", "string"),
    SheetColumn("company_name", "Company Name", "string"),
    SheetColumn("reversal_date", "Reversal Date", "timestamp_ntz"),
    SheetColumn("direction", "Direction", "string"),
    SheetColumn("reversal_price", "Reversal Price", "double"),
    SheetColumn("hr1_value", "HR1 Value", "double"),
    SheetColumn("last_close_price", "Last Close Price", "double"),
    SheetColumn("expected_magnitude_pct", "Expected Magnitude %", "double"),
    SheetColumn("remaining_magnitude_pct", "Remaining Expected Magnitude %", "double"),
    SheetColumn("expected_duration_days", "Expected Duration", "int"),
    SheetColumn("remaining_days", "Remaining Trading Days", "int"),
    SheetColumn("sector", "Sector", "string"),
)
REPORT_COLUMNS = SHEET_COLUMNS[:7]

# A header that serves when the usual one is absent.
HEADER_ALIASES = {"Symbol": "Ticker"}

SIGNAL_FIELDS = ", ".join(f"{column.name} {column.type}" for column in SHEET_COLUMNS)
REPORT_FIELDS = ", ".join(f"{column.name} {column.type}" for column in REPORT_COLUMNS)

SCORE_COLUMNS = (
    "word_count",
    "flesch_kincaid_grade",
    "cosine_relevance",
    "relevance_keywords_found",
)
SCORE_FIELDS = "word_count bigint, flesch_kincaid_grade double, cosine_relevance double, relevance_keywords_found bigint"

INPUT_TABLES = {
    "signal_runs": """run_id bigint, desk string, input_filename string, started_at timestamp_ntz, run_mode string,
        row_limit int, headers array<string>, recipients string""",
    "signal_rows": """run_id bigint, row_no int, symbol string, company_name string, reversal_date string,
        direction string, reversal_price double, hr1_value double, last_close_price double,
        expected_magnitude_pct double, remaining_magnitude_pct double, expected_duration_days int,
        remaining_days int, sector string""",
    "news_articles": """article_id bigint, url string, news_source struct<id: string, name: string>, title string,
        body string, lang string, published_at string, fetched_at timestamp_ntz""",
    "search_responses": """response_id bigint, run_id bigint, symbol string, received_at timestamp_ntz, body string,
        error_message string""",
    "lookup_replies": "run_id bigint, reply string, received_at timestamp_ntz",
    "model_calls": """call_id bigint, run_id bigint, prompt_no int, called_at timestamp_ntz, outcome string,
        reply string""",
    "report_documents": """run_id bigint, file_name string, created_at timestamp_ntz, page_texts array<string>,
        error_message string""",
    "run_history": f"""record_id bigint, run_id bigint, input_filename string, output_filename string, {SCORE_FIELDS},
        created_at string""",
    "mail_messages": """message_id string, desk string, received_at timestamp_ntz, label_ids array<string>,
        raw_message string""",
    "stored_files": """file_id bigint, desk string, folder string, file_name string, modified_at timestamp_ntz,
        file_bytes binary""",
    "config_files": "file_path string, file_text string",
    "word_lists": "list_name string, word string",
}
