"""Output table definitions: schema, key and partitioning."""

from turnwire.schemas import INPUT_TABLES, REPORT_FIELDS, SCORE_FIELDS, SIGNAL_FIELDS
from turnwire.sinks.warehouse import Table

_RUN = ("run_id",)
_FILE = ("file_id",)
_MESSAGE = ("message_id",)

# Mail

# Rows for accepted messages include the workbook attachment.
CONSUMED_MESSAGES = Table(
    "consumed_messages",
    """message_id string, desk string, received_at timestamp_ntz, status string, part_no int, file_name string,
    size_bytes bigint, sha256 string, file_bytes binary, raw_message string""",
    _MESSAGE,
    write_once=True,
)
QUARANTINED_MESSAGES = Table(
    "quarantined_messages",
    "message_id string, desk string, status string, raw_message string",
    _MESSAGE,
)
MAIL_RUNS = Table(
    "mail_runs", "message_id string, run_id bigint", _MESSAGE, write_once=True
)
MAIL_SIGNALS = Table(
    "mail_signals", f"message_id string, row_no int, pos int, {REPORT_FIELDS}", _MESSAGE
)
MAIL_LEDGER = Table(
    "mail_ledger",
    "message_id string, desk string, status string, file_name string, latest_date timestamp_ntz, selected_rows bigint",
    _MESSAGE,
    write_once=True,
)
OUTBOX = Table(
    "outbox",
    "run_id bigint, recipients string, recipient_count int, subject string, body string, attachment_name string",
    _RUN,
    write_once=True,
)
UNMAILED_RUNS = Table("unmailed_runs", "run_id bigint, reason string", _RUN)

# Workbooks

WORKBOOKS = Table(
    "workbooks",
    "file_id bigint, desk string, file_name string, headers array<string>, loaded_rows bigint, reason string",
    _FILE,
)
WORKBOOK_SIGNALS = Table(
    "workbook_signals", f"file_id bigint, row_no int, {SIGNAL_FIELDS}", _FILE
)
WORKBOOK_PREVIEWS = Table(
    "workbook_previews",
    "file_id bigint, row_no int, headers array<string>, cells array<string>",
    _FILE,
)
QUARANTINED_WORKBOOKS = Table(
    "quarantined_workbooks",
    "file_id bigint, desk string, file_name string, reason string, detail string, file_bytes binary",
    _FILE,
)
UPLOAD_LEDGER = Table(
    "upload_ledger",
    "file_id bigint, desk string, file_name string, status string, reason string, loaded_rows bigint",
    _FILE,
)
ARCHIVE = Table("archive", INPUT_TABLES["stored_files"], _FILE, write_once=True)
WORKBOOK_RUNS = Table(
    "workbook_runs",
    "origin string, input_id string, run_id bigint",
    ("origin", "input_id"),
    write_once=True,
)
SIGNAL_RUNS = Table("signal_runs", INPUT_TABLES["signal_runs"], _RUN, write_once=True)
SIGNAL_ROWS = Table("signal_rows", INPUT_TABLES["signal_rows"], _RUN, write_once=True)

# Quarantined inputs

FAILED_RUNS = Table(
    "failed_runs",
    "run_id bigint, desk string, input_filename string, reason string",
    _RUN,
)
BAD_DATE_ROWS = Table(
    "bad_date_rows", "run_id bigint, row_no int, symbol string, date_text string", _RUN
)
INVALID_REPLIES = Table("invalid_replies", "run_id bigint, reply string", _RUN)
UNREADABLE_RESPONSES = Table(
    "unreadable_responses",
    "response_id bigint, run_id bigint, symbol string, body string",
    ("response_id",),
)
UNREADABLE_DOCUMENTS = Table(
    "unreadable_documents", "run_id bigint, file_name string, message string", _RUN
)
UNREADABLE_WATCHLISTS = Table(
    "unreadable_watchlists", "file_path string, file_text string", ("file_path",)
)
QUARANTINED_ARTICLES = Table(
    "quarantined_articles",
    f"{INPUT_TABLES['news_articles']}, reason string",
    ("article_id",),
)

# External service responses, persisted before use

LOOKUP_REPLIES = Table(
    "lookup_replies",
    "run_id bigint, outcome string, attempts int, reply string",
    _RUN,
    write_once=True,
)
SEARCH_ANSWERS = Table(
    "search_answers",
    "run_id bigint, symbol string, body string, error_message string",
    ("run_id", "symbol"),
    write_once=True,
)
MODEL_REPLIES = Table(
    "model_replies",
    "run_id bigint, prompt_no int, outcome string, attempts int, reply string",
    ("run_id", "prompt_no"),
    write_once=True,
)

# Digests, reports and scores

DIGESTS = Table(
    "digests",
    "run_id bigint, run_date date, file_name string, digest string",
    _RUN,
    "run_date",
)
DAILY_DIGESTS = Table(
    "daily_digests",
    "desk string, digest_date date, file_name string, run_id bigint, digest string, started_at timestamp_ntz",
    ("desk", "digest_date"),
    "digest_date",
)
REPORTS = Table(
    "reports",
    "run_id bigint, run_date date, report_name string, report string",
    _RUN,
    "run_date",
)
REPORT_BLOCKS = Table(
    "report_blocks",
    """run_id bigint, block_no int, row_no int, column_no int, prompt_no int, kind string, is_header boolean,
    content string""",
    _RUN,
)
RULE_REPORTS = Table(
    "rule_reports",
    "run_id bigint, run_date date, report_name string, section_no int, place int, line string",
    _RUN,
    "run_date",
)
RULE_SUMMARIES = Table(
    "rule_summaries",
    """run_id bigint, desk string, file_name string, status string, loaded_rows bigint, signals bigint,
    high_signals bigint, medium_signals bigint, low_signals bigint, flagged_signals bigint, outlier_signals bigint,
    pressured_sector string, best_row_no int, best_symbol string""",
    _RUN,
    write_once=True,
)
RATING_OUTCOMES = Table(
    "rating_outcomes",
    "potential string, outcome string, signals bigint",
    ("potential",),
)
RUN_HISTORY = Table(
    "run_history", INPUT_TABLES["run_history"], ("record_id",), write_once=True
)
REPORT_SCORES = Table(
    "report_scores",
    f"run_id bigint, input_filename string, output_filename string, {SCORE_FIELDS}, created_at timestamp_ntz",
    _RUN,
    write_once=True,
)
RUN_OUTCOMES = Table(
    "run_outcomes",
    f"""run_id bigint, desk string, input_filename string, status string, reason string, loaded_rows bigint,
    selected_rows bigint, symbols string, looked_up_rows bigint, rows_with_news bigint, articles bigint,
    answered_prompts bigint, report_name string, {SCORE_FIELDS}""",
    _RUN,
)

# Tables updated incrementally as runs and news arrive

CURRENT_SIGNALS = Table(
    "current_signals",
    """symbol string, run_id bigint, row_no int, company_name string, reversal_date timestamp_ntz, direction string,
    reversal_price double, last_close_price double, remaining_magnitude_pct double, remaining_days int,
    started_at timestamp_ntz""",
    ("symbol",),
)
ARTICLE_STORE = Table(
    "article_store",
    """url string, article_id bigint, published_date date, fetched_at timestamp_ntz, first_fetched_at timestamp_ntz,
    source_name string, lang string, title string, body string""",
    ("url",),
    "published_date",
)
TOP_ARTICLES = Table(
    "top_articles",
    "term string, as_of date, article_rank int, article_id bigint, mentions int, published_date date",
    ("term", "as_of"),
)
WATCHLIST_MENTIONS = Table(
    "watchlist_mentions",
    "term string, article_id bigint, published_date date, sentiment double",
    ("term", "article_id"),
    write_once=True,
)
WATCHLIST_NEWS = Table(
    "watchlist_news",
    """watchlist string, term string, published_date date, articles bigint, positive_articles bigint,
    negative_articles bigint""",
    ("watchlist", "term", "published_date"),
)
ALERTS = Table(
    "alerts",
    "symbol string, article_id bigint, direction string, published_date date, sentiment double, title string",
    ("symbol", "article_id"),
    write_once=True,
)
SEARCH_QUOTA = Table(
    "search_quota",
    "desk string, request_date date, requests bigint, errors bigint, first_error_at timestamp_ntz, over_quota boolean",
    ("desk", "request_date"),
)

# News stream state: the searches each stream has already applied to all the articles it has consumed

FOLLOWED_SEARCHES = Table(
    "followed_searches", "term string, as_of date", ("term", "as_of")
)
FOLLOWED_WATCHLISTS = Table(
    "followed_watchlists", "watchlist string, term string", ("watchlist", "term")
)
FOLLOWED_WINDOWS = Table(
    "followed_windows",
    "symbol string, direction string, term string, published_date date",
    ("symbol", "direction", "term", "published_date"),
)

# Trained models

MODELS = Table(
    "models",
    "model string, model_path string, training_examples bigint, held_out_examples bigint, held_out_auc double",
    ("model",),
)
NEWS_THEMES = Table(
    "news_themes",
    "model string, theme int, articles bigint, leading_words array<string>",
    ("model",),
)

TABLES = tuple(value for value in list(globals().values()) if isinstance(value, Table))
