"""Load prompts, primer, recipients and watchlists from a config table of ``file_path`` and ``file_text``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.functions.json_text import from_json_sql, with_json_object_array
from turnwire.functions.text import split_and_strip, normalize_newlines

ANALYSIS_PROMPTS_PATH = "prompts/analysis.txt"
PRIMER_PATH = "primer.txt"
RECIPIENTS_PATH = "recipients.txt"

# Character limit applied to the primer and to the digest in a model request.
MAX_CONTEXT_CHARS = 10_000

_WATCHLIST_PATH_PATTERN = r"(?s)\Awatchlists/(.*)\.json\z"


@dataclass(frozen=True)
class Settings:
    """Settings shared by all runs of a job: model prompts, background context and report recipients.

    ``prompts`` has ``prompt_count`` rows of ``prompt_no``, ``title`` and ``prompt_text``. ``primer`` is the background
    context, truncated to `MAX_CONTEXT_CHARS`. ``recipients`` has at most one row of comma-separated addresses.
    """

    prompts: DataFrame
    prompt_count: int
    primer: str
    recipients: DataFrame


def read_settings(config_df: DataFrame) -> Settings:
    """Read the prompts, primer and recipients files, which may be any size. Missing files are treated as empty."""
    path = F.col("file_path")
    primer, prompt_count = config_df.agg(
        F.max(
            F.when(path == PRIMER_PATH, F.substring("file_text", 1, MAX_CONTEXT_CHARS))
        ),
        F.max(
            F.when(path == ANALYSIS_PROMPTS_PATH, F.size(_parse_prompts("file_text")))
        ),
    ).first()
    prompts_df = scan_prompts(config_df.filter(path == ANALYSIS_PROMPTS_PATH)).drop(
        "file_path"
    )
    recipients_df = config_df.filter(path == RECIPIENTS_PATH).select("file_text")
    return Settings(prompts_df, prompt_count or 0, primer or "", recipients_df)


def scan_prompts(config_df: DataFrame) -> DataFrame:
    """Return one row per prompt under ``prompts/``. Empty lines separate prompts; each first line is the title."""
    prompt_files_df = config_df.filter("startswith(file_path, 'prompts/')")
    return prompt_files_df.select("file_path", F.inline(_parse_prompts("file_text")))


def _parse_prompts(text_col: str) -> Column:
    return F.transform(
        split_and_strip(normalize_newlines(text_col), "\n\n"),
        lambda text, index: F.struct(
            (index + 1).alias("prompt_no"),
            F.substring_index(text, "\n", 1).alias("title"),
            text.alias("prompt_text"),
        ),
    )


def scan_watchlists(config_df: DataFrame) -> DataFrame:
    """Return one row per entry in each ``watchlists/NAME.json`` file that is a single JSON array of objects."""
    entries = F.expr(
        from_json_sql("_json", "array<struct<Ticker: string, `Company Name`: string>>")
    )
    entries_df = _parse_watchlist_files(config_df).select(
        F.regexp_extract("file_path", _WATCHLIST_PATH_PATTERN, 1).alias("watchlist"),
        F.posexplode(entries).alias("index", "entry"),
    )
    return entries_df.selectExpr(
        "watchlist",
        "index + 1 AS entry_no",
        "entry.Ticker AS symbol",
        "entry.`Company Name` AS company_name",
    )


def unreadable_watchlists(config_df: DataFrame) -> DataFrame:
    """Return the malformed watchlist files that `scan_watchlists` skips."""
    return _parse_watchlist_files(config_df).filter("_json IS NULL").drop("_json")


def _parse_watchlist_files(config_df: DataFrame) -> DataFrame:
    return with_json_object_array(
        config_df.filter(F.col("file_path").rlike(_WATCHLIST_PATH_PATTERN)),
        "file_text",
        "_json",
    )
