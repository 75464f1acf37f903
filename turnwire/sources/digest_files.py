"""Read and parse news digests stored as plain text files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnwire.functions.dates import ISO_DATE_PATTERN
from turnwire.functions.text import normalize_newlines

_FILE_NAME_PATTERN = rf"\ANewsSummary-({ISO_DATE_PATTERN})\.txt\z"
_SECTION_LINE_PATTERN = r"(?s)\A## News for (?>(.*?) \()(.*)\)\z"
_ARTICLE_LINE_PATTERN = (
    r"(?s)\A- \*\*(?>(.*?)\*\* \()(.*)\) - ([0-9]{4}-[0-9]{2}-[0-9]{2})\z"
)


def scan_digests(files_df: DataFrame) -> DataFrame:
    """Return the text of each file in a ``digests`` folder, with invalid UTF-8 replaced and newlines normalized."""
    return files_df.filter("folder = 'digests'").select(
        "file_id",
        "desk",
        "modified_at",
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, 1)
        .try_cast("date")
        .alias("digest_date"),
        normalize_newlines(F.expr("make_valid_utf8(string(file_bytes))")).alias(
            "digest"
        ),
        F.expr("NOT is_valid_utf8(string(file_bytes)) AS repaired"),
    )


def extract_cited_articles(digests_df: DataFrame) -> DataFrame:
    """Return one row per article line in a ``## News for`` section, which ends at the next heading or error line."""
    file_window = Window.partitionBy("file_id").orderBy("index")
    boundary = F.expr(
        "CASE WHEN startswith(line, '## ') OR startswith(line, 'Error fetching news for ') THEN line END"
    )
    lines = digests_df.select(
        "file_id", F.posexplode(F.split("digest", "\n")).alias("index", "line")
    ).withColumns(
        {
            "heading": F.last(boundary, ignorenulls=True).over(
                file_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next_line": F.lead("line").over(file_window),
        }
    )
    return lines.filter(
        F.col("line").rlike(_ARTICLE_LINE_PATTERN)
        & F.col("heading").rlike(_SECTION_LINE_PATTERN)
    ).select(
        "file_id",
        F.expr("index + 1 AS line_no"),
        F.regexp_extract("heading", _SECTION_LINE_PATTERN, 1).alias("symbol"),
        F.regexp_extract("heading", _SECTION_LINE_PATTERN, 2).alias("term"),
        F.regexp_extract("line", _ARTICLE_LINE_PATTERN, 1).alias("title"),
        F.regexp_extract("line", _ARTICLE_LINE_PATTERN, 2).alias("source_name"),
        F.regexp_extract("line", _ARTICLE_LINE_PATTERN, 3).alias("published"),
        F.expr(
            "CASE WHEN startswith(next_line, '  ') THEN substr(next_line, 3) END AS url"
        ),
    )
