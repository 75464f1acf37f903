"""Parse blocks, tables and ratings from Markdown text. Parsing is row-local and needs no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.execution import (
    with_column_evaluated_once,
    skew_aware_join,
    deduplicate_by_key,
)
from turnwire.functions.text import SPACE, find_all

RATINGS = ("High", "Medium", "Low")

_KIND_BY_PREFIX = {
    "# ": "heading1",
    "## ": "heading2",
    "### ": "heading3",
    "* ": "bullet",
}
_TABLE_LINE_PATTERN = rf"[{SPACE}&&[^\n]]*+\|[^\n]*+"
_TABLE_PATTERN = rf"(?dm)^{_TABLE_LINE_PATTERN}(?:\n{_TABLE_LINE_PATTERN})*+"
_BLOCK_PATTERN = rf"({_TABLE_PATTERN}|[^\n]*+)\n"
_SEPARATOR_PATTERN = rf"\A[|:\-{SPACE}]*\z"
_NON_EMPTY_CELL_PATTERN = rf"[^|{SPACE}](?:[^|]*[^|{SPACE}])?"


def model_answers(calls: DataFrame) -> DataFrame:
    """Return successful calls, deduplicated by ``call_id``, with the reply as ``text``."""
    answers = calls.filter("outcome = 'ok'").selectExpr(
        "call_id", "run_id", "called_at", "reply AS text"
    )
    return deduplicate_by_key(answers, "call_id")


def tag_emphasis(text: Column | str) -> Column:
    """Convert ``**bold**`` and then ``*italic*`` to HTML tags, leaving unpaired asterisks unchanged."""
    return F.regexp_replace(
        F.regexp_replace(text, r"(?s)\*\*(.*?)\*\*", "<b>$1</b>"),
        r"\*([^*]*)\*",
        "<i>$1</i>",
    )


def split_raw_blocks(text: str) -> Column:
    """Split a text column into an array of raw Markdown blocks."""
    return F.regexp_extract_all(F.concat(text, F.lit("\n")), F.lit(_BLOCK_PATTERN), 1)


def parse_markdown_blocks(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per block of each ``text``. A block is consecutive table lines or any other single line."""
    block = F.col("block")
    kind = F.when(block.rlike(rf"\A[{SPACE}]*+\|"), "table").when(
        block.rlike(rf"\A[{SPACE}]*+\z"), "blank"
    )
    for prefix, kind_name in _KIND_BY_PREFIX.items():
        kind = kind.when(block.startswith(prefix), kind_name)
    content_sql = "CASE kind WHEN 'table' THEN block WHEN 'blank' THEN '' ELSE substr(block, instr(block, ' ') + 1) END"
    block_text = F.when(F.expr("kind = 'paragraph'"), tag_emphasis(block)).otherwise(
        F.expr(content_sql)
    )
    return (
        texts.select(
            *keys, F.posexplode(split_raw_blocks("text")).alias("index", "block")
        )
        .withColumn("kind", kind.otherwise("paragraph"))
        .select(
            *keys,
            F.expr("index + 1 AS block_no"),
            "kind",
            block_text.alias("block_text"),
        )
    )


def parse_table_grids(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per table in each ``text``, with a ``grid`` of its non-empty cells and a ``has_header`` flag.

    If the table has a separator line, its first line is the header and the body starts after the separator.
    """
    tables = texts.select(
        *keys,
        F.posexplode(find_all("text", _TABLE_PATTERN)).alias("index", "table_text"),
    )
    return _with_grid(tables, F.col("table_text")).selectExpr(
        *keys, "index + 1 AS table_no", "has_header", "grid"
    )


def parse_table_cells(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per table cell, padding short rows to the table's width."""
    return _explode_grid_cells(parse_table_grids(texts, keys), [*keys, "table_no"])


def parse_block_cells(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse blocks as in `parse_markdown_blocks`, exploding tables into cells as in `parse_table_cells`.

    Each non-table block becomes a single cell at row 0, column 0.
    """
    blocks = _with_grid(
        parse_markdown_blocks(texts, keys),
        F.expr("CASE WHEN kind = 'table' THEN block_text END"),
    )
    grids = blocks.withColumn(
        "grid", F.expr("coalesce(grid, array(array(block_text)))")
    )
    return _explode_grid_cells(grids, [*keys, "block_no", "kind"]).selectExpr(
        *keys,
        "block_no",
        "if(kind = 'table', row_no, 0) AS row_no",
        "if(kind = 'table', column_no, 0) AS column_no",
        "kind",
        "is_header IS TRUE AS is_header",
        "cell_text AS content",
    )


def _with_grid(df: DataFrame, table_text: Column) -> DataFrame:
    separator_pos = F.array_position(
        F.transform("lines", lambda line: line.rlike(_SEPARATOR_PATTERN)), True
    ).cast("int")
    rows = F.expr(
        "concat(slice(lines, 1, least(separator_at, 1)), slice(lines, separator_at + 1, size(lines)))"
    )
    with_separator = with_column_evaluated_once(
        df.withColumn("lines", F.split(table_text, "\n")), "separator_at", separator_pos
    )
    grids = with_column_evaluated_once(
        with_separator,
        "grid",
        F.transform(rows, lambda line: find_all(line, _NON_EMPTY_CELL_PATTERN)),
    )
    return grids.withColumn("has_header", F.expr("separator_at > 0"))


def _explode_grid_cells(grids: DataFrame, keys: Sequence[str]) -> DataFrame:
    width = F.expr("greatest(array_max(transform(grid, cells -> size(cells))), 1)")
    return (
        with_column_evaluated_once(grids, "width", width)
        .selectExpr(*keys, "has_header", "width", "posexplode(grid) AS (index, cells)")
        .withColumn("column_no", F.expr("explode(sequence(1, width))"))
        .selectExpr(
            *keys,
            "index + 1 AS row_no",
            "column_no",
            "has_header AND index = 0 AS is_header",
            "coalesce(get(cells, column_no - 1), '') AS cell_text",
        )
    )


def extract_table_ratings(answers: DataFrame) -> DataFrame:
    """Extract ``symbol`` and ``rating`` from each body row of tables with ticker and reversal potential columns."""
    keys = ["call_id", "run_id", "called_at"]
    header_sql = "transform(grid[0], cell -> lower(replace(cell, '*')))"
    rating_cases = " ".join(
        f"WHEN '{rating.lower()}' THEN '{rating}'" for rating in RATINGS
    )
    return (
        parse_table_grids(answers, keys)
        .selectExpr(
            "*",
            f"int(array_position({header_sql}, 'ticker')) - 1 AS symbol_at",
            f"int(array_position({header_sql}, 'reversal potential')) - 1 AS rating_at",
        )
        .filter("has_header AND symbol_at >= 0 AND rating_at >= 0")
        .selectExpr(
            *keys,
            "table_no",
            "symbol_at",
            "rating_at",
            "posexplode(grid) AS (index, cells)",
        )
        .selectExpr(
            *keys,
            "table_no",
            "index + 1 AS row_no",
            "replace(get(cells, symbol_at), '*') AS symbol",
            f"CASE lower(replace(get(cells, rating_at), '*')) {rating_cases} END AS rating",
        )
        .filter("row_no > 1 AND symbol != ''")
    )


def extract_model_ratings(answers: DataFrame, signals: DataFrame) -> DataFrame:
    """Extract table ratings and add ``in_workbook``, which is false for tickers the model hallucinated."""
    workbook_symbols = (
        signals.select("run_id", "symbol")
        .distinct()
        .withColumn("in_workbook", F.lit(True))
    )
    return skew_aware_join(
        extract_table_ratings(answers), workbook_symbols, ["run_id", "symbol"], "left"
    ).fillna(False, ["in_workbook"])
