"""Profile and preview workbooks without assuming a schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.operators.ordering import top_k

PREVIEW_ROWS = 5


def filter_readable_sheets(sheets: DataFrame) -> DataFrame:
    """Keep only rows from files that were fully read without errors."""
    return sheets.join(
        sheets.filter("error IS NOT NULL").select("file_id"), "file_id", "left_anti"
    )


def explode_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Return one row per non-null cell below the header row, with its header, kind and stored value."""
    return (
        sheets.filter("row_no > 1")
        .selectExpr(
            "file_id",
            "row_no",
            "headers",
            "kinds",
            "posexplode(cells) AS (index, cell_value)",
        )
        .filter("cell_value IS NOT NULL")
        .selectExpr(
            "file_id",
            "row_no",
            "index + 1 AS column_no",
            "get(headers, index) AS header",
            "kinds[index] AS kind",
            "cell_value",
        )
    )


def profile_columns(sheets: DataFrame) -> DataFrame:
    """Count cells by kind and infer the data type of each column that has a header."""
    counts = (
        sheets.selectExpr(
            "file_id",
            "row_no > 1 AS is_data",
            "kinds",
            "posexplode(headers) AS (index, header)",
        )
        .filter("header IS NOT NULL")
        .groupBy("file_id", F.expr("index + 1 AS column_no"), "header")
        .agg(
            F.expr("count_if(is_data) AS data_rows"),
            *[
                F.expr(
                    f"count_if(is_data AND get(kinds, index) = '{kind}') AS {kind}_cells"
                )
                for kind in ("date", "number", "text")
            ],
        )
    )
    return counts.selectExpr(
        "*",
        "data_rows - date_cells - number_cells - text_cells AS other_cells",
        """CASE date_cells + number_cells + text_cells WHEN 0 THEN 'empty' WHEN date_cells THEN 'date'
            WHEN number_cells THEN 'number' WHEN text_cells THEN 'text' ELSE 'mixed' END AS inferred_type""",
    )


def preview_sheets(sheets: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` data rows of each sheet."""
    return top_k(
        sheets.filter("row_no > 1"), ["file_id"], ["row_no"], num_rows, "preview_no"
    )
