"""Lay out reports as numbered blocks and table cells for rendering. No step holds a whole report in memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.operators import reports
from turnwire.operators.markdown import parse_block_cells, split_raw_blocks

_LAYOUT_COLUMNS = [
    "run_id",
    "block_no",
    "row_no",
    "column_no",
    "prompt_no",
    "kind",
    "is_header",
    "content",
]
_LISTING_BLOCK, _OPENING_BLOCKS = 3, 4


def build_report_layout(
    runs: DataFrame, selected: DataFrame, responses: DataFrame, prompts: DataFrame
) -> DataFrame:
    """Return the content of `build_model_reports` as one row per block or table cell.

    The layout is built from the report's source data, not its Markdown, to preserve empty cells and pipes in the listing.
    """
    sections = responses.join(prompts, "prompt_no").selectExpr(
        "run_id", "prompt_no", "title", "response AS text"
    )
    with_block_counts = sections.withColumn(
        "blocks", 1 + F.size(split_raw_blocks("text"))
    )
    title_no_sql = f"int({_OPENING_BLOCKS + 1} + sum(blocks) OVER (PARTITION BY run_id ORDER BY prompt_no) - blocks)"
    numbered_sections = with_block_counts.withColumn("title_no", F.expr(title_no_sql))
    titles = numbered_sections.selectExpr(
        "run_id",
        "title_no AS block_no",
        "prompt_no",
        "'heading3' AS kind",
        "title AS content",
    )
    response_cells = parse_block_cells(
        numbered_sections, ["run_id", "prompt_no", "title_no"]
    )
    layout = response_cells.withColumn("block_no", F.expr("title_no + block_no"))
    for part in (
        titles,
        _build_fixed_blocks(runs, selected, with_block_counts),
        _build_listing_cells(selected),
    ):
        layout = layout.unionByName(part, allowMissingColumns=True)
    return layout.select(*_LAYOUT_COLUMNS).fillna(
        {"row_no": 0, "column_no": 0, "is_header": False}
    )


def _build_fixed_blocks(
    runs: DataFrame, selected: DataFrame, block_counts: DataFrame
) -> DataFrame:
    report_metadata = (
        reports.build_report_metadata(runs)
        .join(
            block_counts.groupBy("run_id").agg(F.sum("blocks").alias("blocks")),
            "run_id",
            "left",
        )
        .join(selected.filter("pos = 1").select("run_id", "pos"), "run_id", "left")
        .withColumn("last_no", F.expr(f"int({_OPENING_BLOCKS} + coalesce(blocks, 0))"))
    )
    blocks_sql = f"""stack(6,
        1, 'heading1', title,
        2, 'heading2', '{reports.LISTING_HEADING}',
        {_LISTING_BLOCK}, 'paragraph', CASE WHEN pos IS NULL THEN '{reports.NO_DATA_MESSAGE}' END,
        {_OPENING_BLOCKS}, 'heading2', '{reports.ANALYSIS_HEADING}',
        last_no + 1, 'footer', '{reports.AI_CONTENT_NOTICE}',
        last_no + 2, 'footer', footer) AS (block_no, kind, content)"""
    return report_metadata.selectExpr("run_id", blocks_sql).filter(
        "content IS NOT NULL"
    )


def _build_listing_cells(selected: DataFrame) -> DataFrame:
    """Build the cells of the signal listing. Each run's first signal also emits the header row."""
    headers = F.lit(list(reports.LISTING_CELLS))
    cells = F.array(*reports.LISTING_CELLS.values())
    return (
        reports.signal_listing(selected)
        .withColumn(
            "row_no", F.expr("explode(if(pos = 1, array(1, 2), array(pos + 1)))")
        )
        .select(
            "run_id",
            "row_no",
            F.posexplode(F.when(F.col("row_no") == 1, headers).otherwise(cells)),
        )
        .selectExpr(
            "run_id",
            f"{_LISTING_BLOCK} AS block_no",
            "row_no",
            "pos + 1 AS column_no",
            "'table' AS kind",
            "row_no = 1 AS is_header",
            "col AS content",
        )
    )
