"""Rule-based report generation for desks that do not use a model.

Reports are represented as ordered lines so that the report for a large run can be written by many tasks in parallel.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import run_concurrently, stage
from turnwire.operators import analyses, reports

_COUNT_COLUMNS = [
    "signals",
    "high_signals",
    "medium_signals",
    "low_signals",
    "flagged_signals",
    "outlier_signals",
]
SUMMARY_COLUMNS = [*_COUNT_COLUMNS, "pressured_sector", "best_row_no", "best_symbol"]

_SECTOR_CELLS = {
    "Rank": "pressure_rank",
    "Sector": "sector",
    "Signals": "signals",
    "Down": "down_signals",
    "Mean Down Move %": "round(mean_down_magnitude, 2)",
    "Catalyst": "catalyst",
}
_RISK_CELLS = {
    "Ticker": "symbol",
    "Reversal Potential": "potential",
    "Risk": "round(risk, 2)",
    "Leading Story For": "reason_title",
    "Leading Story Against": "risk_title",
}
_MOVE_CELLS = {
    "Ticker": "symbol",
    "Share Left": "round(remaining_share, 2)",
    "Verdict": "verdict",
    "Flagged": "if(flagged, 'yes', 'no')",
}
_SETUP_CELLS = {
    "Rank": "setup_rank",
    "Ticker": "symbol",
    "Score": "round(score, 2)",
    "Articles": "size(article_ids)",
}
_OUTLIER_CELLS = {
    "Ticker": "symbol",
    "Measure": "measure",
    "Value": "measure_value",
    "Fence": "fence",
    "News": "if(has_news, 'yes', 'no')",
}
_SUMMARY_TEMPLATE = (
    "* Signals: %d (%d high, %d medium and %d low potential)\n"
    "* Contradicted by the news with half or more of the move left: %d\n"
    "* Outliers: %d\n"
    "* Sector under most pressure: %s\n"
    "* Best setup: %s"
)


@dataclass(frozen=True)
class Findings:
    """Results of the analyses. Each DataFrame is staged because both the summary and the report read it."""

    evidence: DataFrame
    sectors: DataFrame
    setups: DataFrame
    outliers: DataFrame


def analyse(evidence: DataFrame, big_runs: DataFrame | None) -> Findings:
    evidence = stage(evidence)
    results = run_concurrently(
        evidence.sparkSession,
        lambda: stage(analyses.sector_pressure(evidence)),
        lambda: stage(analyses.top_setups(evidence)),
        lambda: stage(
            analyses.signal_outliers(
                evidence, analyses.compute_run_fences(evidence, big_runs)
            )
        ),
    )
    return Findings(evidence, *results)


def summarize_runs(runs: DataFrame, findings: Findings) -> DataFrame:
    """Add the `SUMMARY_COLUMNS` to each run."""
    signal_counts = findings.evidence.groupBy("run_id").agg(
        F.expr("count(*) AS signals"),
        F.expr("count_if(potential = 'High') AS high_signals"),
        F.expr("count_if(potential = 'Medium') AS medium_signals"),
        F.expr("count_if(potential = 'Low') AS low_signals"),
        F.expr("count_if(flagged) AS flagged_signals"),
    )
    top_pressure_sectors = findings.sectors.filter(
        "pressure_rank = 1 AND down_signals > 0"
    )
    for run_metrics in (
        signal_counts,
        top_pressure_sectors.groupBy("run_id").agg(
            F.expr("min(sector) AS pressured_sector")
        ),
        findings.setups.filter("setup_rank = 1").selectExpr(
            "run_id", "row_no AS best_row_no", "symbol AS best_symbol"
        ),
        findings.outliers.groupBy("run_id").agg(
            F.expr("count(DISTINCT row_no) AS outlier_signals")
        ),
    ):
        runs = runs.join(run_metrics, "run_id", "left")
    return runs.fillna(0, _COUNT_COLUMNS)


def build_report_lines(summaries: DataFrame, findings: Findings) -> DataFrame:
    """Build the report lines for each summarized run: an executive summary, the signal listing and five analyses.

    To render the Markdown, sort by ``section_no``, ``place`` and ``line``, then end each ``line`` with a line feed.
    Section headers have a null ``place``, so they sort first.
    """
    listing = reports.signal_listing(findings.evidence)
    evidence = findings.evidence
    has_signals = "signals > 0"
    # Per section: heading, rows, cell expressions, sort column, and a summary predicate that is true if it has rows.
    sections = [
        (reports.LISTING_HEADING, listing, reports.LISTING_CELLS, "pos", has_signals),
        (
            "Sectors Under Pressure",
            findings.sectors,
            _SECTOR_CELLS,
            "pressure_rank",
            has_signals,
        ),
        ("News Risk by Company", evidence, _RISK_CELLS, "pos", has_signals),
        ("Remaining Moves Against the News", evidence, _MOVE_CELLS, "pos", has_signals),
        (
            "Best Setups",
            findings.setups,
            _SETUP_CELLS,
            "setup_rank",
            "best_row_no IS NOT NULL",
        ),
        (
            "Outliers",
            findings.outliers,
            _OUTLIER_CELLS,
            "row_no",
            "outlier_signals > 0",
        ),
    ]
    metadata = reports.build_report_metadata(summaries)
    top_ranked = [
        F.expr("coalesce(pressured_sector, 'none')"),
        F.expr("coalesce(best_symbol, 'none')"),
    ]
    headers = [
        F.format_string(
            f"# %s\n\n## Executive Summary\n\n{_SUMMARY_TEMPLATE}",
            "title",
            *_COUNT_COLUMNS,
            *top_ranked,
        )
    ]
    for heading, _, cells, _, has_rows in sections:
        table_header = F.when(
            F.expr(has_rows), reports.format_table_header(cells)
        ).otherwise(reports.NO_DATA_MESSAGE)
        headers.append(F.concat(F.lit(f"\n## {heading}\n\n"), table_header))
    section_lines = F.posexplode(
        F.array(*headers, F.concat(F.lit("\n"), "footer"))
    ).alias("section_no", "line")

    lines = summaries.join(metadata, "run_id").select(
        "run_id", section_lines, F.lit(None).alias("place")
    )
    for section_no, (_, rows, cells, sort_col, _) in enumerate(sections, 1):
        lines = lines.union(
            rows.select(
                "run_id",
                F.lit(section_no),
                reports.format_table_row(cells.values()),
                sort_col,
            )
        )
    return lines.join(metadata.drop("title", "footer"), "run_id")
