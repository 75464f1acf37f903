"""Workbook validation and signal selection for each run's report."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.execution import with_column_evaluated_once, stage
from turnwire.functions.dates import signal_timestamp
from turnwire.functions.numbers import finite
from turnwire.operators.ordering import MAX_ROWS_PER_TASK, number_rows, top_k
from turnwire.schemas import HEADER_ALIASES, REPORT_COLUMNS, SHEET_COLUMNS

DEFAULT_MODE, BIG_MOVERS = "default", "big_movers"
TOP_MOVER_COUNT = 10

# The largest top-k limit that Spark applies before the shuffle.
_MAX_TOP_K_LIMIT = 1000


@dataclass(frozen=True)
class Selection:
    """The result of `select_signals`.

    ``runs`` holds every run as returned by `with_run_status`. ``rows`` holds the selected signals with their run's
    ``desk`` and ``started_at`` and their position ``pos``. ``big_runs`` holds the IDs of runs that may select too many
    rows for a single task, or is None if there are no such runs.
    """

    runs: DataFrame
    rows: DataFrame
    big_runs: DataFrame | None

    @property
    def completed(self) -> DataFrame:
        return self.runs.filter("status = 'ok'")

    @property
    def failed(self) -> DataFrame:
        return self.runs.filter("status != 'ok'").withColumnRenamed("status", "reason")

    def staged(self) -> "Selection":
        """Return a copy with ``rows`` materialized, for plans that read them more than once."""
        return replace(self, rows=stage(self.rows))


def has_header(header: str) -> Column:
    """Check whether a run's sheet contains the given header or its alias."""
    return F.expr(
        f"arrays_overlap(headers, array('{header}', '{HEADER_ALIASES.get(header, header)}')) IS TRUE"
    )


def with_mode(runs: DataFrame, mode: str, row_limit: int | None = None) -> DataFrame:
    """Set the same mode and row limit on all runs."""
    return runs.withColumns(
        {"run_mode": F.lit(mode), "row_limit": F.lit(row_limit).cast("int")}
    )


def parse_signals(raw_signals: DataFrame) -> DataFrame:
    """Parse signal dates into timestamps, flag invalid ones as ``bad_date`` and null out non-finite numbers."""
    renamed = raw_signals.withColumnRenamed("reversal_date", "date_text")
    return with_column_evaluated_once(
        renamed, "reversal_date", signal_timestamp("date_text")
    ).withColumns(
        {
            "bad_date": F.expr("date_text IS NOT NULL AND reversal_date IS NULL"),
            **{
                column.name: finite(column.name)
                for column in SHEET_COLUMNS
                if column.type == "double"
            },
        }
    )


def filter_directional_signals(signals: DataFrame) -> DataFrame:
    """Lowercase ``direction`` and keep the signals where it is ``up`` or ``down``."""
    return signals.withColumn("direction", F.lower("direction")).filter(
        "direction IN ('up', 'down')"
    )


def with_run_status(runs: DataFrame, signals: DataFrame) -> DataFrame:
    """Add each run's row counts, its ``latest_date`` and a ``status`` of ``ok``, ``bad_date`` or ``bad_limit``."""
    run_stats = signals.groupBy("run_id").agg(
        F.expr("count(*) AS loaded_rows"),
        F.expr("count_if(reversal_date IS NULL AND NOT bad_date) AS null_dates"),
        F.expr("count_if(bad_date) AS bad_dates"),
        F.expr("max(reversal_date) AS latest_date"),
    )
    status = F.expr(
        "CASE WHEN bad_dates > 0 THEN 'bad_date' WHEN row_limit < 0 THEN 'bad_limit' ELSE 'ok' END"
    )
    runs_with_stats = runs.join(run_stats, "run_id", "left").fillna(
        0, ["loaded_rows", "null_dates", "bad_dates"]
    )
    return runs_with_stats.withColumn("status", status)


def validate_runs(runs: DataFrame, signals: DataFrame) -> DataFrame:
    """Apply `with_run_status` and add missing report headers and the latest date's row and duplicate symbol counts."""
    runs_with_status = stage(with_run_status(runs, signals))
    latest_date_stats = (
        signals.join(
            runs_with_status.selectExpr("run_id", "latest_date AS reversal_date"),
            ["run_id", "reversal_date"],
        )
        .groupBy("run_id", "symbol")
        .count()
        .groupBy("run_id")
        .agg(
            F.expr("sum(count) AS latest_rows"),
            F.expr("count(symbol) FILTER (WHERE count > 1) AS repeated_symbols"),
        )
    )
    missing_headers = [
        F.when(~has_header(column.header), column.header) for column in REPORT_COLUMNS
    ]
    return (
        runs_with_status.join(latest_date_stats, "run_id", "left")
        .fillna(0, ["latest_rows", "repeated_symbols"])
        .withColumn("missing_headers", F.concat_ws(", ", *missing_headers))
    )


def latest_signals(runs_with_status: DataFrame, signals: DataFrame) -> DataFrame:
    """Keep each valid run's rows at its latest timestamp, or all of its rows if the sheet has no date column."""
    run_criteria = runs_with_status.filter("status = 'ok'").select(
        "run_id",
        "desk",
        "started_at",
        "latest_date",
        _effective_row_limit().alias("most_rows"),
        has_header("Reversal Date").alias("dated"),
        _ranks_by_magnitude().alias("by_magnitude"),
    )
    return signals.join(run_criteria, "run_id").filter(
        "NOT dated OR reversal_date = latest_date"
    )


def select_signals(
    runs: DataFrame, signals: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> Selection:
    """Select each run's latest signals, up to its ``row_limit``. Mode ``big_movers`` keeps the top ten by magnitude.

    A run with an invalid date or a negative limit fails and selects nothing. Runs with a small limit are pruned to
    their top rows before the shuffle. Only runs that may select more than ``task_rows`` rows are numbered across
    multiple partitions, so that a single task does not have to process all of their rows.
    """
    runs_with_status = stage(with_run_status(runs, signals))
    run_kind = F.when(_effective_row_limit() <= _MAX_TOP_K_LIMIT, "short").when(
        F.col("loaded_rows") > task_rows, "big"
    )
    valid_runs = runs_with_status.filter("status = 'ok'").withColumn(
        "kind", run_kind.otherwise("plain")
    )
    totals = valid_runs.groupBy("kind").agg(
        F.sum("loaded_rows").alias("rows"),
        F.max(_effective_row_limit()).alias("most_rows"),
    )
    totals_by_kind = {row.kind: row for row in totals.collect()}
    order_by = [
        F.desc_nulls_last(
            F.expr("CASE WHEN by_magnitude THEN expected_magnitude_pct END")
        ),
        "row_no",
    ]

    def get_latest_signals(*kinds: str) -> DataFrame:
        return latest_signals(valid_runs.filter(F.col("kind").isin(*kinds)), signals)

    # Each branch scans the signals again, which is not worth it for a few "short" runs among mostly "plain" ones.
    branches, plain_kinds = [], ["plain", "short"]
    if "short" in totals_by_kind and (
        "plain" not in totals_by_kind
        or totals_by_kind["short"].rows > min(task_rows, totals_by_kind["plain"].rows)
    ):
        branches = [
            top_k(
                get_latest_signals("short"),
                ["run_id"],
                order_by,
                totals_by_kind["short"].most_rows,
                "pos",
            )
        ]
        plain_kinds = ["plain"]
    if "big" in totals_by_kind:
        branches.append(
            number_rows(get_latest_signals("big"), ["run_id"], order_by, "pos")
        )
    if "plain" in totals_by_kind or not branches:
        branches.append(
            number_rows(
                get_latest_signals(*plain_kinds),
                ["run_id"],
                order_by,
                "pos",
                small_groups=True,
            )
        )
    selected_signals = (
        reduce(DataFrame.unionByName, branches)
        .filter("most_rows IS NULL OR pos <= most_rows")
        .selectExpr(
            "run_id",
            "row_no",
            "int(pos) AS pos",
            "desk",
            "started_at",
            *[c.name for c in SHEET_COLUMNS],
        )
    )
    return Selection(
        runs_with_status,
        selected_signals,
        (
            valid_runs.filter("kind = 'big'").select("run_id")
            if "big" in totals_by_kind
            else None
        ),
    )


def _ranks_by_magnitude() -> Column:
    return F.expr(f"run_mode <=> '{BIG_MOVERS}'") & has_header("Expected Magnitude %")


def _effective_row_limit() -> Column:
    """Return the maximum number of rows a run may select, or null if it is unlimited."""
    return F.least("row_limit", F.when(_ranks_by_magnitude(), TOP_MOVER_COUNT))
