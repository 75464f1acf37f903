"""Signal history across runs: latest signal per symbol, changes, direction streaks and price follow-through."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.functions.dates import week_start
from turnwire.operators.analyses import OUTLIER_FENCE_SQL, unpivot_measures
from turnwire.operators.ordering import first_per_key, with_previous_value
from turnwire.operators.selection import Selection, filter_directional_signals

# This accuracy bounds the quantile sketch's relative rank error at 0.1%.
_QUANTILE_ACCURACY = 1000


def filter_dated_signals(runs: DataFrame, signals: DataFrame) -> DataFrame:
    """Keep the signals of known runs that have a symbol and a valid date, and add the run's ``started_at``."""
    return signals.dropna(subset=["symbol", "reversal_date"]).join(
        runs.select("run_id", "started_at"), "run_id"
    )


def newest_signals(dated: DataFrame) -> DataFrame:
    """Return each symbol's latest signal by reversal date. A late-arriving workbook never replaces a newer signal."""
    newest_first = [
        F.desc(column) for column in ("reversal_date", "started_at", "run_id", "row_no")
    ]
    return first_per_key(dated, ["symbol"], newest_first)


def summarize_watchlist_signals(
    watchlists: DataFrame, selected_signals: DataFrame, current_signals: DataFrame
) -> DataFrame:
    """Return each watchlist's symbols with their current signal and the number of runs and desks that selected them."""
    entries = first_per_key(
        watchlists.filter("symbol IS NOT NULL"), ["watchlist", "symbol"], ["entry_no"]
    )
    selection_counts = (
        selected_signals.groupBy("symbol", "desk")
        .agg(F.expr("count(DISTINCT run_id) AS runs"))
        .groupBy("symbol")
        .agg(F.expr("sum(runs) AS selected_runs"), F.expr("count(*) AS desks"))
    )
    signal_columns = ["reversal_date", "direction", "last_close_price"]
    return (
        entries.join(selection_counts, "symbol", "left")
        .join(current_signals.select("symbol", *signal_columns), "symbol", "left")
        .fillna(0, ["selected_runs", "desks"])
        .select(
            "watchlist",
            "symbol",
            "company_name",
            "selected_runs",
            "desks",
            *signal_columns,
        )
    )


def classify_changes_between_runs(selection: Selection) -> DataFrame:
    """Classify each symbol in a run or its desk's previous run as ``new``, ``dropped``, ``flipped`` or ``kept``."""
    runs = selection.completed.select("run_id", "desk", "started_at")
    run_pairs = with_previous_value(
        runs, ["desk"], ["started_at", "run_id"], "run_id", "previous_run_id"
    )
    unpivoted_pairs = run_pairs.selectExpr(
        "run_id",
        "previous_run_id",
        "stack(2, run_id, true, previous_run_id, false) AS (source_run_id, is_current)",
    )
    directions = first_per_key(
        selection.rows.filter("symbol IS NOT NULL"), ["run_id", "symbol"], ["pos"]
    ).selectExpr("run_id AS source_run_id", "symbol", "lower(direction) AS pointed")
    comparison = (
        unpivoted_pairs.join(directions, "source_run_id")
        .groupBy("run_id", "symbol", "previous_run_id")
        .agg(
            F.expr("every(is_current) AS only_current"),
            F.expr("NOT any(is_current) AS only_previous"),
            F.expr("max(pointed) FILTER (WHERE is_current) AS direction"),
            F.expr("max(pointed) FILTER (WHERE NOT is_current) AS previous_direction"),
        )
    )
    change_kind_sql = """CASE WHEN only_current THEN 'new' WHEN only_previous THEN 'dropped'
        WHEN array_sort(array(direction, previous_direction)) = array('down', 'up') THEN 'flipped' ELSE 'kept' END"""
    return comparison.selectExpr(
        "run_id",
        "symbol",
        "previous_run_id",
        f"{change_kind_sql} AS change_kind",
        "direction",
        "previous_direction",
    )


def find_direction_streaks(signals: DataFrame) -> DataFrame:
    """Find each symbol's streaks of consecutive signal days with the same majority direction. Tied days are skipped.

    Rows are aggregated by day first, so each window partition has at most one row per calendar day, even for the most
    frequent symbols.
    """
    window_sql = "OVER (PARTITION BY symbol ORDER BY day)"
    return (
        filter_directional_signals(signals)
        .dropna(subset=["symbol", "reversal_date"])
        .groupBy("symbol", F.expr("date(reversal_date) AS day"))
        .agg(F.expr("sum(if(direction = 'up', 1, -1)) AS balance"))
        .filter("balance != 0")
        .withColumn("direction", F.expr("if(balance > 0, 'up', 'down')"))
        .withColumn(
            "turns", F.expr(f"direction IS DISTINCT FROM lag(direction) {window_sql}")
        )
        .withColumn("streak_no", F.expr(f"int(count_if(turns) {window_sql})"))
        .groupBy("symbol", "streak_no", "direction")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("count(*) AS signal_days"),
        )
    )


def compute_sector_follow_through(signals: DataFrame) -> DataFrame:
    """Compute the hit rate and mean closing price move in the signal's direction, per week, sector and direction."""
    move_pct_sql = "if(direction = 'up', 100, -100) * (last_close_price - reversal_price) / reversal_price"
    return (
        filter_directional_signals(signals)
        .filter(
            "reversal_date IS NOT NULL AND reversal_price > 0 AND last_close_price IS NOT NULL"
        )
        .withColumns(
            {"week_start": week_start("reversal_date"), "move": F.expr(move_pct_sql)}
        )
        .groupBy(
            "week_start", F.expr("coalesce(sector, 'Unknown') AS sector"), "direction"
        )
        .agg(
            F.expr("count(*) AS signals"),
            F.expr("count_if(move > 0) AS followed"),
            F.expr("count_if(move > 0) / count(*) AS hit_rate"),
            F.expr("avg(move) AS mean_move_pct"),
        )
    )


def approx_sector_fences(signals: DataFrame) -> DataFrame:
    """Estimate the quartiles and outlier fence for each sector and measure, using mergeable quantile sketches."""
    return (
        unpivot_measures(signals.fillna("Unknown", ["sector"]), "sector")
        .groupBy("sector", "measure")
        .agg(
            F.expr("count(*) AS value_count"),
            F.percentile_approx(
                "measure_value", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY
            ).alias("quartiles"),
        )
        .selectExpr(
            "* EXCEPT (quartiles)",
            "quartiles[0] AS q1",
            "quartiles[1] AS q2",
            "quartiles[2] AS q3",
        )
        .withColumn("fence", F.expr(OUTLIER_FENCE_SQL))
    )
