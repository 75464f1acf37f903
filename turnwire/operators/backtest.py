"""Backtest rated signals against the closing prices in later workbooks.

Weekdays are numbered consecutively, so a signal's horizon is an integer range. Closing prices are bucketed by symbol
and multi-week period, which turns the range join into an equi-join where most signals span only one or two buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import skew_aware_join
from turnwire.operators.selection import filter_directional_signals

_PERIOD_WEEKDAYS = 32


def get_daily_closes(runs: DataFrame, signals: DataFrame) -> DataFrame:
    """Return each symbol's ``close`` per ``day``: its first positive price in the day's latest run that has one."""
    prices = signals.filter("symbol IS NOT NULL AND last_close_price > 0").join(
        runs, "run_id"
    )
    return prices.groupBy("symbol", F.to_date("started_at").alias("day")).agg(
        F.expr("max_by(last_close_price, (started_at, run_id, ~row_no)) AS close")
    )


def backtest(evidence: DataFrame, runs: DataFrame, signals: DataFrame) -> DataFrame:
    """Check whether a closing price reached each rated signal's expected move within its remaining weekdays.

    If none did, the ``outcome`` is ``open`` if the horizon extends past the latest run, ``unknown`` if there were no
    closes, and otherwise ``missed``. Signals without a symbol, direction, price, magnitude or days left are skipped.
    """
    last_weekday = (
        runs.selectExpr(_weekday_number_sql("max(started_at)")).first()[0] or 0
    )
    closes_by_period = (
        get_daily_closes(runs, signals)
        .filter("weekday(day) < 5")
        .withColumn("number", F.expr(_weekday_number_sql("day")))
        .groupBy("symbol", F.expr(f"number div {_PERIOD_WEEKDAYS} AS period"))
        .agg(F.expr("collect_list((number, day, close)) AS closes"))
    )
    periods_sql = f"sequence(start div {_PERIOD_WEEKDAYS}, least(deadline, {last_weekday}) div {_PERIOD_WEEKDAYS})"
    horizons = (
        filter_directional_signals(evidence)
        .filter(
            "symbol IS NOT NULL AND reversal_price > 0 AND expected_magnitude_pct > 0 AND remaining_days > 0"
        )
        .withColumn("start", F.expr(_weekday_number_sql("started_at")))
        .withColumn("deadline", F.expr("start + remaining_days"))
        .withColumn("period", F.explode(F.expr(periods_sql)))
    )
    move_sql = "100 * if(direction = 'up', close - reversal_price, reversal_price - close) / reversal_price"
    outcome_sql = f"""CASE WHEN reached_on IS NOT NULL THEN 'reached' WHEN deadline > {last_weekday} THEN 'open'
        WHEN closes = 0 THEN 'unknown' ELSE 'missed' END"""
    return (
        skew_aware_join(horizons, closes_by_period, ["symbol", "period"], "left")
        .selectExpr(
            "*",
            "inline_outer(filter(closes, one -> one.number > start AND one.number <= deadline))",
        )
        .withColumn("move", F.expr(move_sql))
        .groupBy("run_id", "row_no", "symbol", "potential", "deadline")
        .agg(
            F.expr("count(close) AS closes"),
            F.expr("max(move) AS best_move_pct"),
            F.expr(
                "min(day) FILTER (WHERE round(move, 9) >= expected_magnitude_pct) AS reached_on"
            ),
        )
        .withColumn("outcome", F.expr(outcome_sql))
        .drop("deadline")
    )


def _weekday_number_sql(date_expr: str) -> str:
    """Return SQL for the number of weekdays since Monday 0001-01-01. Weekends map to the preceding Friday."""
    return f"datediff(date({date_expr}), date'0001-01-01') div 7 * 5 + least(weekday({date_expr}), 4)"
