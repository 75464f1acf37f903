"""Check that skew-aware operators spread a hot key across tasks and match standard windows and joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.builders import table
from tests.support.compare import assert_rows_equal, rows, stated
from turnwire.execution import skew_aware_join, semi_join, deduplicate_by_key
from turnwire.operators import ordering
from turnwire.operators.analyses import compute_run_fences
from turnwire.operators.ordering import (
    number_rows,
    with_previous_value,
    running_max,
    running_total,
)
from turnwire.operators.selection import parse_signals, select_signals
from turnwire.queries.wiring import Workspace


@pytest.fixture(autouse=True)
def many_slices(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which two thirds of the rows share one key, and most of those share one time value."""
    return spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id % 50, 20) AS key", "if(id % 7 = 0, -id, 0) AS time"
    )


def test_number_rows_matches_row_number(skewed):
    expected_df = skewed.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("key").orderBy(F.desc("time"), "id")),
    )
    numbered_df = number_rows(skewed, ["key"], [F.desc("time"), "id"], "place")
    assert rows(numbered_df, "id", "place") == rows(expected_df, "id", "place")


def test_hot_key_is_spread_across_partitions(skewed):
    numbered_df = number_rows(skewed, ["key"], ["time", "id"], "place")
    partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("place")
    )
    assert max(row_count for _, row_count, _ in partition_stats_df.collect()) < 500


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = skew_aware_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert sum(row["count"] == 20_000 for row in joined_df.collect()) == 20_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("most_keys, broadcasts", [(10, True), (2, False)])
def test_semi_join_broadcasts_only_small_key_sets(
    spark, configure, skewed, most_keys, broadcasts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    matched_df = semi_join(
        skewed, spark.range(-1, 3).selectExpr("int(id) AS id"), ["id"], most_keys
    )
    assert (
        "BroadcastExchange"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcasts
    assert rows(matched_df, "id") == [(0,), (1,), (2,)]


def test_previous_value_matches_lag(skewed):
    expected_df = skewed.withColumn(
        "before", F.lag("id").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    lagged_df = with_previous_value(skewed, ["key"], ["time", "id"], "id", "before")
    assert rows(lagged_df, "id", "before") == rows(expected_df, "id", "before")


def test_large_run_handling_preserves_selection_and_outlier_fences(spark, awkward):
    workspace = Workspace(spark, awkward)
    selection = select_signals(workspace.runs, workspace.signals, task_rows=3)
    expected = stated(awkward, "select_signals")
    assert 0 < selection.big_runs.count() < selection.completed.count()
    assert_rows_equal(selection.rows.select(*expected[0]), expected)
    assert rows(compute_run_fences(selection.rows, selection.big_runs)) == rows(
        compute_run_fences(selection.rows, None)
    )


@pytest.mark.parametrize(
    "running, aggregate", [(running_total, F.sum), (running_max, F.max)]
)
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_aggregates(skewed, running, aggregate, keys):
    expected_df = skewed.withColumn(
        "so_far", aggregate("id").over(Window.partitionBy(*keys).orderBy("time", "id"))
    )
    assert rows(
        running(skewed, keys, ["time", "id"], "id", "so_far"), "id", "so_far"
    ) == rows(expected_df, "id", "so_far")


def test_only_large_runs_are_split_across_partitions(spark, monkeypatch):
    staged_dfs, original_stage = [], ordering.stage
    monkeypatch.setattr(
        ordering, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    runs_df = table(
        spark,
        "signal_runs",
        [{"run_id": 1}, {"run_id": 2}, {"run_id": 3, "row_limit": 2}],
    )
    signals = [
        {"run_id": run_id, "row_no": row_no}
        for run_id, row_count in ((1, 50), (2, 5), (3, 50))
        for row_no in range(row_count)
    ]
    selection = select_signals(
        runs_df, parse_signals(table(spark, "signal_rows", signals)), task_rows=10
    )
    assert rows(selection.rows.groupBy("run_id").max("pos")) == [
        (1, 50),
        (2, 5),
        (3, 2),
    ]
    assert [set(rows(df, "run_id")) for df in staged_dfs] == [{(1,)}]


@pytest.mark.parametrize("most_keys", [1000, 2])
def test_deduplicate_removes_duplicates_and_returns_unique_input_unchanged(
    skewed, most_keys
):
    assert deduplicate_by_key(skewed, "id", most_keys) is skewed
    assert rows(
        deduplicate_by_key(skewed.union(skewed.filter("id < 9")), "id", most_keys)
    ) == rows(skewed)
