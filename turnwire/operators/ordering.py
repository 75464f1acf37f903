"""Order-dependent operations that stay parallel on skewed data.

A plain window processes each group in a single task. These helpers either drop rows before the shuffle or
range-partition the data into equal-sized slices and carry a single value over from each slice to the next. Keys must
not be null, and the sort order must be total within a group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnwire.execution import stage

# Maximum group size to process in a single task.
MAX_ROWS_PER_TASK = 200_000

SortOrder = Sequence[Column | str]


def top_k(
    frame: DataFrame, keys: Sequence[str], order: SortOrder, k: int, name: str
) -> DataFrame:
    """Return the first ``k`` rows per group, ranked from 1. For ``k`` up to 1,000, rows are pruned before the shuffle."""
    ranked = frame.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{name} <= {k}")


def first_per_key(frame: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_k(frame, keys, order, 1, "_rank").drop("_rank")


def number_rows(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str,
    small_groups: bool = False,
) -> DataFrame:
    """Number each group's rows consecutively from 1. Set ``small_groups`` if no group exceeds `MAX_ROWS_PER_TASK`."""
    if small_groups:
        return frame.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order))
            .cast("bigint"),
        )

    sliced = _range_partition(frame, keys, order)
    slice_keys = [*keys, "_slice"]
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .count()
        .select(*slice_keys, F.sum("count").over(preceding_slices).alias("_carried"))
    )
    numbered = _repartition_by_slice(sliced).withColumn(
        name, F.row_number().over(Window.partitionBy(*slice_keys).orderBy(*order))
    )
    return _apply_carry_over(
        numbered, offsets, slice_keys, name, f"{name} + coalesce(_carried, 0)"
    )


def running_total(
    frame: DataFrame, keys: Sequence[str], order: SortOrder, column: str, name: str
) -> DataFrame:
    """Add the cumulative sum of the non-null ``column`` within each group, including the current row."""
    return _with_running_aggregate(
        frame, keys, order, F.sum, column, name, f"{name} + coalesce(_carried, 0)"
    )


def running_max(
    frame: DataFrame, keys: Sequence[str], order: SortOrder, column: str, name: str
) -> DataFrame:
    """Add the cumulative maximum of ``column`` per group, including the current row; null until the first value."""
    return _with_running_aggregate(
        frame, keys, order, F.max, column, name, f"greatest({name}, _carried)"
    )


def with_previous_value(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the previous row's value of the non-null ``column``, in ascending order; null for a group's first row."""
    sliced = _range_partition(frame, keys, order)
    slice_keys = [*keys, "_slice"]
    last_values = sliced.groupBy(*slice_keys).agg(
        F.max_by(column, F.struct(*order)).alias("_last")
    )
    carry_over = (
        F.lag("_last")
        .over(Window.partitionBy(*keys).orderBy("_slice"))
        .alias("_carried")
    )
    lagged = _repartition_by_slice(sliced).withColumn(
        name, F.lag(column).over(Window.partitionBy(*slice_keys).orderBy(*order))
    )
    return _apply_carry_over(
        lagged,
        last_values.select(*slice_keys, carry_over),
        slice_keys,
        name,
        f"coalesce({name}, _carried)",
    )


def _with_running_aggregate(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    agg_func: Callable,
    column: str,
    name: str,
    merge_sql: str,
) -> DataFrame:
    sliced = _range_partition(frame, keys, order)
    slice_keys = [*keys, "_slice"]
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = sliced.groupBy(*slice_keys).agg(agg_func(column).alias("_total"))
    carry_over = slice_totals.select(
        *slice_keys, agg_func("_total").over(preceding_slices).alias("_carried")
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_results = _repartition_by_slice(sliced).withColumn(
        name, agg_func(column).over(running_window)
    )
    return _apply_carry_over(partial_results, carry_over, slice_keys, name, merge_sql)


def _range_partition(
    frame: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    # Range boundaries are sampled, so stage the result to keep them identical for every consumer and retry.
    return stage(
        frame.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    # Hash partitioning would send several slices of a hot key to one task and leave other tasks idle.
    num_slices = int(sliced.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sliced.repartitionById(num_slices, "_slice") if num_slices > 1 else sliced


def _apply_carry_over(
    rows: DataFrame, carry_over: DataFrame, piece: list[str], name: str, merge_sql: str
) -> DataFrame:
    # Safe to broadcast: only a slice's first group can start in an earlier slice, so there is at most one row per slice.
    continued_groups = F.broadcast(carry_over.filter("_carried IS NOT NULL"))
    return (
        rows.join(continued_groups, piece, "left")
        .withColumn(name, F.expr(merge_sql))
        .drop("_slice", "_carried")
    )
