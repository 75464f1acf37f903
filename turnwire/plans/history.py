"""Append-only run history, with one sequentially numbered score record per run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import stage
from turnwire.functions.dates import format_iso_microseconds
from turnwire.functions.text import base_name
from turnwire.operators.ordering import SortOrder, number_rows
from turnwire.schemas import SCORE_COLUMNS
from turnwire.sinks.catalog import RUN_HISTORY
from turnwire.sinks.warehouse import Table, Warehouse

_REQUIRED_COLUMNS = ("run_id", "input_filename", "output_filename", "created_at")


def with_next_ids(
    df: DataFrame, existing: DataFrame, id_col: str, order_by: SortOrder
) -> DataFrame:
    """Assign consecutive IDs in ``id_col``, continuing from that column's maximum value in ``existing``."""
    last_id = existing.agg(F.max(id_col)).first()[0] or 0
    numbered = number_rows(
        df.withColumn("last_id", F.lit(last_id)), ["last_id"], order_by, id_col
    )
    return numbered.withColumn(id_col, F.expr(f"last_id + {id_col}")).drop("last_id")


def assign_run_ids(
    inputs: DataFrame, table: Table, order_by: SortOrder, warehouse: Warehouse
) -> DataFrame:
    """Insert each input not yet in ``table`` with a permanent ``run_id``, and return the updated table."""
    warehouse.write(
        table,
        with_next_ids(
            warehouse.missing(table, inputs), warehouse.read(table), "run_id", order_by
        ),
    )
    return warehouse.read(table)


def read_history(
    warehouse: Warehouse, prior_history: DataFrame | None = None
) -> DataFrame:
    """Read the warehouse's run history, unioned with an externally stored ``prior_history`` if one is given."""
    history = warehouse.read(RUN_HISTORY)
    return history if prior_history is None else prior_history.unionByName(history)


def filter_unrecorded_runs(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Return the rows whose run has no record in ``history``."""
    return runs.join(history.select("run_id").distinct(), "run_id", "left_anti")


def append_history(
    scores: DataFrame, warehouse: Warehouse, prior_history: DataFrame | None = None
) -> None:
    """Append a record for each scored run not yet in the history. Fails if a file name or the timestamp is null."""
    existing = read_history(warehouse, prior_history)
    records = filter_unrecorded_runs(scores, existing).select(
        "run_id",
        base_name("input_filename").alias("input_filename"),
        base_name("output_filename").alias("output_filename"),
        *SCORE_COLUMNS,
        format_iso_microseconds("created_at").alias("created_at"),
    )
    null_checks = {
        name: F.coalesce(name, F.raise_error(f"A history record needs its {name}."))
        for name in _REQUIRED_COLUMNS
    }
    validated = stage(records.withColumns(null_checks))
    warehouse.write(
        RUN_HISTORY,
        with_next_ids(validated, existing, "record_id", ["created_at", "run_id"]),
    )
