"""Batch and streaming readers for the input tables, using their declared schemas."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from turnwire.execution import repartition_small_scan
from turnwire.schemas import INPUT_TABLES
from turnwire.sinks.catalog import SIGNAL_ROWS, SIGNAL_RUNS
from turnwire.sinks.warehouse import Warehouse
from turnwire.sources.lexicon import Lexicon
from turnwire.sources.settings import Settings, read_settings

_WAREHOUSE_TABLES = {table.name: table for table in (SIGNAL_RUNS, SIGNAL_ROWS)}


class InputTables:
    """Reader for input tables stored in a folder as ``<name>.parquet`` files or directories.

    If ``folder`` is a pair of paths, batch reads of signal runs and signal rows use the second path, a warehouse
    populated by a workbook job.
    """

    def __init__(self, spark: SparkSession, folder: str | Sequence[str]):
        folder, warehouse_path = (
            folder if isinstance(folder, (tuple, list)) else (folder, None)
        )
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._loaded = Warehouse(spark, warehouse_path) if warehouse_path else None

    def read(self, name: str) -> DataFrame:
        if self._loaded and name in _WAREHOUSE_TABLES:
            return self._loaded.read(_WAREHOUSE_TABLES[name])
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read_spread(self, name: str, partition_key: str | None = None) -> DataFrame:
        """Read a table for expensive per-row processing, repartitioning it across all cores if it is small.

        ``partition_key`` defaults to the table's first column, its ID.
        """
        df = self.read(name)
        return repartition_small_scan(df, partition_key or df.columns[0])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of incoming files."""
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.read("word_lists"))

    @cached_property
    def settings(self) -> Settings:
        return read_settings(self.read("config_files"))
