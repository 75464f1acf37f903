"""Read file system directories into DataFrames that match the input table schemas."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwire.execution import to_arrow_uri, stage
from turnwire.functions.text import base_name

IS_PENDING_WORKBOOK = "folder = 'uploads' AND endswith(file_name, '.xlsx')"

_BYTES_PER_TASK = 32 << 20


def read_folder(
    spark: SparkSession, path: str, desk: str = "default", folder: str = "uploads"
) -> DataFrame:
    """Read a directory (non-recursively) or a single file at ``path`` into the ``stored_files`` schema.

    ``file_id`` is a hash of the path, modification time and size, so an overwritten file counts as a new input. File
    contents are read only by queries that use them. Spark's built-in file source skips empty files and names starting
    with ``.`` or ``_``, so the executors list and read the files with PyArrow instead.
    """
    uri = to_arrow_uri(spark, path)

    def list_files(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        root_info = file_system.get_file_info(root)
        entries = (
            [root_info]
            if root_info.is_file
            else file_system.get_file_info(FileSelector(root))
        )
        if files := [
            (entry.path, entry.mtime_ns // 1_000_000, entry.size)
            for entry in entries
            if entry.is_file
        ]:
            yield pa.record_batch(list(zip(*files)), ["path", "millis", "length"])

    @F.arrow_udf("binary")
    def read_files(paths: pa.Array) -> pa.Array:
        file_system, _ = FileSystem.from_uri(uri)
        return pa.array(
            [
                _read_file_bytes(file_system, file_path)
                for file_path in paths.to_pylist()
            ],
            pa.binary(),
        )

    listing_df = stage(
        spark.range(0, 1, 1, 1).mapInArrow(
            list_files, "path string, millis bigint, length bigint"
        )
    )
    total_bytes = listing_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    return listing_df.repartition(num_partitions, "path").select(
        F.xxhash64("path", "millis", "length").alias("file_id"),
        F.lit(desk).alias("desk"),
        F.lit(folder).alias("folder"),
        base_name("path").alias("file_name"),
        F.expr("cast(timestamp_millis(millis) AS timestamp_ntz) AS modified_at"),
        read_files("path").alias("file_bytes"),
    )


def _read_file_bytes(file_system: FileSystem, path: str) -> bytes:
    with file_system.open_input_stream(path, compression=None) as file:
        return file.read()


def filter_pending_workbooks(files_df: DataFrame) -> DataFrame:
    """Return the ``.xlsx`` files in the upload folders."""
    return files_df.filter(IS_PENDING_WORKBOOK)
