"""Export digests and reports as human-readable text files."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.execution import to_arrow_uri


def export_text_files(
    df: DataFrame,
    name_col: str,
    text: Column,
    output_dir: str,
    order_by: Sequence[str] = (),
) -> int:
    """Write each run's ``text`` as UTF-8 to ``<output_dir>/<run_date>/<run_id>/<name>`` and return the file count.

    The file name comes from ``name_col``. If ``order_by`` is given, a run's text may span multiple rows, which are
    streamed to its file in that order. Files are written by the executors, so ``output_dir`` must be on a shared file
    system that PyArrow supports.
    """
    uri = to_arrow_uri(df.sparkSession, output_dir)

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for (run_id, run_date, file_name), chunks in groupby(
            rows, itemgetter("run_id", "run_date", "name")
        ):
            file_system.create_dir(f"{root}/{run_date}/{run_id}")
            with file_system.open_output_stream(
                f"{root}/{run_date}/{run_id}/{file_name}", buffer_size=1 << 16
            ) as file:
                file.writelines(chunk["text"].encode("utf-8") for chunk in chunks)
            yield pa.record_batch({"run_id": [run_id]})

    if order_by:
        df = df.repartition("run_id").sortWithinPartitions("run_id", *order_by)
    files_df = df.select(
        "run_id", "run_date", F.col(name_col).alias("name"), text.alias("text")
    )
    return files_df.mapInArrow(write_files, "run_id bigint").count()
