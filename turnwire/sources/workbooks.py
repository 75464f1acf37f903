"""Parse signal workbooks into typed rows in parallel. Header mapping, casting and validation run in Spark SQL."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnwire.execution import PYTHON_BATCH_BYTES, limit_arrow_batch_size, stage
from turnwire.functions.dates import serial_timestamp, signal_timestamp
from turnwire.functions.numbers import finite
from turnwire.schemas import HEADER_ALIASES, SHEET_COLUMNS, SheetColumn
from turnwire.sources.xlsx import iter_sheet_rows

_SHEET_FIELDS = "row_no int, headers array<string>, kinds array<string>, cells array<string>, error string"
_ROWS_PER_BATCH = 4096
# Approximate per-cell overhead in a batch, excluding the cell's text. Also applies to empty cells.
_CELL_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class DecodedWorkbooks:
    """Per-file validation results and signal rows from decoded workbooks.

    ``files`` has one row per file: the input columns except ``file_bytes``, plus ``headers``, ``loaded_rows`` and, for
    rejected files, a ``reason`` (``unreadable`` or ``bad_date``) and ``detail``. ``signals`` has the data rows of the
    accepted files.
    """

    files: DataFrame
    signals: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.files.where("reason IS NULL")

    @property
    def rejected(self) -> DataFrame:
        return self.files.where("reason IS NOT NULL")


def read_sheets(files: DataFrame) -> DataFrame:
    """Return the non-empty rows of each file's first sheet, with the sheet headers, cell types and cell values.

    A parse failure adds a row with ``error`` set and a null ``row_no``. Other files are unaffected.
    """
    files = files.select("file_id", "file_bytes")
    schema = StructType([files.schema["file_id"], *StructType.fromDDL(_SHEET_FIELDS)])
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in zip(*batch.columns)
            for row in _iter_file_rows(*file)
        )
        for chunk in _chunk_rows(rows):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return limit_arrow_batch_size(files).mapInArrow(parse_batches, schema)


def _chunk_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group parsed rows into chunks of up to roughly ``PYTHON_BATCH_BYTES``.

    Size is estimated from the rows because compressed file size does not predict parsed size.
    """
    chunk, chunk_bytes = [], 0
    for row in rows:
        _, _, headers, _, cells, error = row
        texts = [error] if error else headers + cells
        chunk.append(row)
        chunk_bytes += _CELL_OVERHEAD_BYTES * len(texts) + sum(
            map(len, filter(None, texts))
        )
        if chunk_bytes >= PYTHON_BATCH_BYTES or len(chunk) == _ROWS_PER_BATCH:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _iter_file_rows(file_id: pa.Scalar, content: pa.Scalar) -> Iterator[tuple]:
    file_key, headers = file_id.as_py(), []
    try:
        for row_no, cell_types, cells in iter_sheet_rows(content.as_py()):
            if row_no == 1:
                headers = cells
            yield file_key, row_no, headers, cell_types, cells, None
    except MemoryError:
        raise
    except Exception as error:
        # A failed system call (e.g. disk full) does not mean the file is corrupt, so re-raise it.
        if isinstance(error, OSError) and error.errno:
            raise
        # Corruption can surface as a zip, deflate or XML error, or as any missing part or attribute.
        yield file_key, None, None, None, None, f"{type(error).__name__}: {error}"


def read_workbooks(files: DataFrame) -> DecodedWorkbooks:
    """Decode workbooks from a DataFrame with ``file_id`` and ``file_bytes`` columns.

    The entire file is rejected if it is unreadable or contains an invalid date.
    """
    rows = stage(_build_typed_rows(read_sheets(files)))
    validation_results = rows.groupBy("file_id").agg(
        F.expr("any_value(headers, true) AS headers"),
        F.expr("count_if(row_no > 1) AS data_rows"),
        F.expr(
            "CASE WHEN count(error) > 0 THEN 'unreadable' WHEN any(bad_date) THEN 'bad_date' END AS reason"
        ),
        F.expr(
            "coalesce(min(error), 'invalid date in row ' || min(row_no) FILTER (WHERE bad_date)) AS detail"
        ),
    )
    file_statuses = stage(
        files.drop("file_bytes")
        .join(validation_results, "file_id", "left")
        .withColumn("headers", F.expr("coalesce(array_compact(headers), array())"))
        .withColumn(
            "loaded_rows",
            F.expr("CASE WHEN reason IS NULL THEN coalesce(data_rows, 0) END"),
        )
        .drop("data_rows")
    )
    signals = rows.where("row_no > 1").join(
        file_statuses.where("reason IS NOT NULL"), "file_id", "left_anti"
    )
    return DecodedWorkbooks(file_statuses, signals.drop("headers", "error", "bad_date"))


def _build_typed_rows(sheets: DataFrame) -> DataFrame:
    indexed = sheets.withColumns(
        {
            f"{column.name}_at": _find_column_index(column.header)
            for column in SHEET_COLUMNS
        }
    )
    typed = indexed.select(
        "file_id",
        "row_no",
        *[_cast_cell(column).alias(column.name) for column in SHEET_COLUMNS],
        F.expr("row_no > 1 AND get(kinds, reversal_date_at) != 'error' AS has_date"),
        F.expr("CASE WHEN row_no = 1 THEN headers END AS headers"),
        "error",
    )
    return typed.withColumn(
        "bad_date", F.expr("has_date AND reversal_date IS NULL")
    ).drop("has_date")


def _find_column_index(header: str) -> Column:
    """Return the zero-based index of the first column named ``header``, falling back to its alias, then to null."""
    names = [header, HEADER_ALIASES[header]] if header in HEADER_ALIASES else [header]
    return F.coalesce(
        *[
            F.expr(f"int(nullif(array_position(headers, '{name}'), 0)) - 1")
            for name in names
        ]
    )


def _cast_cell(column: SheetColumn) -> Column:
    cell_type = f"get(kinds, {column.name}_at)"
    value = f"get(cells, {column.name}_at)"
    number = f"CASE WHEN {cell_type} IN ('number', 'date') THEN try_cast({value} AS double) END"
    if column.type == "string":
        return F.expr(f"CASE WHEN {cell_type} != 'error' THEN {value} END")
    if column.type == "timestamp_ntz":
        return F.when(
            F.expr(f"{cell_type} = 'text'"), signal_timestamp(value)
        ).otherwise(serial_timestamp(number))
    return finite(number).try_cast(column.type)
