"""Tests that Python worker memory stays bounded when a task has many large rows. All mail and prompts are synthetic."""

import io
import tracemalloc
import zipfile
from collections.abc import Iterable, Iterator
from inspect import isgeneratorfunction

import pyarrow as pa
import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.support.builders import (
    RawCell,
    build_email,
    raw,
    build_shared_strings_xml,
    table,
    word_lists,
    build_workbook,
    write_tables,
)
from tests.support.compare import rows
from turnwire.operators.scoring import with_stems
from turnwire.queries import jobs, streams
from turnwire.services.calling import Pace, RetryPolicy, call_service
from turnwire.sinks.catalog import SIGNAL_ROWS
from turnwire.sources.lexicon import Lexicon
from turnwire.sources.mail import classify_messages
from turnwire.sources.workbooks import _iter_file_rows, read_sheets
from turnwire.sources.xlsx import iter_sheet_rows

MB = 1 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
LONG_NOTE = "word " * 6000


class MaxAccumulatorParam(AccumulatorParam):
    def zero(self, value: int) -> int:
        return 0

    def addInPlace(self, first: int, second: int) -> int:
        return max(first, second)


@pytest.fixture
def session(spark):
    """Return a new session, isolated from configuration set by earlier tests."""
    return spark.newSession()


@pytest.fixture
def largest_batch(spark, monkeypatch):
    """Track the size in bytes of the largest input batch passed to any Arrow UDF or ``mapInArrow`` function."""
    max_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    arrow_udf = F.arrow_udf
    map_in_arrow = DataFrame.mapInArrow

    def record_size(batch):
        max_bytes.add(batch.nbytes)
        return batch

    def patched_arrow_udf(return_type):
        def decorator(func):
            def scalar_wrapper(values: pa.Array) -> pa.Array:
                return func(record_size(values))

            def iterator_wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
                return func(map(record_size, batches))

            return arrow_udf(
                iterator_wrapper if isgeneratorfunction(func) else scalar_wrapper,
                return_type,
            )

        return decorator

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(record_size, batches)), schema)

    monkeypatch.setattr(F, "arrow_udf", patched_arrow_udf)
    monkeypatch.setattr(DataFrame, "mapInArrow", patched_map_in_arrow)
    return max_bytes


@pytest.fixture
def largest_result(spark, monkeypatch):
    """Track the size in bytes of the largest output batch yielded by any ``mapInArrow`` function."""
    max_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    map_in_arrow = DataFrame.mapInArrow

    def patched_map_in_arrow(df, func, schema):
        def wrapper(batches):
            for batch in func(batches):
                max_bytes.add(batch.nbytes)
                yield batch

        return map_in_arrow(df, wrapper, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", patched_map_in_arrow)
    return max_bytes


def compress_content(content: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source_zip, zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as target_zip:
        for name in source_zip.namelist():
            target_zip.writestr(name, source_zip.read(name))
    return buffer.getvalue()


def build_padded_workbook(size: int) -> bytes:
    return build_workbook(["Symbol"], ["ACM"], extra_parts={"padding": "x" * size})


def build_message_rows(count: int, content: bytes) -> list[dict]:
    message = raw(build_email("DOW30", ("signals.xlsx", content)))
    return [
        {"message_id": str(message_id), "raw_message": message}
        for message_id in range(count)
    ]


def test_mail_parsing_input_batches_are_bounded(session, largest_batch):
    content = build_padded_workbook(MB // 4)
    classified_df = classify_messages(
        table(session, "mail_messages", build_message_rows(40, content)).repartition(1)
    )
    assert (
        rows(classified_df, "status", "size_bytes") == [("accepted", len(content))] * 40
    )
    assert 0 < largest_batch.value < 3 * MB


def test_message_larger_than_batch_limit_is_not_truncated(session):
    content = build_padded_workbook(5 * MB)
    assert (
        classify_messages(
            table(session, "mail_messages", build_message_rows(1, content))
        )
        .first()
        .file_bytes
        == content
    )


def test_service_call_input_batches_are_bounded(session, largest_batch):
    requests_df = session.range(40).selectExpr(
        "id", f"repeat('x', {MB // 4}) AS prompt"
    )
    replies_df = call_service(
        requests_df,
        ["id"],
        lambda prompt: str(len(prompt)),
        Pace(tasks=1),
        RetryPolicy(),
    )
    assert rows(replies_df, "id", "reply") == [
        (request_id, str(MB // 4)) for request_id in range(40)
    ]
    assert 0 < largest_batch.value < 3 * MB


def test_stemming_input_batches_are_bounded(session, largest_batch):
    word_count = MB // 32
    texts_df = session.range(0, 40, 1, 1).selectExpr(
        f"repeat('markets ', {word_count}) AS text"
    )
    stemmed_df = with_stems(
        texts_df, Lexicon(table(session, "word_lists", word_lists()))
    )
    assert (
        rows(stemmed_df, "stemmed_text") == [(" ".join(["market"] * word_count),)] * 40
    )
    assert 0 < largest_batch.value < 3 * MB


def test_user_configured_batch_size_is_preserved(session):
    session.conf.set(BATCH_BYTES_CONF, "16m")
    classify_messages(table(session, "mail_messages", []))
    assert session.conf.get(BATCH_BYTES_CONF) == "16m"


def test_workbook_parsing_input_batches_are_bounded(session, largest_batch):
    files = [
        {"file_id": file_id, "file_bytes": build_padded_workbook(MB // 4)}
        for file_id in range(40)
    ]
    sheets_df = read_sheets(table(session, "stored_files", files).repartition(1))
    assert rows(sheets_df, "file_id", "row_no") == [
        (file_id, row_no) for file_id in range(40) for row_no in (1, 2)
    ]
    assert 0 < largest_batch.value < 3 * MB


def test_mail_stream_input_batches_are_bounded_for_backlog(
    session, largest_batch, tmp_path
):
    folder = write_tables(
        tmp_path, mail_messages=build_message_rows(80, build_padded_workbook(MB // 4))
    )
    assert (
        rows(streams.stream_mailbox_once(session, folder), "status", "selected_rows")
        == [("completed", 1)] * 80
    )
    assert 0 < largest_batch.value < 3 * MB


@pytest.mark.parametrize(
    ("header", "cell"),
    [("Note", LONG_NOTE), (LONG_NOTE, "none")],
    ids=["cell", "header"],
)
def test_output_batches_are_bounded_for_small_files_with_long_strings(
    session, largest_result, header, cell
):
    content = compress_content(
        build_workbook(["Symbol", header], *[["ACM", cell]] * 30)
    )
    files = [{"file_id": file_id, "file_bytes": content} for file_id in range(10)]
    sheets_df = read_sheets(
        table(session, "stored_files", files).repartition(1)
    ).filter("row_no > 1")
    untruncated_df = sheets_df.filter(
        (F.col("headers")[1] == header) & (F.col("cells")[1] == cell)
    )
    assert rows(untruncated_df, "file_id", "row_no") == [
        (file_id, row_no) for file_id in range(10) for row_no in range(2, 32)
    ]
    assert 0 < largest_result.value < 3 * MB


def test_output_batches_are_bounded_for_wide_sparse_rows(session, largest_result):
    rows_xml = "".join(
        f'<row r="{row_no}"><c r="XFD{row_no}"><v>1</v></c></row>'
        for row_no in range(1, 51)
    )
    namespace = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    sheet_xml = (
        f'<worksheet xmlns="{namespace}"><sheetData>{rows_xml}</sheetData></worksheet>'
    )
    files = [
        {
            "file_id": 1,
            "file_bytes": build_workbook(
                extra_parts={"xl/worksheets/sheet2.xml": sheet_xml}
            ),
        }
    ]
    sheets_df = read_sheets(table(session, "stored_files", files)).withColumn(
        "width", F.size("cells")
    )
    assert rows(sheets_df, "row_no", "width") == [
        (row_no, 16_384) for row_no in range(1, 51)
    ]
    assert 0 < largest_result.value < 3 * MB


def test_rule_job_output_batches_are_bounded_for_long_notes(
    session, largest_result, tmp_path
):
    content = compress_content(
        build_workbook(["Symbol", "Note"], *[["ACM", LONG_NOTE]] * 150)
    )
    uploads = [{"file_id": 1, "file_bytes": content}]
    folder = write_tables(
        tmp_path,
        stored_files=uploads,
        mail_messages=build_message_rows(1, content),
        word_lists=word_lists(),
    )
    outcomes_df = jobs.workbooks_to_rule_reports(session, folder)
    expected = [("mail", "completed", 150), ("upload", "completed", 150)]
    assert rows(outcomes_df, "origin", "status", "loaded_rows") == expected
    assert 0 < largest_result.value < 3 * MB


def build_shared_strings_workbook(strings: list[str], indices: Iterable[int]) -> bytes:
    """Build a workbook with a shared strings table and a symbol column that references it at the given indices."""
    shared_strings_xml = build_shared_strings_xml(
        "".join(f"<si><t>{text}</t></si>" for text in strings)
    )
    cells = [[RawCell(f't="s"><v>{index}</v>')] for index in indices]
    return compress_content(
        build_workbook(
            ["Symbol"], *cells, extra_parts={"xl/sharedStrings.xml": shared_strings_xml}
        )
    )


def measure_peak_read_memory(content: bytes, expected_symbols: list[str]) -> int:
    """Parse a workbook, assert that it has the expected symbols, and return peak Python memory usage in bytes."""
    expected = enumerate(["Symbol", *expected_symbols], 1)
    tracemalloc.start()
    try:
        for row, (row_no, symbol) in zip(
            iter_sheet_rows(content), expected, strict=True
        ):
            assert row == (row_no, ["text"], [symbol])
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("count", "text"),
    [(100_000, "Société 株 📈"), (500, LONG_NOTE)],
    ids=["many", "long"],
)
def test_shared_strings_are_not_fully_loaded_into_memory(count, text):
    strings = [f"{text} {index}" for index in range(count)]
    indices = [*range(count - 1, 0, -97), 0, count - 1]
    assert (
        measure_peak_read_memory(
            build_shared_strings_workbook(strings, indices),
            [strings[index] for index in indices],
        )
        < 3 * MB
    )


def test_long_sheet_rows_are_released_after_reading():
    content = compress_content(build_workbook(["Symbol"], *[["ACM"]] * 60_000))
    assert measure_peak_read_memory(content, ["ACM"] * 60_000) < 3 * MB


def test_temp_storage_error_is_raised_instead_of_rejecting_workbook(
    monkeypatch, tmp_path
):
    content = build_shared_strings_workbook([LONG_NOTE] * 50, [0])
    with monkeypatch.context() as patch, pytest.raises(FileNotFoundError):
        patch.setattr("tempfile.tempdir", str(tmp_path / "absent"))
        list(_iter_file_rows(pa.scalar(1), pa.scalar(content)))


def test_rule_job_loads_workbooks_with_many_shared_strings(
    session, warehouse, tmp_path
):
    strings = ["", *(f"Société 株 {index}" for index in range(1, 150_000))]
    content = build_shared_strings_workbook(strings, [149_999, 0, 1])
    uploads = [{"file_id": 1, "file_bytes": content}]
    folder = write_tables(
        tmp_path, stored_files=uploads, mail_messages=build_message_rows(1, content)
    )
    outcomes_df = jobs.workbooks_to_rule_reports(session, folder, warehouse.folder)
    assert rows(outcomes_df, "origin", "status") == [
        ("mail", "completed"),
        ("upload", "completed"),
    ]
    expected = [
        (run_id, *row)
        for run_id in (1, 2)
        for row in [(2, strings[-1]), (4, strings[1])]
    ]
    assert rows(warehouse.read(SIGNAL_ROWS), "run_id", "row_no", "symbol") == expected
