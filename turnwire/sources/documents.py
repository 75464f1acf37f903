"""Read issued reports from extracted page text or raw document files."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IS_READABLE = "error_message IS NULL AND page_texts IS NOT NULL"


def build_document_texts(documents_df: DataFrame) -> DataFrame:
    """Concatenate each document's pages with no separator. Failed extractions get an error ``message``, but no text."""
    return documents_df.selectExpr(
        "run_id",
        "file_name",
        "created_at",
        f"if({IS_READABLE}, 'ok', 'error') AS status",
        f"CASE WHEN {IS_READABLE} THEN size(page_texts) END AS page_count",
        f"CASE WHEN {IS_READABLE} THEN array_join(page_texts, '') END AS document_text",
        f"CASE WHEN NOT ({IS_READABLE}) THEN coalesce(error_message, 'no pages') END AS message",
    )


def get_readable_texts(documents_df: DataFrame) -> DataFrame:
    """Return the ``text`` of every readable document."""
    texts_df = build_document_texts(documents_df.filter(IS_READABLE))
    return texts_df.selectExpr(
        "run_id", "file_name", "created_at", "document_text AS text"
    )


def decode_documents(
    files_df: DataFrame, decode_pages: Callable[[bytes], Iterable[str | None]]
) -> DataFrame:
    """Convert ``stored_files`` rows to the ``report_documents`` schema, using the file ID as ``run_id``.

    ``decode_pages`` is a caller-supplied parser for the file format. Any exception it raises is recorded in that
    file's ``error_message``.
    """
    result_type = pa.struct(
        [("page_texts", pa.list_(pa.string())), ("error_message", pa.string())]
    )

    def decode_file(content: bytes) -> dict:
        try:
            return {"page_texts": list(decode_pages(content))}
        except Exception as error:
            return {"error_message": f"{type(error).__name__}: {error}"}

    @F.arrow_udf("page_texts array<string>, error_message string")
    def decode_files(contents: pa.Array) -> pa.Array:
        return pa.array(
            [decode_file(content) for content in contents.to_pylist()], result_type
        )

    decoded_df = files_df.withColumn("decoded", decode_files("file_bytes"))
    return decoded_df.selectExpr(
        "file_id AS run_id", "file_name", "modified_at AS created_at", "decoded.*"
    )
