"""Decode messages from polled mailboxes and extract their signal workbook attachments."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from turnwire.execution import (
    with_column_evaluated_once,
    limit_arrow_batch_size,
    deduplicate_by_key,
)
from turnwire.functions.text import WORD_CHARACTER
from turnwire.sources.mime import parse_message

SUBJECT_TERM = "DOW30"
# A message is undecodable if it is not valid base64url, and unparsable if MIME parsing fails, for example because its
# parts are nested about a thousand levels deep.
IS_UNUSABLE = "status IN ('undecodable', 'unparsable')"
WORKBOOK_MIME_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"

_MESSAGE_FIELDS = """subject string, parts array<
    struct<part_no: int, content_type: string, file_name: string, size_bytes: bigint, file_bytes: binary>>"""


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Return one row per message with ``subject`` and ``parts``. Rows matching `IS_UNUSABLE` keep ``raw_message``."""
    decoded_df = _with_decoded_content(messages_df).withColumn(
        "message", _parse_mime_content(F.col("content"))
    )
    return decoded_df.selectExpr(
        "message_id",
        "desk",
        "message.*",
        "CASE WHEN content IS NULL THEN 'undecodable' WHEN message IS NULL THEN 'unparsable' ELSE 'ok' END AS status",
        "CASE WHEN message IS NULL THEN raw_message END AS raw_message",
    )


def explode_mime_parts(decoded_df: DataFrame) -> DataFrame:
    """Explode decoded messages into one row per MIME part, including container parts."""
    parts_df = decoded_df.select("message_id", "subject", F.inline("parts"))
    return parts_df.select(
        "message_id", "part_no", "subject", "content_type", "file_name", "size_bytes"
    )


def classify_messages(
    messages_df: DataFrame, subject_term: str = SUBJECT_TERM
) -> DataFrame:
    """Return one row per message with its ``status`` and, if ``accepted``, its first workbook attachment.

    The other statuses are ``already_read``, ``other_subject``, ``no_workbook`` and those matched by `IS_UNUSABLE`. The
    subject must contain ``subject_term`` as a whole word (case-insensitive). Only unread messages are parsed.
    """
    escaped_term = "".join(rf"\x{{{ord(character):x}}}" for character in subject_term)
    subject_match = F.col("message.subject").rlike(
        f"(?iu)(^|[^{WORD_CHARACTER}]){escaped_term}(?![{WORD_CHARACTER}])"
    )
    first_workbook = F.expr(
        f"""get(filter(
        message.parts, part -> part.content_type = '{WORKBOOK_MIME_TYPE}' AND endswith(part.file_name, '.xlsx')), 0)"""
    )
    status = F.expr("""CASE
        WHEN content IS NULL THEN 'undecodable'
        WHEN NOT unread THEN 'already_read'
        WHEN message IS NULL THEN 'unparsable'
        WHEN on_subject IS NOT TRUE THEN 'other_subject'
        WHEN workbook IS NULL THEN 'no_workbook'
        ELSE 'accepted' END""")
    return (
        _with_decoded_content(messages_df)
        .withColumn("unread", F.expr("array_contains(label_ids, 'UNREAD') IS TRUE"))
        .withColumn(
            "message",
            _parse_mime_content(
                F.expr("CASE WHEN unread THEN content END"), WORKBOOK_MIME_TYPE
            ),
        )
        .withColumns(
            {
                "on_subject": subject_match,
                "workbook": F.when(subject_match, first_workbook),
            }
        )
        .withColumn("status", status)
        .selectExpr(
            "message_id",
            "desk",
            "received_at",
            "status",
            "workbook.part_no",
            "workbook.file_name",
            "workbook.size_bytes",
            "workbook.file_bytes",
            f"CASE WHEN {IS_UNUSABLE} THEN raw_message END AS raw_message",
        )
    )


def _with_decoded_content(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages and add ``content``, which is null unless ``raw_message`` is base64url (padded or not)."""
    content = F.expr(r"""
        CASE WHEN raw_message RLIKE r'\A[\w-]*+={0,2}\z'
            AND if(endswith(raw_message, '='), octet_length(raw_message) % 4 = 0, octet_length(raw_message) % 4 != 1)
        THEN unbase64(replace(replace(raw_message, '-', '+'), '_', '/')) END""")
    return limit_arrow_batch_size(
        with_column_evaluated_once(
            deduplicate_by_key(messages_df, "message_id"), "content", content
        )
    )


def _parse_mime_content(content: Column, payload_type: str | None = None) -> Column:
    message_schema = StructType.fromDDL(_MESSAGE_FIELDS)
    arrow_type = to_arrow_type(message_schema)

    @F.arrow_udf(message_schema)
    def parse_messages(contents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_message(message, payload_type) for message in contents.to_pylist()],
            arrow_type,
        )

    return parse_messages(content)
