"""Helpers for late materialisation: operate on narrow keyed rows, then join the full documents back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_TYPE = "struct<doc_id: bigint, checksum: bigint>"


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def row_key(documents: DataFrame) -> Column:
    """Build a non-null key that distinguishes rows with duplicate or null ids. Only fully identical rows share it."""
    other_columns = [
        "`" + name.replace("`", "``") + "`"
        for name in documents.columns
        if name != "text"
    ]
    return F.struct(
        doc_id(),
        F.xxhash64("text", F.to_json(F.struct(*other_columns))).alias("checksum"),
    ).alias("row_key")


def join_documents(keys: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``keys`` to ``documents`` on ``row_key``, adding the matching row as the struct column ``document``."""
    # Join keys whose types differ even in nullability get an implicit cast, which would shuffle the texts twice.
    keyed_df = documents.select(
        row_key(documents).cast(ROW_KEY_TYPE).alias("row_key"),
        F.struct("*").alias("document"),
    )
    return keys.join(keyed_df.dropDuplicates(["row_key"]).hint("merge"), "row_key")
