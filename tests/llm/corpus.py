"""Small test corpora and helpers. All texts are synthetic."""

import struct
import zlib
from collections.abc import Iterable
from functools import cache
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from turnwire.llm.tokens import Vocabulary

SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.utf8(), "lang": pa.utf8(), "source": pa.utf8()}
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_key content head size score lines kept node item length offset weight position document".split()


def prose(
    draw: Random,
    words: int,
    syllables: str = "ka lo mi ten ru sha e ov an bri",
    line_words: int = 30,
) -> str:
    """Generate text from random words, one sentence per line."""
    random_words = [
        "".join(draw.choices(syllables.split(), k=draw.randint(1, 4)))
        for _ in range(words)
    ]
    lines = [
        " ".join(random_words[start : start + line_words])
        for start in range(0, words, line_words)
    ]
    return "\n".join(f"{line.capitalize()}." for line in lines)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, duplicate rows, and duplicate and extreme ids."""
    rng = Random(1)
    text = prose(rng, 60)
    long_text = prose(rng, 180_000)
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \n\t\r\n", "en", "a"),
        (4, text, "en", "b"),
        (4, text, "en", "b"),
        (4, prose(rng, 50), "en", None),
        (None, text.upper(), None, "b"),
        (None, prose(rng, 40), "en", ""),
        (None, None, None, None),
        (5, long_text, "en", "a"),
        (6, long_text + " end", "en", "a"),
        (-(2**63), "Étude \U0001f600 世界\x00 x", "fr", "é"),
        (2**63 - 1, "x" * 30_000, "en", "b"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with `SCHEMA`, padding short rows with nulls and adding extra columns with conflicting names."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = [
        *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `a.b`",
    ]
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def library(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(vocabulary: Vocabulary, text: str | None) -> list[int]:
    return [
        *library(vocabulary.definition)
        .encode(text or "", add_special_tokens=False)
        .ids,
        vocabulary.end_id,
    ]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
