"""Queries that run each operator with production parameters over a full table in a data directory."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwire.execution import get_shared_dir, repartition_small_scan
from turnwire.llm import exact_dedup, jaccard_join, language, mixing, packing, quality
from turnwire.llm.chain_crf import ChainCrf
from turnwire.llm.token_store import TokenStore, ids_crc32
from turnwire.llm.tokens import Vocabulary

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
SEQUENCE_TOKENS = 2048

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id,
             translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
      FROM documents)
WINDOW copies AS (PARTITION BY content)
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest ID in each group is marked as kept."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.find_exact_duplicates(documents, keep="largest").drop("row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix whose budget is the corpus size."""
    return mixing.sum_sampled_sizes(
        build_mix_schedule(
            read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document chunk."""
    return pack_documents(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    scored_df = quality.score_quality(
        _read_texts(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, then read it back and return a checksum of each document's token IDs.

    ``output_dir`` defaults to a new subdirectory of the shared directory.
    """
    store = TokenStore(
        spark, output_dir or f"{get_shared_dir(spark)}/turnwire-{uuid.uuid4().hex}"
    )
    store.write(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load("word_bpe_49k.json", end_id=2),
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return jaccard_join.jaccard_join(_read_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language count with a model trained without the held-out documents."""
    model = language.fit_languages(
        read_table(spark, data_dir, "documents").filter(~_is_held_out())
    )
    return language.identify_languages(_read_texts(spark, data_dir), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("mixture").alias("n_languages"),
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Fit the quality model on the labels in ``data_dir``, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def build_mix_schedule(documents: DataFrame) -> DataFrame:
    """Schedule a mix with the total word count as its budget, round-robin `SOURCE_WEIGHTS` and at most three epochs."""
    return mixing.build_schedule(
        documents, mixing.round_robin_weights(SOURCE_WEIGHTS), max_epochs=3
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Chunk documents and return each chunk's placement in sequences of `SEQUENCE_TOKENS` byte-level BPE tokens."""
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    return packing.pack_sequences(
        packing.chunk_documents(documents, vocabulary, SEQUENCE_TOKENS, with_ids=False),
        SEQUENCE_TOKENS,
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _is_held_out() -> Column:
    """Return a predicate for the held-out set, a deterministic 25% of document IDs excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
