"""Turn a raw corpus into packed training sequences: quality filter, exact and near deduplication, mixing and packing.

Each stage takes the session, the previous stage's output and the data directory. All but the last return input rows
unchanged, including any extra columns. Null text is treated as empty, rows with a null or duplicate id are processed
like any other document, and an empty input produces an empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from turnwire.execution import get_shared_dir, repartition_small_scan
from turnwire.llm import exact_dedup, jaccard_join, mixing, quality, queries


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the labels in ``sf_dir``, including null and blank texts."""
    return quality.drop_low_quality(
        repartition_small_scan(docs, "doc_id"), queries.fit_quality_model(spark, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the row with the largest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (word 5-gram Jaccard similarity >= 0.8)."""
    return jaccard_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the mix schedule. Null counts as its own source."""
    return mixing.materialize_mix(docs, queries.build_mix_schedule(docs)).select(
        "document.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence. Upsampled documents are packed once per occurrence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's result.

    Each stage is written as Parquet to ``output/<stage name>`` and read back. ``output`` defaults to a new shared directory.
    """
    output = output or f"{get_shared_dir(spark)}/turnwire-{uuid.uuid4().hex}"
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output}/{name}")
    return docs
