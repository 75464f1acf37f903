"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.llm.batches import (
    explode_indices,
    list_array,
    lengths_to_offsets,
    splitmix64,
    struct_array,
    make_text_udf,
)
from turnwire.llm.chain_crf import ChainCrf, fit_chain_crf
from turnwire.llm.documents import doc_id, sanitize_text
from turnwire.llm.line_features import (
    FEATURES,
    extract_line_features,
    add_neighbour_features,
)

QUALITY_THRESHOLD = 0.7
# Prior probability that a line is good.
_PRIOR = 0.9
_QUALITY_SCHEMA = "score double, lines array<struct<line_no: bigint, n_chars: bigint, p_good: double, good: boolean>>"


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_lines: int = 32,
    ridge: float = 0.3,
) -> ChainCrf:
    """Fit the quality model from ``labels``, where ``quality`` is 1 for a good ``doc_id`` and 0 for a bad one.

    Training uses a hash-based sample of at most ``max_documents`` labelled documents and at most ``max_lines``
    consecutive lines from each. Only their features, not their texts, are collected to the driver. Lines inherit their
    document's label, and documents are concatenated in pairs so that the model also sees transitions between good and
    bad text.

    Null or conflicting labels, labels with no matching document and blank documents are ignored. With no training data,
    the model scores every line 0.9 and so rejects only blank documents.
    """
    valid_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(documents.select(doc_id()), "doc_id", "left_semi")
    )
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id")).limit(
        max_documents
    )
    line_features_udf = make_text_udf(
        lambda texts: _sample_line_features(texts, max_lines), "array<double>"
    )
    sample = (
        documents.select(doc_id(), "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select(
            F.xxhash64("doc_id", "text").alias("draw"),
            "label",
            line_features_udf(sanitize_text()).alias("lines"),
        )
        .orderBy("draw")
        .limit(max_documents)
        .toArrow()
    )
    feature_lists = sample["lines"].combine_chunks()
    line_counts = feature_lists.value_lengths().to_numpy() // len(FEATURES)
    features = feature_lists.flatten().to_numpy().reshape(-1, len(FEATURES))
    chain_offsets = np.append(lengths_to_offsets(line_counts)[::2], len(features))
    line_labels = np.repeat(sample["label"].to_numpy(), line_counts)
    return fit_chain_crf(
        add_neighbour_features(features, chain_offsets),
        line_labels,
        chain_offsets,
        math.log(_PRIOR / (1 - _PRIOR)),
        ridge,
    )


def score_quality(documents: DataFrame, model: ChainCrf) -> DataFrame:
    """Return ``doc_id``, ``score`` and the labelled ``lines`` for each document, without a shuffle.

    The score is the length-weighted mean probability that a line is good. Blank lines are ignored, and a null or blank
    text scores 0.
    """
    return documents.select(doc_id(), _quality_column(model).alias("quality")).select(
        "doc_id", "quality.*"
    )


def drop_low_quality(
    documents: DataFrame, model: ChainCrf, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns."""
    return documents.filter(_quality_column(model)["score"] >= threshold)


def _quality_column(model: ChainCrf) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        p_good = model.marginals(
            add_neighbour_features(lines.features, lines.offsets), lines.offsets
        )
        text_idx, _ = explode_indices(np.diff(lines.offsets))
        good_chars, total_chars = (
            np.bincount(text_idx, weights, len(texts))
            for weights in (p_good * lines.chars, lines.chars)
        )
        line_predictions = struct_array(
            line_no=lines.numbers, n_chars=lines.chars, p_good=p_good, good=p_good > 0.5
        )
        return struct_array(
            score=good_chars / np.maximum(total_chars, 1),
            lines=list_array(lines.offsets, line_predictions),
        )

    return make_text_udf(score_batch, _QUALITY_SCHEMA)(sanitize_text())


def _sample_line_features(texts: pa.Array, max_lines: int) -> pa.Array:
    """Return the features of up to ``max_lines`` consecutive lines per text, starting at a pseudorandom line."""
    lines = extract_line_features(texts)
    line_counts = np.diff(lines.offsets)
    char_counts = np.diff(lengths_to_offsets(lines.chars)[lines.offsets])
    sample_sizes = np.minimum(line_counts, max_lines)
    sample_starts = lines.offsets[:-1] + splitmix64(char_counts).astype(np.uint32) % (
        line_counts - sample_sizes + 1
    )
    text_idx, line_idx = explode_indices(sample_sizes)
    return list_array(
        len(FEATURES) * lengths_to_offsets(sample_sizes),
        lines.features[sample_starts[text_idx] + line_idx].ravel(),
    )
