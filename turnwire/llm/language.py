"""Language identification using a mixture model, based on Lui, Lau and Baldwin (2014).

Each language is modelled as a distribution over hashed byte 4-grams, and each text as a sequence of short monolingual
segments. Expectation-maximisation (EM) estimates the language proportions. A language is added to a text's mixture only
if it improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.llm.batches import (
    byte_windows,
    explode_indices,
    list_array,
    lengths_to_offsets,
    iter_slices,
    struct_array,
    make_text_udf,
    get_utf8_buffers,
)
from turnwire.llm.documents import doc_id, sanitize_text

UNDETERMINED = "und"
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_BYTES = 4
_NGRAMS_PER_SEGMENT = 24
# Lower bound on a segment's relative likelihood, so that a name or a number does not make a text look multilingual.
_PROBABILITY_FLOOR = 1e-4
_EM_STEPS = 8
_LETTERS_ONLY = np.array(
    [byte if byte >= 128 or chr(byte).isalpha() else 32 for byte in range(256)],
    np.uint8,
)
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and a log-probability matrix with one row per language and one column per n-gram bucket."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_languages(
    documents: DataFrame, smoothing: float = 0.02, max_languages: int = 256
) -> LanguageModel:
    """Fit a model from the n-gram counts of each ``text`` labelled with a ``lang``.

    Only per-task counts are shuffled, never the texts. Each language's distribution is interpolated with the average
    distribution, which gets weight ``smoothing``. The model uses 0.5 MB per language regardless of corpus size. Rows
    with no language or no letters are ignored. Raises ValueError if there are more than ``max_languages`` languages.
    """
    labelled_df = documents.filter("lang IS NOT NULL").select(
        sanitize_text("lang").alias("lang"), sanitize_text().alias("text")
    )
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"The corpus has more than {max_languages} languages.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(int)
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for text_slice in iter_slices(texts):
                    counts_by_lang[lang.as_py()] += np.bincount(
                        _hash_ngrams(texts[text_slice])[0], minlength=_NUM_BUCKETS
                    )
        for lang, bucket_counts in counts_by_lang.items():
            nonzero_buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": languages.index(lang) * _NUM_BUCKETS + nonzero_buckets,
                    "count": bucket_counts[nonzero_buckets],
                }
            )

    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams, "cell bigint, count bigint"
    )
    cell_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[nonempty_rows] / counts[nonempty_rows].sum(
        axis=1, keepdims=True
    )
    background = (frequencies.sum(axis=0) + 1 / _NUM_BUCKETS) / (len(nonempty_rows) + 1)
    return LanguageModel(
        [languages[row] for row in nonempty_rows],
        np.log((1 - smoothing) * frequencies + smoothing * background),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``mixture`` for each document, without a shuffle.

    ``mixture`` lists the selected languages by descending share, and ``lang_pred`` is the first. Each additional
    language must improve the log-likelihood by more than ``penalty`` nats plus half the log of the segment count.
    ``score`` is the mean probability that an individual segment is in the predicted language, so it is low for mixed
    or ambiguous texts. If the text is null or has no letters, or the model has no languages, the prediction is ``und``
    with a score of 0.
    """
    identify_udf = make_text_udf(
        lambda texts: _identify_batch(texts, model, penalty), _PREDICTION_SCHEMA
    )
    return documents.select(
        doc_id(), identify_udf(sanitize_text()).alias("found")
    ).select("doc_id", "found.*")


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each n-gram and the per-text offsets.

    There is one n-gram per letter byte, spanning from one byte before it to two bytes after it.
    """
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts).cast(pa.utf8()), "  ", "")
    )
    data = _LETTERS_ONLY.take(data)
    starts = np.flatnonzero(data[1:] != 32)
    buckets = byte_windows(data, _NGRAM_BYTES)[starts] * np.uint32(
        0x9E3779B1
    ) >> np.uint32(32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(starts, offsets)


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    languages = pa.array([*model.languages, UNDETERMINED])
    is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(model.languages)
    shares, scores = np.zeros((2, len(texts), len(languages)))
    if is_scorable.any():
        likelihoods, segment_counts = _segment_likelihoods(
            texts.filter(is_scorable), model
        )
        shares[is_scorable, :-1] = _select_mixtures(
            likelihoods, segment_counts, penalty
        ).T
        scores[is_scorable, :-1] = _grouped_means(
            likelihoods / likelihoods.sum(axis=0), segment_counts
        ).T

    ranked_langs = np.argsort(-shares, axis=1, kind="stable")
    mixture_sizes = np.count_nonzero(shares, axis=1)
    top_lang_idx = np.where(is_scorable, ranked_langs[:, 0], len(model.languages))
    text_idx, rank = explode_indices(mixture_sizes)
    mixture = struct_array(
        lang=languages.take(ranked_langs[text_idx, rank]),
        share=shares[text_idx, ranked_langs[text_idx, rank]],
    )
    return struct_array(
        lang_pred=languages.take(top_lang_idx),
        score=scores[np.arange(len(texts)), top_lang_idx],
        mixture=list_array(lengths_to_offsets(mixture_sizes), mixture),
    )


def _segment_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's likelihood per language, relative to its best language, and the segment count per text."""
    buckets, offsets = _hash_ngrams(texts)
    ngram_counts = np.diff(offsets)
    segment_counts = -(-ngram_counts // _NGRAMS_PER_SEGMENT)
    text_idx, segment_idx = explode_indices(segment_counts)
    starts = (
        offsets[text_idx]
        + segment_idx * ngram_counts[text_idx] // segment_counts[text_idx]
    )
    log_likelihoods = np.array(
        [np.add.reduceat(row.take(buckets), starts) for row in model.log_probabilities],
        np.float64,
    )
    # Divide by the n-gram length because overlapping n-grams count each byte several times.
    return (
        np.maximum(
            np.exp((log_likelihoods - log_likelihoods.max(axis=0)) / _NGRAM_BYTES),
            _PROBABILITY_FLOOR,
        ),
        segment_counts,
    )


def _select_mixtures(
    likelihoods: np.ndarray, segment_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's language shares, using greedy forward selection.

    Languages are ranked by a fit over all of them, then added in order while the log-likelihood gain exceeds the penalty.
    """
    shares = np.zeros((len(likelihoods), len(segment_counts)))
    full_fit_shares, _ = _fit_mixtures(likelihoods, segment_counts, shares == 0)
    best_log_likelihood = np.full(len(segment_counts), -np.inf)
    active_idx = np.arange(len(segment_counts))
    for candidates in np.argsort(-full_fit_shares, axis=0, kind="stable"):
        allowed = shares[:, active_idx] > 0
        allowed[candidates[active_idx], np.arange(len(active_idx))] = True
        trial_shares, log_likelihood = _fit_mixtures(
            likelihoods, segment_counts, allowed
        )
        accepted = (
            log_likelihood - best_log_likelihood[active_idx]
            > penalty + np.log(segment_counts) / 2
        )
        active_idx = active_idx[accepted]
        likelihoods = likelihoods[:, np.repeat(accepted, segment_counts)]
        segment_counts = segment_counts[accepted]
        shares[:, active_idx], best_log_likelihood[active_idx] = (
            trial_shares[:, accepted],
            log_likelihood[accepted],
        )
        if not len(active_idx):
            break
    return shares


def _fit_mixtures(
    likelihoods: np.ndarray, segment_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return their shares and the log-likelihood."""
    shares = allowed / allowed.sum(axis=0)
    for _ in range(_EM_STEPS if allowed.sum(axis=0).max() > 1 else 1):
        joint = likelihoods * np.repeat(shares, segment_counts, axis=1)
        evidence = joint.sum(axis=0)
        shares = _grouped_means(joint / evidence, segment_counts)
    return shares, _grouped_means(np.log(evidence), segment_counts) * segment_counts


def _grouped_means(values: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    return (
        np.add.reduceat(values, lengths_to_offsets(group_sizes)[:-1], axis=-1)
        / group_sizes
    )
