"""Threshold-scaled sketches (FracMinHash; Irber et al., 2022), implemented entirely as column expressions.

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. Its size grows with the text, and all
sketches sample the same shingles, so texts of very different lengths can be compared and the sketch of a union is the
union of the sketches. Sketches must be built with the same parameters to be compared or merged.

A fingerprint is a struct of ``hashes``, the sorted sketch, and ``whole``, a hash of the full text that distinguishes
texts too short to have any sampled shingles.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.llm.documents import doc_id, sanitize_text

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8


def fingerprint(
    text: Column, shingle_words: int = SHINGLE_WORDS, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Fingerprint a text's lower-cased words. A text shorter than a shingle is one shingle; null counts as empty."""
    if shingle_words < 1 or not 0 < fraction <= 1:
        raise ValueError(
            "A shingle needs a word, and the fraction must be above 0 and at most 1."
        )
    text = F.coalesce(text, F.lit(""))
    max_hash = int(fraction * 2**63) - 1

    def hash_shingles(words: Column) -> Column:
        n_shingles = F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
        return F.transform(
            F.slice(words, 1, n_shingles),
            lambda word, index: F.shiftrightunsigned(
                F.xxhash64(
                    word,
                    *[
                        F.get(words, index + offset)
                        for offset in range(1, shingle_words)
                    ]
                ),
                1,
            ),
        )

    hashes = _evaluate_once(
        F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0), hash_shingles
    )
    sketch = F.sort_array(
        F.array_distinct(F.filter(hashes, lambda value: value <= max_hash))
    )
    return F.struct(F.xxhash64(text).alias("whole"), sketch.alias("hashes"))


def fingerprint_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``fingerprint`` without a shuffle. Equal texts get equal fingerprints."""
    return documents.select(
        doc_id(),
        fingerprint(sanitize_text(), shingle_words, fraction).alias("fingerprint"),
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    If the query sketch is empty, the result is 1 for identical texts and 0 otherwise.
    """
    overlap = F.size(F.array_intersect(query["hashes"], reference["hashes"]))
    return F.coalesce(
        F.try_divide(overlap, F.size(query["hashes"])),
        (query["whole"] == reference["whole"]).cast("double"),
    )


def merge(left: Column, right: Column) -> Column:
    """Return the fingerprint of the union of both texts' shingles. Merging is order-independent and idempotent."""
    hashes = F.sort_array(F.array_union(left["hashes"], right["hashes"]))
    return F.struct(
        F.least(left["whole"], right["whole"]).alias("whole"), hashes.alias("hashes")
    )


def fingerprint_to_hex(value: Column) -> Column:
    """Serialise a fingerprint as hex: the full-text hash, a colon, then the comma-separated sketch hashes."""
    return F.concat(
        F.hex(value["whole"]),
        F.lit(":"),
        F.array_join(F.transform(value["hashes"], F.hex), ","),
    )


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint each row's ``text`` and estimate its containment in ``edited_text`` and in ``next_text``."""
    text = sanitize_text()
    edited_text = sanitize_text("edited_text")
    fingerprints_df = versions.select(
        doc_id(),
        F.length(text).cast("bigint").alias("n_chars"),
        F.sha2(edited_text, 256).alias("edited_sha256"),
        fingerprint(text).alias("own"),
        fingerprint(edited_text).alias("edited"),
        fingerprint(sanitize_text("next_text")).alias("next"),
    )
    return fingerprints_df.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_to_hex(F.col("own")).alias("fingerprint"),
        fingerprint_to_hex(F.col("edited")).alias("edited_fingerprint"),
        containment(F.col("own"), F.col("edited")).alias("near_edited"),
        containment(F.col("own"), F.col("next")).alias("near_next"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once. Inlined in an array lambda, it would be recomputed per element."""
    return F.transform(F.array(value), func)[0]
