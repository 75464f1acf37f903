"""Word n-grams, MinHash bands and the exact comparison of two blocks of texts, on arrays inside a task."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnwire.llm.batches import (
    explode_indices,
    hash_spans,
    list_array,
    lengths_to_offsets,
    splitmix64,
    struct_array,
    get_utf8_buffers,
    word_spans,
)

SIGNATURE_SCHEMA = "struct<wording: binary, size: bigint, bands: array<bigint>>"
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of ``ngram_words`` words have a Jaccard similarity of ``threshold`` or more.

    A link right at the threshold is found with probability ``recall``, and closer ones more surely still.
    """

    threshold: float = 0.8
    ngram_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 128

    def banding(self) -> tuple[int, int]:
        """Bands and rows per band: the most rows, and so the fewest false candidates, that still reach the recall."""
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.ngram_words >= 1
        ):
            raise ValueError(f"{self} is out of range.")
        for rows in range(self.max_hashes, 0, -1):
            agree = self.threshold**rows
            if 1 - (1 - agree) ** (self.max_hashes // rows) >= self.recall:
                return (
                    math.ceil(math.log1p(-self.recall) / math.log1p(-agree))
                    if agree < 1
                    else 1
                ), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )


def ngram_hashes(texts: pa.Array, ngram_words: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each n-gram of lower-cased words, and the texts' offsets. A shorter text is one n-gram."""
    data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
    starts, lengths, word_offsets = word_spans(data, offsets)
    # Zeros between the texts keep n-grams from running on into the next one.
    words = np.insert(
        hash_spans(data, starts, lengths), np.repeat(word_offsets[1:], ngram_words), 0
    )
    rolled = np.zeros(len(words) - ngram_words + 1, np.uint64)
    for step in range(ngram_words):
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled += words[step : step + len(rolled)]
    counts = np.maximum(np.diff(word_offsets) - ngram_words + 1, 1)
    text, place = explode_indices(counts)
    return rolled[word_offsets[text] + ngram_words * text + place], lengths_to_offsets(
        counts
    )


def compute_signatures(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Per text: a digest of its ``wording``, its number of n-grams as ``size``, and the hashes of its ``bands``."""
    n_bands, n_rows = similarity.banding()
    ngrams, offsets = ngram_hashes(texts, similarity.ngram_words)
    values = splitmix64(ngrams).astype(np.uint32) | np.uint32(1)
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    factors = splitmix64(np.arange(n_bands * n_rows)).astype(np.uint32) | np.uint32(1)
    minima = np.array(
        [np.minimum.reduceat(values * factor, offsets[:-1]) for factor in factors]
    )
    bands = splitmix64(np.arange(n_bands))[:, None]
    for row in minima.reshape(n_rows, n_bands, len(texts)):
        bands = splitmix64(bands ^ row)
    wordings = [
        hashlib.blake2b(ngrams[a:b], digest_size=16).digest()
        for a, b in zip(offsets, offsets[1:])
    ]
    return struct_array(
        wording=pa.array(wordings, pa.binary()),
        size=np.diff(offsets),
        bands=list_array(
            n_bands * np.arange(len(texts) + 1), bands.T.ravel().view(np.int64)
        ),
    )


def jaccard_matrix(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, ngram_words: int
) -> np.ndarray:
    """The similarity of the full n-gram sets of the texts at ``left`` to those at ``right``.

    Intersections are a product of incidence matrices, over just those n-grams that several texts have. The entry of a
    text with itself is therefore meaningless.
    """
    _, owners, first = _build_postings(texts, ngram_words)
    sizes = np.bincount(owners)
    several = ~(first & np.append(first[1:], True))
    columns = np.cumsum(first[several]) - 1
    owners = owners[several]

    shared = np.zeros((len(left), len(right)))
    n_columns = np.count_nonzero(first[several])
    width = max(_MAX_MATRIX_CELLS // len(texts), 1)
    for start in range(0, n_columns, width):
        cells = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(texts), min(width, n_columns - start)), np.float32)
        incidence[owners[cells], columns[cells] - start] = 1
        shared += incidence[left] @ incidence[right].T
    return shared / (sizes[left, None] + sizes[right] - shared)


def near_consensus(
    texts: pa.Array, votes: np.ndarray, similarity: SimilarityConfig
) -> tuple[int, np.ndarray]:
    """A digest of the *consensus*, the n-grams that most voting texts have, and which texts are near it.

    Two texts share at least what neither lacks of the consensus, and have at most the consensus and what each adds to
    it. A text is near if that bound reaches the threshold with another that lacks and adds as much. Any two texts near
    the same consensus are therefore linked, wherever they were tested and whoever voted.
    """
    ngrams, owners, first = _build_postings(texts, similarity.ngram_words)
    column = np.cumsum(first) - 1
    agreed = 2 * np.bincount(column, votes[owners]) > np.count_nonzero(votes)
    consensus = ngrams[first][agreed]
    has = np.bincount(owners, agreed[column])
    adds = np.bincount(owners, ~agreed[column])
    near = (2 * has - len(consensus)) / (
        len(consensus) + 2 * adds
    ) >= similarity.threshold
    return (
        int.from_bytes(
            hashlib.blake2b(consensus, digest_size=8).digest(), "little", signed=True
        ),
        near,
    )


def select_probe_ngrams(
    texts: pa.Array, votes: np.ndarray, similarity: SimilarityConfig
) -> pa.Array:
    """A list of some of each text's n-grams. Two linked texts that are tested with the same voters have one in common.

    A text can spare only so many n-grams and still reach the threshold. With all n-grams in one order, the first that
    two linked texts share therefore comes within that many, plus one (Chaudhuri, Ganti and Kaushik, 2006). The order is
    by votes and then by hash, so a common passage is probed only in texts that have little else. The whole consensus
    counts as the one probe 0.
    """
    ngrams, owners, first = _build_postings(texts, similarity.ngram_words)
    column = np.cumsum(first) - 1
    tally = np.bincount(column, votes[owners])[column]
    agreed = 2 * tally > np.count_nonzero(votes)
    sizes = np.bincount(owners)
    adds = np.bincount(owners, ~agreed)
    spare = sizes - np.maximum(np.floor(similarity.threshold * sizes), 1)
    counts = np.minimum(spare, adds).astype(np.int64) + 1
    text, place = explode_indices(counts)
    chosen = np.lexsort((tally, owners))[lengths_to_offsets(sizes)[text] + place]
    return list_array(
        lengths_to_offsets(counts),
        np.where(agreed[chosen], 0, ngrams[chosen].view(np.int64)),
    )


def _build_postings(
    texts: pa.Array, ngram_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct n-grams, all sorted together; the text that has each; and whether it is the first to."""
    ngrams, offsets = ngram_hashes(texts, ngram_words)
    owners, _ = explode_indices(np.diff(offsets))
    order = np.argsort(ngrams, kind="stable")
    ngrams, owners = ngrams[order], owners[order]
    first = np.append(True, ngrams[1:] != ngrams[:-1])
    distinct = first | np.append(True, owners[1:] != owners[:-1])
    return ngrams[distinct], owners[distinct], first[distinct]


def label_connected_components(
    count: int, one_end: np.ndarray, other_end: np.ndarray
) -> np.ndarray:
    """For each of ``count`` nodes, the least node that the links connect it with."""
    roots = np.arange(count)
    while len(one_end):
        ends = roots[one_end], roots[other_end]
        np.minimum.at(roots, np.maximum(*ends), np.minimum(*ends))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        apart = roots[one_end] != roots[other_end]
        one_end = one_end[apart]
        other_end = other_end[apart]
    return roots
