"""Language-agnostic line-level features for the quality model."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnwire.llm.batches import (
    explode_indices,
    hash_spans,
    lengths_to_offsets,
    splitmix64,
    get_utf8_buffers,
    word_spans,
)

# UTF-8 leading bytes for each character class. Continuation bytes belong to no class.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "punctuation": b".,;:?'\"()-",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~" + bytes([*range(9), *range(14, 32), 127]),
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, members in enumerate(_CHAR_CLASSES.values()) if byte in members),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
FEATURES = [
    "words",
    *_CHAR_CLASSES,
    "word_length",
    "short_words",
    "repeated_words",
    "repeated_word_pairs",
    "starts_upper",
    "ends_sentence",
    "repeated_line",
    "share_of_text",
]


class LineFeatures(NamedTuple):
    """The `FEATURES`, zero-based line numbers and character counts of non-blank lines, with per-text offsets."""

    features: np.ndarray
    numbers: np.ndarray
    chars: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_per_text.flatten())
    non_blank = pc.binary_length(lines).to_numpy() > 0
    text_idx, line_numbers = (
        indices[non_blank]
        for indices in explode_indices(lines_per_text.value_lengths().to_numpy())
    )
    data, offsets = get_utf8_buffers(lines)
    offsets = np.append(offsets[:-1][non_blank], len(data))
    n_lines = len(text_idx)
    n_classes = len(_CHAR_CLASSES) + 1

    flat_idx = np.repeat(
        n_classes * np.arange(n_lines), np.diff(offsets)
    ) + _BYTE_TO_CLASS.take(data)
    class_counts = np.bincount(flat_idx, minlength=n_classes * n_lines).reshape(
        n_lines, n_classes
    )[:, :-1]
    n_chars = class_counts.sum(axis=1)

    word_starts, word_lengths, word_offsets = word_spans(data, offsets)
    n_words = np.diff(word_offsets)
    line_idx = np.repeat(np.arange(n_lines), n_words)
    word_hashes = hash_spans(data, word_starts, word_lengths)
    prev_word_hashes = np.roll(word_hashes, 1)
    prev_word_hashes[word_offsets[:-1]] = 0
    bigram_hashes = splitmix64(prev_word_hashes) ^ word_hashes
    first_occurrences = np.unique(
        np.add.reduceat(bigram_hashes, word_offsets[:-1]) ^ splitmix64(text_idx),
        return_index=True,
    )[1]

    features = np.column_stack(
        [
            np.log1p(n_words) / 4,
            np.sqrt(class_counts / n_chars[:, None]),
            np.log(np.minimum(n_chars / n_words, 40)) / 2,
            np.bincount(line_idx[word_lengths <= 3], minlength=n_lines) / n_words,
            _count_repeats(line_idx, word_hashes, n_lines) / n_words,
            _count_repeats(line_idx, bigram_hashes, n_lines) / n_words,
            np.isin(data[offsets[:-1]], list(_CHAR_CLASSES["upper"])),
            np.isin(data[offsets[1:] - 1], list(b'.?!"')),
            ~np.isin(np.arange(n_lines), first_occurrences),
            n_chars / np.bincount(text_idx, n_chars)[text_idx],
        ]
    )
    return LineFeatures(
        features,
        line_numbers,
        n_chars,
        lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
    )


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Extend each line's features with the length-weighted features of that line, the previous line and the next line."""
    weighted = features * features[:, :1]
    prev_weighted = np.roll(weighted, 1, axis=0)
    next_weighted = np.roll(weighted, -1, axis=0)
    prev_weighted[offsets[offsets < len(features)]] = 0
    next_weighted[offsets[offsets > 0] - 1] = 0
    return np.hstack([features, weighted, prev_weighted, next_weighted])


def _count_repeats(
    line_idx: np.ndarray, hashes: np.ndarray, n_lines: int
) -> np.ndarray:
    """Count the duplicate hashes within each line, excluding first occurrences."""
    keys = np.sort(line_idx << 32 | hashes.astype(np.uint32))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_lines)
