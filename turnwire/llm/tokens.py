"""Tokenisation from a ``tokenizers`` file, with a per-worker cache so that each distinct word is encoded once."""

import os
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from turnwire.llm.batches import SLICE_BYTES, list_array, iter_slices, get_utf8_buffers

_BYTE_VALUES = np.arange(256)
_IS_LETTER = np.isin(_BYTE_VALUES, list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTE_VALUES, list(b".,;:!?\n"))
# UTF-8 leading bytes that never start a whitespace character.
_IS_VISIBLE = np.isin(
    _BYTE_VALUES, [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

# Latin, Greek and Cyrillic letters.
_PLAIN_LETTERS = list(filter(str.isalpha, map(chr, range(0x530))))
_CACHE_BYTES = 48 << 20
_PROBE_TEXT = "It's one of the few, e.g. in the U.S.:\na.com; YouTube!? Café  n°12 \u00a0 \u0301b\n\n  c\t d...\n世界 "


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer definition, shipped to executors with each task, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )


class Encoder:
    """Encodes texts exactly as ``tokenizers`` does with ``add_special_tokens=False``, then appends the end id.

    Special token strings are treated as ordinary text, so documents cannot inject them. Most tokenizers never merge
    across the space before a word or the punctuation after it, so texts are split there and ids are cached per word. On
    a cache miss, a word of plain letters is mapped to its normalised, pre-tokenised form and passed directly to the
    tokenizer's model, which is about ten times faster. If word-level encoding gives a different result on a probe text,
    the encoder falls back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._end_id = vocabulary.end_id
        self._tokenizer = _load_tokenizer(vocabulary)
        char_map = _normalized_char_map(self._tokenizer)
        self._spelling = str.maketrans(char_map)
        self._plain_word = re.compile(f" ?[a{''.join(char_map).strip()}]+")
        self._words = pa.array([], pa.large_utf8())
        self._word_ids = pa.array([], pa.list_(pa.int32()))
        probe = pa.array([_PROBE_TEXT])
        self.cuts_words = self._by_word(probe).equals(
            self._each(probe, are_words=False)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token ids and their row offsets."""
        encoded = (
            self._by_word(texts)
            if self.cuts_words
            else self._each(texts, are_words=False)
        )
        offsets = encoded.offsets.to_numpy()
        return np.insert(
            encoded.values.to_numpy(), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` column, token ids and offsets, encoding a few megabytes of ``text`` at a time."""
        for batch in batches:
            for row_slice in iter_slices(batch["text"], 4 * SLICE_BYTES):
                yield batch["doc_id"][row_slice], *self.encode(batch["text"][row_slice])

    def _each(self, texts: pa.Array, are_words: bool) -> pa.ListArray:
        ids = []
        offsets = [0]
        model_tokenize = self._tokenizer.model.tokenize
        for text in texts.to_numpy(zero_copy_only=False):
            if are_words and self._plain_word.fullmatch(text):
                ids += [
                    token.id for token in model_tokenize(text.translate(self._spelling))
                ]
            else:
                ids += self._tokenizer.encode(text, add_special_tokens=False).ids
            offsets.append(len(ids))
        return list_array(np.array(offsets), np.array(ids, np.int32))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_utf8_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        return list_array(
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
            encoded.values,
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. A full cache evicts its newer half, as frequent words appear early."""
        while self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            self._words, self._word_ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._word_ids)
            )
        # Probe with the cache so that the hash table is built on the smaller input.
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._each(uncached_words, are_words=True)]
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._word_ids.take(cache_indices)


def row_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each row of token ids, serialised as little-endian unsigned 32-bit integers."""
    ids, offsets = ids.astype("<u4"), offsets.tolist()
    return np.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
        np.int64,
    )


def _load_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _normalized_char_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map the leading space, and each letter that does not split a word, to its normalised, pre-tokenised form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    pieces_by_letter = {
        letter: pre_tokenize(f"a{letter}a") for letter in _PLAIN_LETTERS
    }
    letter_map = {
        letter: pieces[0][1:-1]
        for letter, pieces in pieces_by_letter.items()
        if len(pieces) == 1
    }
    return {" ": "".join(pre_tokenize(" a"))[:-1], **letter_map}


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, spaces before a visible character, and punctuation after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
    chars = data[candidates]
    is_boundary[candidates] = (chars == ord(" ")) & _IS_VISIBLE[
        data[candidates + 1]
    ] | _IS_PUNCTUATION[chars] & _IS_LETTER[data[candidates - 1]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
