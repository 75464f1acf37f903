"""Porter stemmer, as published in M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix replacement rules for steps 1a, 2, 3 and 4 of the paper.
_PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)
_MAX_SUFFIX_LENGTH = 7
_STEM_CACHE_SIZE = 1 << 18


def _consonant_vowel_pattern(word: str) -> str:
    """Map each letter to consonant (c) or vowel (v). A y after a consonant counts as a vowel."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(
    word: str, replacements: Mapping[str, str], min_measure: int
) -> str:
    """Apply the rule for the longest matching suffix if the remaining stem's measure is at least ``min_measure``."""
    for suffix_start in range(max(0, len(word) - _MAX_SUFFIX_LENGTH), len(word)):
        base = word[:suffix_start]
        suffix = word[suffix_start:]
        if suffix in replacements:
            rule_applies = _measure(base) >= min_measure and (
                suffix != "ion" or base.endswith(("s", "t"))
            )
            return base + replacements[suffix] if rule_applies else word
    return word


def _strip_participle_suffix(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = word.removesuffix("ed") if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base[-2:] == base[-1] * 2 and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if base.endswith(("at", "bl", "iz")) or _is_short(base) else base


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Words of one or two letters are unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_participle_suffix(_replace_suffix(word, _PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for replacements, min_measure in (
        (_DOUBLE_SUFFIXES, 1),
        (_DERIVATIONAL_SUFFIXES, 1),
        (_FINAL_SUFFIXES, 2),
    ):
        word = _replace_suffix(word, replacements, min_measure)
    if word.endswith("e") and _measure(word[:-1]) and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def stem_text(text: Column | str) -> Column:
    """Stem every token of a non-null, space-separated string. Stems are cached per task."""

    @F.arrow_udf("string")
    def stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_stem = lru_cache(_STEM_CACHE_SIZE)(stem)
        for texts in batches:
            tokens = pc.split_pattern(texts.cast(pa.string()), " ")
            encoded = tokens.values.dictionary_encode()
            stems = pa.array(
                map(cached_stem, encoded.dictionary.to_pylist()), pa.string()
            )
            yield pc.binary_join(
                pa.ListArray.from_arrays(tokens.offsets, stems.take(encoded.indices)),
                " ",
            )

    return stem_batches(text)
