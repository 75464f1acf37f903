"""Estimate how hard a value is to guess from its minimum-cost segmentation into common patterns (Wheeler, 2016).

Costs are in bits, the base-2 logarithm of the number of guesses. Running time is linear in the value's length.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import log2
from typing import NamedTuple

# Common passwords and password stems, roughly ordered by frequency.
COMMON_WORDS = """
    password admin welcome login letmein iloveyou monkey dragon master hello sunshine princess football baseball
    shadow superman batman trustno1 freedom whatever secret love root guest user test pass summer winter spring autumn
    soccer hockey hunter ranger killer charlie michael jordan jennifer jessica thomas robert daniel andrew george
    computer internet server oracle cookie cheese coffee pepper ginger orange banana apple purple silver golden
    tiger lucky angel flower money magic starwars matrix mustang access open super company office london paris berlin
    january february march april may june july august september october november december monday friday sunday
""".split()

# Words used as credential placeholders in documentation, templates and messages.
PLACEHOLDER_WORDS = """
    your my the here goes insert enter put replace change changeme me example sample dummy placeholder redacted hidden
    masked removed none null nil true false undefined empty unset required optional invalid incorrect wrong expired
    missing string str value text todo tbd api key token name new old not set
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEYBOARD_ROWS = [
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
]
_KEY_POSITIONS = [
    {
        key: (row, col)
        for row, levels in enumerate(_KEYBOARD_ROWS)
        for keys in levels
        for col, key in enumerate(keys)
    },
    {letter: (0, index % 26) for index, letter in enumerate(string.ascii_letters)},
]
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LEETSPEAK_TABLE = str.maketrans("4@31!05$7", "aaeiiosst")

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DAY_MONTH_PATTERN = f"(?:{_DAY}[-/._]?{_MONTH}|{_MONTH}[-/._]?{_DAY})"
# Date formats, each with its number of likely values.
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))"), n_guesses)
    for pattern, n_guesses in [
        (_YEAR, 100),
        (f"{_DAY_MONTH_PATTERN}[-/._]?[0-9]{{2}}", 2 * 365 * 100),
        (f"{_DAY_MONTH_PATTERN}[-/._]?{_YEAR}", 4 * 365 * 100),
        (f"{_YEAR}[-/._]?{_MONTH}[-/._]?{_DAY}", 4 * 365 * 100),
    ]
]
# Longer keyboard walks are split into several, and each occurrence of a longer repeated unit is scored separately.
_MAX_REPEAT_UNIT_LENGTH = 16
_REPEAT_PATTERNS = [
    re.compile(f"(.{{{length}}})\\1+", re.DOTALL)
    for length in range(1, _MAX_REPEAT_UNIT_LENGTH + 1)
]
# Per-segment penalty: the attacker also has to guess which kind of segment comes next.
SEGMENT_BITS = 2.0


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


def total_bits(segments: Sequence[Segment]) -> float:
    return sum(segment.bits + SEGMENT_BITS for segment in segments)


def character_bits(character: str) -> float:
    """Return the cost of brute-forcing the character's class."""
    if not character.isascii():
        return log2(100)
    return log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


class GuessCostEstimator:
    """Estimates guess cost from a dictionary of ``words`` (most likely first), dates, repeats and keyboard walks."""

    def __init__(
        self,
        words: Sequence[str] = COMMON_WORDS,
        placeholders: Sequence[str] = PLACEHOLDER_WORDS,
    ):
        self._words = {
            word.translate(_LOWERCASE_TABLE): ("filler", log2(len(placeholders)))
            for word in placeholders
        }
        for rank, word in enumerate(words, 1):
            self._words.setdefault(
                word.translate(_LOWERCASE_TABLE), ("word", log2(rank))
            )
        self._lengths = sorted({len(word) for word in self._words} - {0})

    def segment(self, value: str) -> list[Segment]:
        """Return the segmentation that minimises `total_bits`. Spans with no cheaper pattern have kind ``brute``."""
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        prefix_bits = [0.0, *accumulate(map(character_bits, value))]
        cost, backpointers, brute_start = [0.0], [None], 0
        for end in range(1, len(value) + 1):
            candidates = [
                Segment(
                    "brute",
                    brute_start,
                    end,
                    prefix_bits[end] - prefix_bits[brute_start],
                ),
                *matches_by_end.pop(end, ()),
            ]
            best = min(
                candidates, key=lambda candidate: cost[candidate.start] + candidate.bits
            )
            cost.append(cost[best.start] + best.bits + SEGMENT_BITS)
            backpointers.append(best)
            # Brute-force cost is additive per character, so the same start is optimal for every later end position.
            if (
                cost[end] - prefix_bits[end]
                < cost[brute_start] - prefix_bits[brute_start]
            ):
                brute_start = end
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield a segment for every substring that matches a pattern."""
        yield from self._known_words(value)
        yield from _find_keyboard_walks(value)
        for pattern, n_guesses in _DATE_PATTERNS:
            yield from (
                Segment("date", *match.span(1), log2(n_guesses))
                for match in pattern.finditer(value)
            )
        for pattern in _REPEAT_PATTERNS[: len(value) // 2]:
            for match in pattern.finditer(value):
                unit_bits = total_bits(self.segment(match[1])) - SEGMENT_BITS
                yield Segment(
                    "repeat",
                    *match.span(),
                    unit_bits + log2(len(match[0]) / len(match[1])),
                )

    def _known_words(self, value: str) -> Iterator[Segment]:
        lowered = value.translate(_LOWERCASE_TABLE)
        for variant in dict.fromkeys([lowered, lowered.translate(_LEETSPEAK_TABLE)]):
            for length in self._lengths:
                for start in range(len(value) - length + 1):
                    span = slice(start, start + length)
                    if entry := self._words.get(variant[span]):
                        n_substitutions = sum(
                            raw != decoded
                            for raw, decoded in zip(lowered[span], variant[span])
                        )
                        yield Segment(
                            entry[0],
                            start,
                            span.stop,
                            entry[1] + n_substitutions + _case_bits(value[span]),
                        )


def _case_bits(word: str) -> int:
    if word == word.lower():
        return 0
    return 1 if word.isupper() or word == word.capitalize() else len(word)


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys or letters, scored by first key, length and direction changes."""
    for layout in _KEY_POSITIONS:
        positions = [layout.get(character) for character in value]
        steps = [
            (b[0] - a[0], b[1] - a[1]) if a and b else None
            for a, b in zip(positions, positions[1:])
        ]
        for start in range(len(steps)):
            n_turns = 0
            for i in range(start, min(start + _MAX_REPEAT_UNIT_LENGTH - 1, len(steps))):
                if steps[i] not in _ADJACENT_KEY_OFFSETS:
                    break
                if i > start:
                    n_turns += steps[i] != steps[i - 1]
                    walk = value[start : i + 2]
                    bits = (
                        log2(len(layout) / 2)
                        + (n_turns + 1) * log2(len(walk))
                        + n_turns * log2(len(_ADJACENT_KEY_OFFSETS))
                    )
                    yield Segment("walk", start, i + 2, bits + _case_bits(walk))
