"""A chat template defined as a grammar, with a deterministic parser for round-trip validation of each rendering.

conversation := turn*
turn         := OPEN(role) field CLOSE(role) | ROLE field SAYS field END
field        := any text without a control string, in which &#N; escapes a reserved character
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")


class Turn(NamedTuple):
    """A parsed turn. ``start`` (inclusive) and ``end`` (exclusive) locate its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """Renders and parses turns, using per-role markers for known roles and generic markers for any other role."""

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        other_markers: tuple[str, str, str] = OTHER_ROLE_MARKERS,
    ):
        self._markers = dict(markers)
        self._other = other_markers
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        self.controls = sorted(
            {*other_markers, *(marker for pair in markers.values() for marker in pair)}
        )
        if not all(self.controls) or len({*self._roles, other_markers[0]}) <= len(
            markers
        ):
            raise ValueError(
                "Markers must not be empty, and each role needs an opening marker of its own."
            )
        self._entities = {
            character: f"&#{ord(character)};"
            for character in "&" + "".join(self.controls)
        }
        control = "|".join(map(re.escape, sorted(self.controls, key=len, reverse=True)))
        entity = "|".join(self._entities.values())
        self._control = re.compile(control)
        self._entity = re.compile(entity)
        # Escape levels, in increasing order: nothing; the first character of each conflict; every reserved character.
        reserved = "|".join(map(re.escape, self._entities))
        self._levels = [
            re.compile(level, re.DOTALL)
            for level in (r"\A(?!)", f"(?={control}|{entity}).", reserved)
        ]

    def render(self, role: str, text: str) -> tuple[str, bool]:
        """Render a turn at the lowest escape level that round-trips. Return it and whether escaping was needed."""
        for level, pattern in enumerate(self._levels):
            name, body = (
                pattern.sub(lambda match: self._entities[match[0]], field)
                for field in (role, text)
            )
            if role in self._markers:
                rendered = body.join(self._markers[role])
            else:
                rendered = (
                    f"{self._other[0]}{name}{self._other[1]}{body}{self._other[2]}"
                )
            if self._reads_as(rendered, role, text):
                return rendered, level > 0
        raise ValueError("The template's markers conflict with its escapes.")

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a rendered string into turns in one left-to-right pass. Raise ValueError if it violates the grammar."""
        turns, pos = [], 0
        while pos < len(formatted):
            opening = self._control.match(formatted, pos)
            if opening and opening[0] in self._roles:
                role = self._roles[opening[0]]
                start = opening.end()
                closing = self._markers[role][1]
            elif opening and opening[0] == self._other[0]:
                name_end, start = self._expect(formatted, opening.end(), self._other[1])
                role = self.unescape(formatted[opening.end() : name_end])
                closing = self._other[2]
            else:
                raise ValueError(f"Expected the start of a turn at {pos}.")
            end, pos = self._expect(formatted, start, closing)
            turns.append(Turn(role, self.unescape(formatted[start:end]), start, end))
        return turns

    def unescape(self, field: str) -> str:
        return self._entity.sub(lambda match: chr(int(match[0][2:-1])), field)

    def _expect(self, formatted: str, start: int, marker: str) -> tuple[int, int]:
        match = self._control.search(formatted, start)
        if not match or match[0] != marker:
            raise ValueError(
                f"Expected {marker} as the next control string after {start}."
            )
        return match.span()

    def _reads_as(self, rendered: str, role: str, text: str) -> bool:
        try:
            return [turn[:2] for turn in self.parse(rendered)] == [(role, text)]
        except ValueError:
            return False
