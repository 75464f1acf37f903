"""Column expressions for tokenizing, cleaning and concatenating text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character classes, without brackets. SPACE is Unicode whitespace plus the separators U+001C to U+001F.
SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
LETTER_OR_NUMBER = r"\p{L}\p{N}"
WORD_CHARACTER = LETTER_OR_NUMBER + "_"

_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all matches of a regex, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(_SPACE_CHARACTERS))


def normalize_newlines(text: Column | str) -> Column:
    """Convert CRLF and lone CR line endings to LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def words(*texts: Column | str) -> Column:
    """Tokenize into lowercase alphanumeric words for company name matching. Null input yields no tokens.

    Multiple inputs are separated by the sentinel ``BREAK``, which cannot collide with a lowercase token.
    """
    return find_all(
        F.concat_ws(" BREAK ", *map(F.lower, texts)), f"[{LETTER_OR_NUMBER}]+"
    )


def letter_tokens(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more letters a-z. Other characters are removed, so "don't" becomes "dont"."""
    return find_all(F.regexp_replace(F.lower(text), f"[^a-z{SPACE}]+", ""), "[a-z]{2,}")


def split_and_strip(text: Column | str, separator: str) -> Column:
    """Split on a separator, strip each part and drop empty parts. Null input yields an empty array."""
    return F.array_remove(
        F.transform(F.split(F.coalesce(text, F.lit("")), separator), strip), ""
    )


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def fill_template(template: str, *values: Column | str) -> Column:
    """Fill ``%s`` placeholders with non-null strings. Unlike ``format_string``, this copies bytes without decoding."""
    first, *rest = map(F.lit, template.split("%s"))
    return F.concat(
        first, *[part for pair in zip(values, rest, strict=True) for part in pair]
    )


def is_in_sql(text: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate over strings. Non-alphanumeric values are hex-encoded to avoid escaping."""
    literals = {
        f"'{value}'" if value.isalnum() else f"string(x'{value.encode().hex()}')"
        for value in values
    }
    return f"({text} IN ({', '.join(sorted(literals))}))" if literals else "false"


def concat_ordered(
    text: Column | str, order_by: Column | str, separator: str = ""
) -> Column:
    """Aggregate a group's strings by ordered concatenation. Use only when the result must be a single document."""
    sorted_parts = F.sort_array(
        F.collect_list(F.named_struct(F.lit("place"), order_by, F.lit("text"), text))
    )
    return F.array_join(sorted_parts["text"], separator)
