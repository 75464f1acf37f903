"""Tests that compare column expressions with equivalent pure-Python results."""

import json
import math
import re
import sys
from datetime import datetime
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from turnwire.functions import dates, text
from turnwire.functions.json_text import (
    try_parse_json,
    json_string,
    from_json_sql,
    with_json_object,
)
from turnwire.functions.numbers import finite, plain_decimal
from turnwire.functions.porter import stem, stem_text

# Examples from Porter's paper, with the expected stem after all five steps.
STEMS = """caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall hissing:hiss
fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
valenci:valenc digitizer:digit conformabli:conform radicalli:radic differentli:differ vileli:vile analogousli:analog
vietnamization:vietnam predication:predic operator:oper feudalism:feudal decisiveness:decis hopefulness:hope
callousness:callous formaliti:formal sensitiviti:sensit sensibiliti:sensibl triplicate:triplic formative:form
electrical:electr goodness:good revival:reviv allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop
defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend adoption:adopt opinion:opinion
homologou:homolog communism:commun activate:activ angulariti:angular effective:effect bowdlerize:bowdler probate:probat
rate:rate cease:ceas controll:control roll:roll generalizations:gener oscillators:oscil"""


def evaluate(spark, expression, values, data_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return df.select(expression("value")).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("word, expected", [pair.split(":") for pair in STEMS.split()])
def test_stem_matches_porter_paper(word, expected):
    assert stem(word) == expected


def test_stem_omits_later_porter_revisions():
    expected = {
        "possibly": "possibli",
        "analogy": "analogi",
        "dying": "dy",
        "is": "is",
        "ies": "i",
    }
    assert {word: stem(word) for word in expected} == expected


def test_stem_text_preserves_order_duplicates_and_empty_strings(spark):
    assert evaluate(spark, stem_text, ["ponies cats ponies", "", "is"]) == [
        "poni cat poni",
        "",
        "is",
    ]


def test_strip_matches_python_whitespace(spark):
    whitespace = [
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    ]
    values = [
        f"{character}a{character}b{character}"
        for character in [*whitespace, "\u200b", "\ufeff", "\u180e", "\x00"]
    ]
    assert evaluate(spark, text.strip, values) == [value.strip() for value in values]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x24F) | st.sampled_from("ab \u2028Ж漢")),
        min_size=20,
    )
)
def test_tokenization_and_json_encoding_match_python(spark, values):
    assert evaluate(spark, text.words, values) == [
        re.findall(r"[^\W_]+", value.lower()) for value in values
    ]
    token_lists = [re.sub(r"[^a-z\s]", "", value.lower()).split() for value in values]
    assert evaluate(spark, text.letter_tokens, values) == [
        [t for t in tokens if len(t) > 1] for tokens in token_lists
    ]
    assert [
        json.loads(literal) for literal in evaluate(spark, json_string, values)
    ] == values


def test_signal_timestamp_parses_only_valid_dates_in_exact_formats(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "07/18/2025": datetime(2025, 7, 18),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "0001-01-01": datetime.min,
    }
    invalid = [
        "2025-02-29",
        "13/01/2025",
        "7/18/2025",
        " 2025-07-18",
        "2025-07-18 23:59:60",
        "２０２５-07-18",
        "",
        None,
    ]
    assert evaluate(spark, dates.signal_timestamp, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_serial_timestamp_rounds_to_nearest_second(spark):
    expected = {
        45900.3958333333: datetime(2025, 8, 31, 9, 30),
        0.9999999: datetime(1899, 12, 31),
        -1.5: datetime(1899, 12, 28, 12),
        3e6: None,
        math.nan: None,
    }
    assert evaluate(
        spark, dates.serial_timestamp, list(expected), pa.float64()
    ) == list(expected.values())


def test_finite_returns_null_for_nan_and_infinity(spark):
    assert evaluate(
        spark, finite, [math.nan, math.inf, -math.inf, None, -1e308], pa.float64()
    ) == [None] * 4 + [-1e308]


def test_plain_decimal_uses_shortest_repr_without_exponent(spark):
    rng = Random(3)
    numbers = [
        12.0,
        -0.001,
        10000000.5,
        1e7,
        2e23,
        1e23,
        5e-324,
        1.7976931348623157e308,
        2.82879384806159e17,
    ]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 14) for _ in range(2000)]
    numbers += [round(rng.uniform(0, 5000), 2) for _ in range(2000)]
    formatted = [format(Decimal(repr(number)), "f") for number in numbers]
    expected = [digits if "." in digits else f"{digits}.0" for digits in formatted]
    assert evaluate(spark, plain_decimal, numbers, pa.float64()) == expected


def test_try_parse_json_requires_single_strict_json_value(spark):
    invalid = [
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1],2]",
        "[1,]",
        "['1']",
        "[NaN]",
        "[01]",
        "[1]//",
        "{}",
        "1",
        "",
        None,
    ]
    actual = evaluate(
        spark,
        lambda column: try_parse_json(column, "array<int>"),
        [" [1, null]\n", "[]", *invalid],
    )
    assert actual == [[1, None], []] + [None] * len(invalid)


def test_deeply_nested_json_is_accepted_only_when_valid(spark):
    def build_nested_json(value: str, closing_count: int = 20_000) -> str:
        return (
            '{"deep": '
            + '[{"]": ' * 20_000
            + value
            + "}]" * closing_count
            + ', "status": "ok"}'
        )

    # Synthetic responses: two are valid; the rest have a syntax error at the innermost level or at the end.
    valid = [build_nested_json("1"), build_nested_json(r'"\"]}\\"')]
    malformed = [
        *map(build_nested_json, ["01", "[1,]", "[}", '"', "NaN"]),
        build_nested_json("1", 19_999),
        build_nested_json("1", 20_001),
        "[" * 50_000,
    ]
    validated_df = with_json_object(
        spark.createDataFrame(pa.table({"body": valid + malformed})), "body", "checked"
    )
    statuses = (
        validated_df.selectExpr(f"{from_json_sql('checked', 'status string')}.status")
        .toArrow()
        .column(0)
    )
    assert statuses.to_pylist() == ["ok"] * len(valid) + [None] * len(malformed)


def test_try_parse_json_matches_python_on_mutated_objects(spark):
    def is_json_object(document: str) -> bool:
        try:
            return isinstance(json.loads(document), dict)
        except ValueError:
            return False

    # Mutate a synthetic response at every offset with insertions, deletions and replacements.
    original = '{"status": "ok", "n": [true, -1.5], "articles": [{"title": "a", "source": {"name": null}}, {}]}'
    replacements = [
        "",
        " ",
        ",",
        ":",
        "x ",
        "0",
        '"',
        "'",
        "[",
        "]",
        "{",
        "}",
        "\\",
        "\t",
        "],[",
        "},{",
    ]
    spans = [
        (offset, length) for offset in range(len(original) + 1) for length in (0, 1, 3)
    ]
    documents = [
        original[:offset] + replacement + original[offset + length :]
        for offset, length in spans
        for replacement in replacements
    ]
    fields = "status: string, articles: array<struct<title: string, source: struct<name: string>>>"
    actual = evaluate(
        spark, lambda column: try_parse_json(column, f"struct<{fields}>"), documents
    )
    assert [
        document
        for document, record in zip(documents, actual)
        if bool(record) != is_json_object(document)
    ] == []
