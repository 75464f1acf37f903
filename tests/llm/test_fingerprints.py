"""Test fingerprint sketches against exact shingle sets."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    get_executed_plan,
    prose,
)
from tests.support.compare import collect_records, rows
from turnwire.llm.fingerprints import (
    fingerprint_to_hex,
    compare_versions,
    containment,
    fingerprint,
    fingerprint_documents,
    merge,
)


def shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def fingerprint_pairs(spark, pairs: list[tuple], **kwargs):
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "place int, a string, b string"
    )
    return pairs_df.withColumns(
        {column: fingerprint(F.col(column), **kwargs) for column in "ab"}
    )


def estimate_containments(spark, pairs: list[tuple], **kwargs) -> list[float]:
    estimates_df = fingerprint_pairs(spark, pairs, **kwargs).select(
        "place", containment(F.col("a"), F.col("b"))
    )
    return [estimate for _, estimate in rows(estimates_df)]


def test_containment_is_exact_without_sampling(spark):
    rng = Random(10)
    pairs = [
        tuple(" ".join(rng.choices("aAb", k=rng.randint(0, 30))) for _ in "ab")
        for _ in range(200)
    ]
    expected = [len(shingles(a) & shingles(b)) / len(shingles(a)) for a, b in pairs]
    assert estimate_containments(spark, pairs, fraction=1) == expected


def test_sketch_contains_all_hashes_below_threshold(spark):
    docs_df = create_documents_df(spark, [(1, prose(Random(11), 8000))])
    full, sampled = (
        collect_records(fingerprint_documents(docs_df, fraction=fraction))[0][
            "fingerprint"
        ]
        for fraction in (1, 1 / 8)
    )
    assert sampled["hashes"] == [value for value in full["hashes"] if value < 2**60]
    assert len(sampled["hashes"]) == pytest.approx(1000, rel=0.1)


def test_detects_passage_in_100x_larger_text(spark):
    rng = Random(12)
    passage = prose(rng, 600)
    unrelated = prose(rng, 600)
    filler = prose(rng, 60_000)
    long_text = f"{filler} {passage}"
    actual = estimate_containments(
        spark,
        [
            (passage, long_text),
            (f"{passage} {unrelated}", long_text),
            (unrelated, long_text),
            (long_text, passage),
        ],
    )
    assert actual == [
        1,
        pytest.approx(0.5, abs=0.12),
        0,
        pytest.approx(0.01, abs=0.005),
    ]


def test_merged_sketches_equal_sketch_of_union(spark):
    words = prose(Random(13), 1000).split()
    parts_df = fingerprint_pairs(
        spark, [(" ".join(words[:600]), " ".join(words[400:]))]
    )
    a = F.col("a")
    b = F.col("b")
    union_sketch = fingerprint(F.lit(" ".join(words)))
    merged, swapped, expected = parts_df.select(
        merge(a, b), merge(b, a), union_sketch
    ).first()
    assert merged == swapped and merged.hashes == expected.hashes


def test_empty_sketches_fall_back_to_exact_match(spark):
    assert estimate_containments(
        spark, [("a", "a"), ("a", "b"), (None, ""), ("", "a")], fraction=1e-9
    ) == [1, 0, 1, 0]


@pytest.mark.parametrize("corpus", [[], edge_case_rows()], ids=["empty", "odd"])
def test_every_row_has_fingerprint_unique_to_its_text(spark, corpus):
    actual = rows(
        fingerprint_documents(create_documents_df(spark, corpus)).select(
            fingerprint_to_hex(F.col("fingerprint"))
        )
    )
    assert len(actual) == len(corpus) and len(set(actual)) == len(
        {row[1] or "" for row in corpus}
    )


def test_compare_versions_uses_no_python_udfs_and_tokenizes_each_text_once(spark):
    rng = Random(14)
    retained = prose(rng, 1500)
    removed = prose(rng, 500)
    added = prose(rng, 500)
    schema = "doc_id int, text string, edited_text string, next_text string"
    result_df = compare_versions(
        spark.createDataFrame(
            [(1, f"{retained} {removed}", f"{retained} {added}", added)], schema
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
    assert get_executed_plan(result_df).count("regexp_extract_all") == 3
    assert rows(result_df, "near_edited", "near_next") == [
        (pytest.approx(0.75, abs=0.08), 0)
    ]
