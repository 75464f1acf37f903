"""Tests that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import plain
from tests.support.compare import read_table, collect_records, stated
from turnwire.queries import news, searches, signals


@pytest.fixture(params=["sample", "awkward"])
def folder(request, samples, awkward):
    """Return the edge-case dataset or the largest sample, which forces the sketches to approximate."""
    return str(samples / "sf0.1") if request.param == "sample" else awkward


def test_approx_sector_quartiles_within_error_bounds(spark, folder):
    groups = defaultdict(list)
    for row in stated(folder, "typed_signals"):
        for measure in (
            "expected_magnitude_pct",
            "expected_duration_days",
            "hr1_value",
        ):
            if row[measure] is not None:
                groups[
                    "Unknown" if row["sector"] is None else row["sector"], measure
                ].append(row[measure])

    actual = collect_records(signals.approx_sector_fences(spark, folder))
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row["sector"], row["measure"]]
        assert row["value_count"] == len(values)
        for quantile, estimate in {
            0.25: row["q1"],
            0.5: row["q2"],
            0.75: row["q3"],
        }.items():
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * len(values) - 1
            )
        iqr_margin = 1.5 * (row["q3"] - row["q1"])
        assert row["fence"] == (
            row["q1"] - iqr_margin
            if row["measure"] == "hr1_value"
            else row["q3"] + iqr_margin
        )


def test_approx_distinct_urls_and_outlets_within_error_bounds(spark, folder):
    hits = plain.group_rows(
        [
            hit
            for hit in stated(folder, "scan_search_articles")
            if hit["symbol"] is not None
        ],
        "symbol",
    )
    actual = collect_records(searches.approx_distinct_hits(spark, folder))
    assert {row["symbol"]: row["hits"] for row in actual} == {
        symbol: len(group) for symbol, group in hits.items()
    }
    for row in actual:
        for estimate_column, source_column in (
            ("distinct_urls", "url"),
            ("distinct_outlets", "source_name"),
        ):
            exact_count = len(
                {hit[source_column] for hit in hits[row["symbol"]]} - {None}
            )
            assert row[estimate_column] == pytest.approx(exact_count, rel=0.05)


def test_approx_headline_word_counts_within_error_bounds(spark, folder):
    counts_by_week = defaultdict(Counter)
    for article in stated(folder, "english_articles"):
        if day := article["published_date"]:
            counts_by_week[day - timedelta(days=day.weekday())].update(
                plain.reference_tokens(folder, article["title"] or "")
            )
    lexicon_words = {row["word"] for row in read_table(folder, "word_lists")}

    actual = {
        (row["week_start"], row["word"]): row
        for row in collect_records(news.approx_headline_words(spark, folder))
    }
    for week, counts in counts_by_week.items():
        min_count = 0.005 * counts.total()
        assert all(
            (week, word) in actual
            for word, count in counts.items()
            if count >= min_count
        )
    for (week, word), row in actual.items():
        total = counts_by_week[week].total()
        assert (row["week_words"], row["is_listed"]) == (total, word in lexicon_words)
        assert counts_by_week[week][word] >= 0.004 * total
        assert abs(row["occurrences"] - counts_by_week[week][word]) <= 0.001 * total
