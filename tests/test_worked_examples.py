"""Tests for the analysis queries on a few synthetic runs and articles, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from tests.support.builders import write_tables
from tests.support.compare import rows
from turnwire.queries import analyses, reports, signals

COLUMNS = [
    "symbol",
    "direction",
    "sector",
    "expected_magnitude_pct",
    "remaining_magnitude_pct",
    "remaining_days",
]
FRIDAY_SIGNALS = [
    ("AA", "up", "Energy", 4, 3, 1),
    ("BB", "up", "Energy", 5, 4, 1),
    ("CC", "down", "Banks", 6, 2, 2),
    ("DD", "down", "Energy", 7, 6, 3),
    ("EE", "up", None, 40, None, 2),
]
CLOSES = [
    (2, "AA", "up", 150),
    (3, "AA", "down", 110),
    (3, "CC", "down", 94),
    (3, "DD", "down", 99),
    (3, "F", "up", 1),
]
ARTICLE_TEXTS = [
    "AA rose on earnings",
    "AA strong",
    "BB fell on rates",
    "BB weak as rates bite",
    "CC fell",
    "CC rose",
]


@pytest.fixture(scope="module")
def worked(tmp_path_factory) -> str:
    """Write the input tables and return their folder.

    The data has five signals on a Friday, then closing prices from a Saturday run at another desk and a Tuesday run.
    """
    friday_rows = [
        {
            **dict(zip(COLUMNS, row)),
            "company_name": f"{row[0]} Inc.",
            "reversal_price": 100,
        }
        for row in FRIDAY_SIGNALS
    ]
    close_rows = [
        dict(zip(["run_id", "symbol", "direction", "last_close_price"], row))
        for row in CLOSES
    ]
    all_rows = (
        friday_rows
        + close_rows[:1]
        + [{**row, "reversal_date": "2025-10-13"} for row in close_rows[1:]]
    )
    articles_json = ", ".join(['{"title": "%s"}' % ("x" * 4000)] * 3)
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        signal_runs=[
            {"run_id": 1},
            {"run_id": 2, "started_at": datetime(2025, 10, 11), "desk": "south"},
            {"run_id": 3, "started_at": datetime(2025, 10, 14)},
        ],
        signal_rows=[
            {**row, "row_no": row_no} for row_no, row in enumerate(all_rows, 2)
        ],
        news_articles=[
            {"article_id": article_id, "title": title}
            for article_id, title in enumerate(ARTICLE_TEXTS, 1)
        ],
        search_responses=[
            {
                "response_id": response_id,
                "symbol": symbol,
                "body": f'{{"status": "ok", "articles": [{articles_json}]}}',
            }
            for response_id, symbol in enumerate(["AA", "BB"])
        ],
        model_calls=[{"call_id": 1, "reply": "AA, (BB) and CCC or dd."}],
        config_files=[{"file_path": "prompts/analysis.txt", "file_text": "Outlook"}],
    )


@pytest.fixture
def friday(spark, worked):
    return lambda query, *columns: rows(
        query(spark, worked).filter("run_id = 1"), *columns
    )


def test_company_risk_uses_laplace_smoothing(friday):
    assert friday(
        analyses.company_risk, "symbol", "supporting", "opposing", "risk"
    ) == [
        ("AA", 2, 0, 1 / 4),
        ("BB", 0, 2, 3 / 4),
        ("CC", 1, 1, 2 / 4),
        ("DD", 0, 0, 1 / 2),
        ("EE", 0, 0, 1 / 2),
    ]


def test_reversal_potential_cites_top_supporting_and_opposing_articles(friday):
    assert friday(
        analyses.reversal_potential, "symbol", "potential", "reason_title", "risk_title"
    )[:3] == [
        ("AA", "High", "AA rose on earnings", None),
        ("BB", "Low", None, "BB fell on rates"),
        ("CC", "Medium", "CC fell", "CC rose"),
    ]


def test_move_validation_flags_contradicted_signal_with_high_remaining_share(friday):
    assert friday(
        analyses.move_validation, "symbol", "remaining_share", "verdict", "flagged"
    )[:4] == [
        ("AA", 3 / 4, "supported", False),
        ("BB", 4 / 5, "contradicted", True),
        ("CC", 2 / 6, "mixed", False),
        ("DD", 6 / 7, "no_news", False),
    ]


def test_sectors_rank_by_share_of_downward_signals(friday):
    assert friday(
        analyses.sector_pressure, "pressure_rank", "sector", "down_share", "catalyst"
    ) == [
        (1, "Banks", 1, None),
        (2, "Energy", 1 / 3, "macro"),
        (3, "Unknown", 0, None),
    ]


def test_setups_rank_by_risk_adjusted_daily_move(friday):
    expected = [
        (1, "AA", 3 * 0.75),
        (2, "BB", 4 * 0.25),
        (3, "DD", 2 * 0.5),
        (4, "CC", 1 * 0.5),
    ]
    assert friday(analyses.top_setups, "setup_rank", "symbol", "score") == expected


def test_outlier_fence_is_one_and_a_half_iqr_above_upper_quartile(friday):
    outliers = friday(
        analyses.signal_outliers, "symbol", "measure", "fence", "has_news"
    )
    assert outliers == [("EE", "expected_magnitude_pct", 7 + 1.5 * (7 - 5), False)]


def test_backtest_counts_only_weekdays_within_horizon(friday):
    assert friday(
        analyses.backtest_signal_ratings,
        "symbol",
        "closes",
        "best_move_pct",
        "reached_on",
        "outcome",
    ) == [
        ("AA", 0, None, None, "unknown"),
        ("BB", 0, None, None, "unknown"),
        ("CC", 1, 6, date(2025, 10, 14), "reached"),
        ("DD", 1, 1, None, "open"),
        ("EE", 0, None, None, "unknown"),
    ]


def test_prompt_size_limit_allows_only_two_long_articles(friday):
    assert friday(
        reports.audit_answer_coverage, "symbol", "articles", "articles_sent", "coverage"
    )[:4] == [
        ("AA", 3, 2, "with_news"),
        ("BB", 3, 0, "without_news"),
        ("CC", 0, 0, "omitted"),
        ("DD", 0, 0, "omitted"),
    ]


def test_signal_changes_compare_against_previous_run_of_same_desk(spark, worked):
    tuesday_df = signals.signal_changes_between_runs(spark, worked).filter("run_id = 3")
    changes = dict(rows(tuesday_df, "symbol", "change_kind"))
    assert changes == {
        "AA": "flipped",
        "BB": "dropped",
        "CC": "kept",
        "DD": "kept",
        "EE": "dropped",
        "F": "new",
    }


def test_direction_change_ends_streak(spark, worked):
    streaks_df = signals.direction_streaks(spark, worked).filter(
        "symbol IN ('AA', 'CC')"
    )
    assert rows(streaks_df, "symbol", "first_day", "last_day", "direction") == [
        ("AA", date(2025, 10, 9), date(2025, 10, 9), "up"),
        ("AA", date(2025, 10, 13), date(2025, 10, 13), "down"),
        ("CC", date(2025, 10, 9), date(2025, 10, 13), "down"),
    ]
