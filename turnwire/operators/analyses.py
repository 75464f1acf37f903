"""Rule-based analyses of the signals in a report.

An ``evidence`` DataFrame holds selected signals with their ``top_articles``, as returned by `with_news_evidence`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import skew_aware_join
from turnwire.functions.dates import week_start
from turnwire.operators.corpus import CATALYSTS, LEADING_CATALYST_SQL, with_sentiment
from turnwire.operators.news import DAYS_BACK, with_search_keys, with_top_articles
from turnwire.operators.ordering import first_per_key, number_rows, top_k
from turnwire.sources.lexicon import Lexicon

TOP_SETUP_COUNT = 10
MEASURES = ("expected_magnitude_pct", "expected_duration_days", "hr1_value")

# One-sided Tukey fence: the lower fence for HR1, the upper fence for the other measures.
OUTLIER_FENCE_SQL = (
    "if(measure = 'hr1_value', q1 - 1.5D * (q3 - q1), q3 + 1.5D * (q3 - q1))"
)


def with_news_evidence(
    selected: DataFrame,
    articles: DataFrame,
    lexicon: Lexicon,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Add each signal's top articles, their sentiment, and the derived risk, potential and verdict.

    An article is ``supporting`` if the sign of its sentiment matches the signal's direction and ``opposing`` if it is
    the opposite. ``risk`` is the share of opposing articles with add-one smoothing, so it is 0.5 when there are neither.
    """
    signals = with_top_articles(
        with_search_keys(selected, lexicon),
        with_sentiment(articles, lexicon),
        ["title", "sentiment", "catalyst"],
        days_back,
    )
    sign_sql = "CASE lower(direction) WHEN 'up' THEN 1 WHEN 'down' THEN -1 ELSE 0 END"
    with_counts = signals.selectExpr(
        "*",
        f"filter(top_articles, article -> article.sentiment * {sign_sql} > 0) AS in_favour",
        f"filter(top_articles, article -> article.sentiment * {sign_sql} < 0) AS against",
    ).selectExpr(
        "* EXCEPT (in_favour, against)",
        "bigint(size(top_articles)) AS articles",
        "bigint(size(in_favour)) AS supporting",
        "bigint(size(against)) AS opposing",
        "get(in_favour, 0).article_id AS reason_article_id",
        "get(in_favour, 0).title AS reason_title",
        "get(against, 0).article_id AS risk_article_id",
        "get(against, 0).title AS risk_title",
        "try_divide(remaining_magnitude_pct, expected_magnitude_pct) AS remaining_share",
    )
    return with_counts.selectExpr(
        "*",
        "(opposing + 1) / (supporting + opposing + 2) AS risk",
        """CASE WHEN 3 * (opposing + 1) <= supporting + opposing + 2 THEN 'High'
            WHEN 3 * (opposing + 1) >= 2 * (supporting + opposing + 2) THEN 'Low' ELSE 'Medium' END AS potential""",
        """CASE WHEN articles = 0 THEN 'no_news' WHEN supporting > opposing THEN 'supported'
            WHEN opposing > supporting THEN 'contradicted' ELSE 'mixed' END AS verdict""",
        "(opposing > supporting AND remaining_share >= 0.5D) IS TRUE AS flagged",
    )


def sector_pressure(evidence: DataFrame) -> DataFrame:
    """Rank each run's sectors by their share of downward signals, then by those signals' mean magnitude."""
    is_down = "lower(direction) = 'down'"
    sector_stats = evidence.groupBy(
        "run_id", F.expr("coalesce(sector, 'Unknown') AS sector")
    ).agg(
        F.expr("count(*) AS signals"),
        F.expr(f"count_if({is_down}) AS down_signals"),
        F.expr(f"count_if({is_down}) / count(*) AS down_share"),
        F.expr(
            f"avg(expected_magnitude_pct) FILTER (WHERE {is_down}) AS mean_down_magnitude"
        ),
        *[
            F.expr(
                f"sum(size(filter(top_articles, article -> article.catalyst = '{kind}'))) AS {kind}_hits"
            )
            for kind in CATALYSTS
        ],
    )
    return sector_stats.selectExpr(
        f"* EXCEPT ({', '.join(f'{kind}_hits' for kind in CATALYSTS)})",
        """dense_rank() OVER (PARTITION BY run_id ORDER BY down_share DESC, round(mean_down_magnitude, 9) DESC)
            AS pressure_rank""",
        f"{LEADING_CATALYST_SQL} AS catalyst",
    )


def top_setups(evidence: DataFrame, limit: int = TOP_SETUP_COUNT) -> DataFrame:
    """Return each run's top ``limit`` signals by risk-adjusted remaining magnitude per day."""
    score = F.expr("remaining_magnitude_pct / greatest(remaining_days, 1) * (1 - risk)")
    scored = evidence.dropna(
        subset=["remaining_magnitude_pct", "remaining_days"]
    ).withColumn("score", score)
    top_setups = top_k(
        scored, ["run_id"], [F.round("score", 9).desc(), "row_no"], limit, "setup_rank"
    )
    return top_setups.selectExpr(
        "run_id",
        "setup_rank",
        "row_no",
        "symbol",
        "score",
        "risk",
        "top_articles.article_id AS article_ids",
    )


def unpivot_measures(signals: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per signal and non-null measure."""
    values = [F.col(measure).cast("double") for measure in MEASURES]
    return signals.unpivot(list(id_columns), values, "measure", "measure_value").filter(
        "measure_value IS NOT NULL"
    )


def compute_run_fences(selected: DataFrame, large_runs: DataFrame | None) -> DataFrame:
    """Compute the outlier ``fence`` for each run and measure from exact, linearly interpolated quartiles.

    Quartiles are interpolated between the values at adjacent ranks. Runs in ``large_runs`` are ranked across multiple
    partitions, so no single task processes a whole run.
    """
    if large_runs is None:
        return _compute_fences(selected, small_runs=True)
    small_df, large_df = (
        selected.join(large_runs, "run_id", how) for how in ("left_anti", "left_semi")
    )
    return _compute_fences(small_df, small_runs=True).unionByName(
        _compute_fences(large_df, small_runs=False)
    )


def _compute_fences(selected: DataFrame, small_runs: bool) -> DataFrame:
    group_keys = ["run_id", "measure"]
    values = unpivot_measures(selected, "run_id", "row_no")
    ranked = number_rows(
        values, group_keys, ["measure_value", "row_no"], "place", small_runs
    )
    if small_runs:
        with_group_size = ranked.withColumn(
            "size", F.expr("count(*) OVER (PARTITION BY run_id, measure)")
        )
    else:
        with_group_size = skew_aware_join(
            ranked,
            values.groupBy(*group_keys).agg(F.expr("count(*) AS size")),
            group_keys,
        )

    def quantile_sql(probability: float) -> str:
        position = f"(1 + (size - 1) * {probability}D)"
        lower = f"max(measure_value) FILTER (WHERE place = floor({position}))"
        upper = f"max(measure_value) FILTER (WHERE place = ceil({position}))"
        return f"{lower} + ({upper} - {lower}) * max({position} % 1)"

    return (
        with_group_size.groupBy(*group_keys)
        .agg(
            F.expr(f"{quantile_sql(0.25)} AS q1"), F.expr(f"{quantile_sql(0.75)} AS q3")
        )
        .selectExpr(*group_keys, f"round({OUTLIER_FENCE_SQL}, 9) AS fence")
    )


def signal_outliers(signals: DataFrame, fences: DataFrame) -> DataFrame:
    """Return one row per signal and measure outside its run's fence. ``signals`` must have a ``top_articles`` column."""
    with_news_flag = signals.withColumn("has_news", F.expr("size(top_articles) > 0"))
    values = unpivot_measures(with_news_flag, "run_id", "row_no", "symbol", "has_news")
    return (
        skew_aware_join(values, fences, ["run_id", "measure"])
        .filter(
            "if(measure = 'hr1_value', measure_value < fence, measure_value > fence)"
        )
        .select(
            "run_id",
            "row_no",
            "measure",
            "symbol",
            "measure_value",
            "fence",
            "has_news",
        )
    )


def compute_rating_agreement(evidence: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the distribution of the model's latest ratings for each week and rule-based potential."""
    newest_first = [
        F.desc(column) for column in ("called_at", "call_id", "table_no", "row_no")
    ]
    latest_ratings = first_per_key(
        ratings.filter("rating IS NOT NULL"), ["run_id", "symbol"], newest_first
    )
    return (
        skew_aware_join(
            evidence,
            latest_ratings.select("run_id", "symbol", "rating"),
            ["run_id", "symbol"],
            "left",
        )
        .withColumns(
            {
                "week_start": week_start("started_at"),
                "model_rating": F.expr("coalesce(rating, 'Unrated')"),
            }
        )
        .groupBy("week_start", "potential", "model_rating")
        .agg(F.expr("count(*) AS signals"))
        .withColumn(
            "share",
            F.expr("signals / sum(signals) OVER (PARTITION BY week_start, potential)"),
        )
    )
