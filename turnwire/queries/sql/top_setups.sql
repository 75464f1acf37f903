WITH scored AS (
    SELECT run_id, row_no, s.symbol, remaining_magnitude_pct / greatest(remaining_days, 1) * (1 - risk) AS score, risk
    FROM selected_signals s JOIN company_risk USING (run_id, row_no)
    WHERE remaining_magnitude_pct IS NOT NULL AND remaining_days IS NOT NULL
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY round(score, 9) DESC, row_no)::INT AS setup_rank, row_no,
    symbol, score, risk, coalesce(ids, []) AS article_ids
FROM scored
LEFT JOIN (SELECT run_id, row_no, list(article_id ORDER BY article_rank) AS ids FROM top_articles GROUP BY ALL)
    USING (run_id, row_no)
QUALIFY setup_rank <= 10
