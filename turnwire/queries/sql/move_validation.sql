SELECT run_id, row_no, s.symbol, remaining_magnitude_pct / nullif(expected_magnitude_pct, 0) AS remaining_share,
    CASE WHEN articles = 0 THEN 'no_news' WHEN supporting > opposing THEN 'supported'
        WHEN supporting < opposing THEN 'contradicted' ELSE 'mixed' END AS verdict,
    coalesce(verdict = 'contradicted' AND remaining_share >= 0.5, false) AS flagged
FROM selected_signals s JOIN company_risk USING (run_id, row_no)
