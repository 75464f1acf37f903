SELECT run_id, mover_pos AS pos,
    if(m.article_id IS NULL, 0, row_number() OVER (
        PARTITION BY run_id, row_no ORDER BY mentions DESC, m.published_date DESC, m.article_id))::INT AS article_rank,
    row_no, symbol, expected_magnitude_pct, n.term, m.article_id, mentions, title
FROM latest_rows
LEFT JOIN normalize_names n USING (company_name)
LEFT JOIN term_mentions m ON m.term = n.term AND m.published_date BETWEEN run_date - 7 AND run_date
LEFT JOIN english_articles a ON a.article_id = m.article_id
WHERE mover_pos <= 10 OR NOT has_magnitude
QUALIFY article_rank <= 5
