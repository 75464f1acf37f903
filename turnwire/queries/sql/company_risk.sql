SELECT run_id, row_no, s.symbol, direction, count(article_id) AS articles, count(*) FILTER (stance > 0) AS supporting,
    count(*) FILTER (stance < 0) AS opposing, (opposing + 1) / (supporting + opposing + 2) AS risk
FROM selected_signals s LEFT JOIN weighed_articles USING (run_id, row_no)
GROUP BY run_id, row_no, s.symbol, direction
