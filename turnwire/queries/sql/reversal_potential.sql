WITH leading_articles AS (
    SELECT run_id, row_no, sign(stance) AS side, article_id, title
    FROM weighed_articles
    QUALIFY row_number() OVER (PARTITION BY run_id, row_no, side ORDER BY article_rank) = 1
)
SELECT run_id, row_no, symbol,
    CASE WHEN risk <= 1 / 3 THEN 'High' WHEN risk >= 2 / 3 THEN 'Low' ELSE 'Medium' END AS potential,
    pro.article_id AS reason_article_id, pro.title AS reason_title, con.article_id AS risk_article_id,
    con.title AS risk_title
FROM company_risk
LEFT JOIN (SELECT * FROM leading_articles WHERE side = 1) pro USING (run_id, row_no)
LEFT JOIN (SELECT * FROM leading_articles WHERE side = -1) con USING (run_id, row_no)
