WITH placed AS (
    SELECT s.*,
        length(digest) + length(section) - sum(length(section)) OVER (PARTITION BY run_id ORDER BY pos DESC) AS ends_at
    FROM digest_sections s JOIN write_news_digests USING (run_id)
    QUALIFY symbol <> '' AND pos = min(pos) OVER (PARTITION BY run_id, symbol)
), entries AS (
    SELECT response_id,
        sum(length(digest_line)) OVER (PARTITION BY response_id ORDER BY article_no DESC) - length(digest_line)
            AS followed_by
    FROM scan_search_articles
), answers AS (
    SELECT * FROM generate_responses WHERE status = 'ok'
), counted AS (
    SELECT run_id, symbol, pos, articles,
        (SELECT count(*) FROM entries e WHERE e.response_id = p.response_id AND ends_at - followed_by <= 10000)::INT
            AS articles_sent,
        (SELECT count(*) FROM answers a WHERE a.run_id = p.run_id
            AND regexp_matches(response, '(^|[^\pL\pN])' || regexp_escape(symbol) || '([^\pL\pN]|$)')) AS naming_answers
    FROM placed p
)
SELECT *, CASE WHEN run_id NOT IN (SELECT run_id FROM answers) THEN 'unanswered' WHEN naming_answers = 0 THEN 'omitted'
    WHEN articles_sent = 0 THEN 'without_news' ELSE 'with_news' END AS coverage
FROM counted
