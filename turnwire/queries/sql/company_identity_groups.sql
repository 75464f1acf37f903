WITH RECURSIVE uses AS (
    SELECT DISTINCT symbol, term
    FROM signal_rows LEFT JOIN normalize_names USING (company_name)
    WHERE symbol IS NOT NULL
), reach(symbol, other) AS (
    SELECT symbol, symbol FROM uses
    UNION
    SELECT r.symbol, b.symbol FROM reach r JOIN uses a ON a.symbol = r.other JOIN uses b ON b.term = a.term
)
SELECT r.symbol, min(other) AS group_symbol, count(DISTINCT other) AS group_symbols, count(DISTINCT term) AS group_terms
FROM reach r JOIN uses u ON u.symbol = r.other
GROUP BY ALL
