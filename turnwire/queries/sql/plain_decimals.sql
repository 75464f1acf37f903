-- The selected prices and indicators, written without an exponent.
WITH numbers AS (
    SELECT DISTINCT unnest([reversal_price, hr1_value, last_close_price])::VARCHAR AS shortest FROM selected_signals
), parts AS (
    SELECT shortest, regexp_extract(shortest, '^-?') AS minus,
        regexp_replace(shortest, 'e.*|\D', '', 'g') AS digits,
        try_cast(split_part(shortest, 'e', 2) AS INT) AS power
    FROM numbers
)
SELECT shortest, CASE
    WHEN power IS NULL THEN shortest
    WHEN power < 0 THEN minus || '0.' || repeat('0', -power - 1) || digits
    ELSE minus || rpad(digits, power + 1, '0') || '.0' END AS plain
FROM parts
