-- The lines of the model's answers, each with the number of its block.
WITH lines AS (
    SELECT call_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT DISTINCT call_id, string_split(reply, E'\n') AS pieces FROM model_calls WHERE outcome = 'ok')
), marked AS (
    SELECT *, regexp_matches(line, '^[\t-\r\x1c-\x1f\x85\pZ]*\|') AS in_table,
        in_table AND lag(in_table, 1, false) OVER (PARTITION BY call_id ORDER BY line_no) AS continues
    FROM lines
)
SELECT *, (count(*) FILTER (NOT continues) OVER (PARTITION BY call_id ORDER BY line_no))::INT AS block_no FROM marked
