WITH placed AS (
    SELECT call_id, line_no, dense_rank() OVER (PARTITION BY call_id ORDER BY block_no)::INT AS table_no,
        min(line_no) OVER block AS first_line,
        min(line_no) FILTER (regexp_full_match(line, '[-|:\t-\r\x1c-\x1f\x85\pZ]*')) OVER block AS separator_line,
        list_filter(list_transform(string_split(line, '|'), lambda cell:
            regexp_replace(cell, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
        ), lambda cell: cell <> '') AS cells
    FROM reply_lines
    WHERE in_table
    WINDOW block AS (PARTITION BY call_id, block_no)
), kept AS (
    SELECT call_id, table_no, cells, separator_line IS NOT NULL AND line_no = first_line AS is_header,
        row_number() OVER (PARTITION BY call_id, table_no ORDER BY line_no)::INT AS row_no,
        greatest(max(len(cells)) OVER (PARTITION BY call_id, table_no), 1) AS width
    FROM placed
    WHERE line_no = first_line OR line_no > coalesce(separator_line, 0)
)
SELECT call_id, table_no, row_no, column_no, is_header, coalesce(cells[column_no], '') AS cell_text
FROM (SELECT *, unnest(generate_series(1, width))::INT AS column_no FROM kept)
