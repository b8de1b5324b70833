-- Needs `files`. Each file's status and JSON objects (`payloads`), and the rows that it gives (`landed`).
pieces AS (
    SELECT * EXCLUDE (content),
        CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' ELSE false END AS is_array,
        CASE WHEN is_array THEN json_extract(content, '$[*]')::VARCHAR[]
            ELSE list_filter(string_split(content, chr(10)), lambda line: NOT regexp_full_match(line, '[ \t\r]*'))
        END AS elements
    FROM files
),
payloads AS (
    SELECT *,
        CASE WHEN len(elements) = 0 THEN if(is_array, 'empty', 'blank')
            WHEN list_bool_and([coalesce(json_valid(e) AND regexp_matches(e, '^\s*\{'), false) FOR e IN elements])
                THEN if(is_array, 'array', 'lines')
            ELSE 'malformed' END AS status
    FROM pieces
),
landed AS (
    SELECT * EXCLUDE (record), file_path AS source_file, record ->> 'data' AS raw_date, record ->> 'valor' AS raw_value
    FROM (SELECT * EXCLUDE (elements), unnest(if(status = 'malformed', ['{}'], elements)) AS record FROM payloads)
)
