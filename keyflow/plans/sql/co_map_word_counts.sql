-- co_map_word_counts: reference result in DuckDB SQL over views named after the input tables.
WITH stripped AS (
    SELECT line_id, channel, received_at, line,
           regexp_replace(line, '[ \t\n\v\f\r]+$', '') AS body
    FROM text_lines
),
tokenized AS (
    SELECT line_id, channel, received_at,
           CASE WHEN line = '' THEN ['']
                WHEN body = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(body, '[ \t\n\v\f\r]+') END AS toks
    FROM stripped
),
words AS (
    SELECT line_id, channel, received_at,
           unnest(generate_series(0, len(toks) - 1)) AS pos, unnest(toks) AS word
    FROM tokenized
)
SELECT CASE channel WHEN 'feed-a' THEN 'left' ELSE 'right' END AS side, word, count(*) AS "count"
FROM words WHERE channel IN ('feed-a', 'feed-b') GROUP BY 1, 2
