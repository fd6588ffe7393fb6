-- co_flat_map_tokens: reference result in DuckDB SQL over views named after the input tables.
WITH stripped AS (
    SELECT line_id, channel, line, regexp_replace(line, ' +$', '') AS body FROM text_lines
),
tokenized AS (
    SELECT line_id, channel,
           CASE WHEN line = '' THEN ['']
                WHEN body = '' THEN []::VARCHAR[]
                ELSE string_split(body, ' ') END AS toks
    FROM stripped
),
tokens AS (
    SELECT line_id, channel, unnest(generate_series(0, len(toks) - 1)) AS pos, unnest(toks) AS token
    FROM tokenized
)
SELECT CASE channel WHEN 'feed-a' THEN 'first' ELSE 'second' END AS side, line_id, CAST(pos AS INTEGER) AS pos, token
FROM tokens WHERE channel IN ('feed-a', 'feed-b')
