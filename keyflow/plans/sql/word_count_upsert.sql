-- word_count_upsert: reference result in DuckDB SQL over views named after the input tables.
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
),
totals AS (SELECT word, count(*) AS total FROM words GROUP BY word)
SELECT w.word, CASE WHEN t.word IS NOT NULL THEN t.total ELSE w."count" END AS "count"
FROM word_totals w LEFT JOIN totals t ON w.word = t.word
UNION ALL
SELECT t.word, t.total FROM totals t WHERE t.word NOT IN (SELECT word FROM word_totals)
