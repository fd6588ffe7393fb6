-- car_speed_totals: reference result in DuckDB SQL over views named after the input tables.
WITH tokens AS (
    SELECT line_id, received_at,
           regexp_split_to_array(trim(line, ' ' || chr(9) || chr(13)), '[ \t]+') AS toks
    FROM speed_lines
),
parsed AS (
    SELECT line_id, received_at, toks,
           CASE WHEN len(toks) <> 2 THEN 'bad_shape'
                WHEN NOT regexp_full_match(toks[2], '-?[0-9]+') OR TRY_CAST(toks[2] AS BIGINT) IS NULL THEN 'bad_speed'
                ELSE 'ok' END AS status
    FROM tokens
),
readings AS (
    SELECT line_id, received_at, toks[1] AS car_id, CAST(toks[2] AS BIGINT) AS speed
    FROM parsed WHERE status = 'ok'
)
SELECT car_id, count(*) AS readings, CAST(sum(speed) AS BIGINT) AS total FROM readings GROUP BY car_id
