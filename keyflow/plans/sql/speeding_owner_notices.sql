-- speeding_owner_notices: reference result in DuckDB SQL over views named after the input tables.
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
),
timers AS (
    SELECT DISTINCT car_id, date_trunc('millisecond', received_at) + INTERVAL 3 SECOND AS fire_at
    FROM readings WHERE speed > 100
),
updates AS (
    SELECT line_id, received_at, parts[1] AS car_id, parts[2] AS name
    FROM (SELECT line_id, received_at, string_split(regexp_replace(line, '\r$', ''), ' ') AS parts FROM owner_lines)
    WHERE parts[1] <> '' AND parts[2] <> ''
),
merged AS (
    SELECT car_id, received_at AS t, 0 AS kind, line_id AS tie, name FROM updates
    UNION ALL
    SELECT car_id, fire_at AS t, 1 AS kind, 0 AS tie, NULL AS name FROM timers
),
known AS (
    SELECT car_id, t AS fire_at, kind,
           last_value(name IGNORE NULLS) OVER (PARTITION BY car_id ORDER BY t, kind, tie
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS name
    FROM merged
)
SELECT car_id, fire_at, coalesce(name, 'Name not found') AS name, name IS NOT NULL AS found
FROM known WHERE kind = 1
