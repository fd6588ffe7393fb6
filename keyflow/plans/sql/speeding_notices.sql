-- speeding_notices: reference result in DuckDB SQL over views named after the input tables.
WITH fields AS (
    SELECT received_at, string_split(line, ' ') AS f FROM speed_lines
),
readings AS (
    SELECT received_at, f[1] AS car_id, CAST(f[2] AS BIGINT) AS speed
    FROM fields
    WHERE len(f) >= 2 AND f[1] <> '' AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
),
timers AS (
    SELECT DISTINCT car_id, date_trunc('millisecond', received_at) + INTERVAL 5 SECOND AS fire_at
    FROM readings WHERE speed > 100
)
SELECT car_id, fire_at, '车牌号是' || car_id || '的车主您好, 您超速了' AS message FROM timers
