-- car_last_position: reference result in DuckDB SQL over views named after the input tables.
WITH records AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value
    FROM passage_records
),
fields AS (
    SELECT partition, "offset", "timestamp" AS arrival, value IS NULL AS is_null,
           string_split(decode(value), chr(9)) AS parts
    FROM records
),
cleaned AS (
    SELECT partition, "offset", arrival, is_null, len(parts) AS n,
           trim(parts[1], ' ' || chr(13)) AS f0,
           trim(parts[2], ' ' || chr(13)) AS f1,
           trim(parts[3], ' ' || chr(13)) AS f2,
           trim(parts[4], ' ' || chr(13)) AS f3
    FROM fields
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f2, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN try_strptime(f2, '%Y-%m-%d %H:%M:%S') END AS t,
           CASE WHEN regexp_full_match(f3, '-?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS s
    FROM cleaned
),
parsed AS (
    SELECT partition, "offset", arrival, f0, f1, t, s,
           CASE WHEN is_null THEN 'null_value'
                WHEN n < 4 THEN 'too_few_fields'
                WHEN f0 = '' OR f1 = '' THEN 'empty_field'
                WHEN t IS NULL THEN 'bad_time'
                WHEN s IS NULL THEN 'bad_speed'
                ELSE 'ok' END AS status
    FROM typed
),
valid AS (
    SELECT partition, "offset", arrival, f0 AS monitor_id, f1 AS car_id, t AS event_time, s AS speed
    FROM parsed WHERE status = 'ok'
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY car_id ORDER BY event_time DESC, arrival DESC, partition DESC, "offset" DESC) AS rn,
           count(*) OVER (PARTITION BY car_id) AS passages
    FROM valid
)
SELECT car_id, monitor_id, event_time, speed, passages FROM ranked WHERE rn = 1
