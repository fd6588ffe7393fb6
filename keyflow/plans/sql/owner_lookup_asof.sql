-- owner_lookup_asof: reference result in DuckDB SQL over views named after the input tables.
WITH updates AS (
    SELECT line_id, received_at, parts[1] AS car_id, parts[2] AS name
    FROM (SELECT line_id, received_at, string_split(regexp_replace(line, '\r$', ''), ' ') AS parts FROM owner_lines)
    WHERE parts[1] <> '' AND parts[2] <> ''
),
questions AS (
    SELECT line_id, received_at, trim(line, ' ' || chr(9) || chr(13)) AS car_id FROM plate_queries
),
merged AS (
    SELECT car_id, received_at, 0 AS kind, line_id, name FROM updates
    UNION ALL
    SELECT car_id, received_at, 1 AS kind, line_id, NULL AS name FROM questions
),
known AS (
    SELECT line_id, car_id, kind,
           last_value(name IGNORE NULLS) OVER (PARTITION BY car_id ORDER BY received_at, kind, line_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS name
    FROM merged
)
SELECT line_id, car_id, coalesce(name, 'Name not found') AS name, name IS NOT NULL AS found
FROM known WHERE kind = 1
