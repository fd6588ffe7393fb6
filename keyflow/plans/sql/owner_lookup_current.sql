-- owner_lookup_current: reference result in DuckDB SQL over views named after the input tables.
WITH updates AS (
    SELECT line_id, received_at, parts[1] AS car_id, parts[2] AS name
    FROM (SELECT line_id, received_at, string_split(regexp_replace(line, '\r$', ''), ' ') AS parts FROM owner_lines)
    WHERE parts[1] <> '' AND parts[2] <> ''
),
questions AS (
    SELECT line_id, received_at, trim(line, ' ' || chr(9) || chr(13)) AS car_id FROM plate_queries
),
snapshot AS (
    SELECT car_id, name FROM (
        SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY received_at DESC, line_id DESC) AS rn FROM updates
    ) WHERE rn = 1
)
SELECT q.line_id, q.car_id, coalesce(s.name, 'Name not found') AS name, s.name IS NOT NULL AS found
FROM questions q LEFT JOIN snapshot s ON q.car_id = s.car_id
