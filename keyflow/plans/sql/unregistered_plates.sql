-- unregistered_plates: reference result in DuckDB SQL over views named after the input tables.
WITH updates AS (
    SELECT line_id, received_at, parts[1] AS car_id, parts[2] AS name
    FROM (SELECT line_id, received_at, string_split(regexp_replace(line, '\r$', ''), ' ') AS parts FROM owner_lines)
    WHERE parts[1] <> '' AND parts[2] <> ''
),
questions AS (
    SELECT line_id, received_at, trim(line, ' ' || chr(9) || chr(13)) AS car_id FROM plate_queries
)
SELECT car_id, count(*) AS queries, min(received_at) AS first_asked
FROM questions
WHERE car_id <> '' AND car_id NOT IN (SELECT car_id FROM updates)
GROUP BY car_id
