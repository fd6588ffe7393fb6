-- owner_registry_snapshot: reference result in DuckDB SQL over views named after the input tables.
WITH updates AS (
    SELECT line_id, received_at, parts[1] AS car_id, parts[2] AS name
    FROM (SELECT line_id, received_at, string_split(regexp_replace(line, '\r$', ''), ' ') AS parts FROM owner_lines)
    WHERE parts[1] <> '' AND parts[2] <> ''
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY received_at DESC, line_id DESC) AS rn FROM updates
)
SELECT car_id, name, received_at AS updated_at FROM ranked WHERE rn = 1
