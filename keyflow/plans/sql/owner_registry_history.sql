-- owner_registry_history: reference result in DuckDB SQL over views named after the input tables.
WITH updates AS (
    SELECT received_at, parts[1] AS car_id, arg_max(parts[2], line_id) AS name
    FROM (SELECT line_id, received_at, string_split(regexp_replace(line, '\r$', ''), ' ') AS parts FROM owner_lines)
    WHERE parts[1] <> '' AND parts[2] <> ''
    GROUP BY 1, 2
),
named AS (
    SELECT *, lag(name) OVER (PARTITION BY car_id ORDER BY received_at) AS before FROM updates
)
SELECT car_id, name, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY car_id ORDER BY received_at) AS valid_to
FROM named WHERE before IS DISTINCT FROM name
