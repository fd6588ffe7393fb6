-- threshold_routes: reference result in DuckDB SQL over views named after the input tables.
WITH cleaned AS (
    SELECT line_id, received_at, trim(line, ' ' || chr(9) || chr(13)) AS t FROM number_lines
),
parsed AS (
    SELECT line_id, received_at,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS x
    FROM cleaned
),
numbers AS (SELECT line_id, received_at, x FROM parsed WHERE x IS NOT NULL)
SELECT line_id,
       CASE WHEN x > 100 THEN 'main' WHEN x > 50 THEN 'gt' ELSE 'lt' END AS route,
       CASE WHEN x > 100 THEN CAST(x AS VARCHAR)
            WHEN x > 50 THEN CAST(x AS VARCHAR) || ' gt'
            ELSE CAST(x AS VARCHAR) || ' lt' END AS text
FROM numbers
