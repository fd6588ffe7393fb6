-- countdown_iterate: reference result in DuckDB SQL over views named after the input tables.
WITH cleaned AS (
    SELECT line_id, received_at, trim(line, ' ' || chr(9) || chr(13)) AS t FROM number_lines
),
parsed AS (
    SELECT line_id, received_at,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS x
    FROM cleaned
),
numbers AS (SELECT line_id, received_at, x FROM parsed WHERE x IS NOT NULL)
SELECT line_id, x,
       CASE WHEN x > 1000 THEN NULL ELSE least(x, 0) END AS result,
       CASE WHEN x > 1000 THEN 1000 ELSE greatest(x, 1) END AS passes,
       CASE WHEN x > 1000 THEN 'capped' ELSE 'done' END AS status
FROM numbers
