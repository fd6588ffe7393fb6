-- parity_running_sum: reference result in DuckDB SQL over views named after the input tables.
WITH cleaned AS (
    SELECT line_id, received_at, trim(line, ' ' || chr(9) || chr(13)) AS t FROM number_lines
),
parsed AS (
    SELECT line_id, received_at,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS x
    FROM cleaned
),
numbers AS (SELECT line_id, received_at, x FROM parsed WHERE x IS NOT NULL)
SELECT line_id, CAST(x % 2 AS INTEGER) AS key,
       CAST(sum(CAST(x AS DECIMAL(38, 0))) OVER (PARTITION BY x % 2 ORDER BY received_at, line_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 0)) AS running
FROM numbers
