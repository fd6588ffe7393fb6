-- shard_rescale: reference result in DuckDB SQL over views named after the input tables.
WITH cleaned AS (
    SELECT line_id, received_at, trim(line, ' ' || chr(9) || chr(13)) AS t FROM number_lines
),
parsed AS (
    SELECT line_id, received_at,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS x
    FROM cleaned
),
numbers AS (SELECT line_id, received_at, x FROM parsed WHERE x IS NOT NULL),
ranked AS (SELECT line_id, x, row_number() OVER (ORDER BY received_at, line_id) - 1 AS r FROM numbers)
SELECT line_id, x, CAST(r % 2 AS INTEGER) AS in_shard, CAST(2 * (r % 2) + (r // 2) % 2 AS INTEGER) AS out_shard
FROM ranked
