-- monitor_minute_cells: reference result in DuckDB SQL over views named after the input tables.
WITH records AS (
    SELECT DISTINCT ON (partition, "offset") "timestamp", value FROM passage_records
),
monitors AS (
    SELECT trim(string_split(decode(value), chr(9))[1], ' ') AS row_key,
           strftime("timestamp", '%Y%m%d%H%M') AS qualifier
    FROM records WHERE value IS NOT NULL
),
per_minute AS (
    SELECT row_key, qualifier, count(*) AS n FROM monitors WHERE row_key <> '' GROUP BY 1, 2
)
SELECT row_key, 'count' AS family, qualifier,
       CAST(sum(n) OVER (PARTITION BY row_key ORDER BY qualifier ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS value
FROM per_minute
