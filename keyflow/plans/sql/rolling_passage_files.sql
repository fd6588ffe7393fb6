-- rolling_passage_files: reference result in DuckDB SQL over views named after the input tables.
SELECT strftime("timestamp", '%Y-%m-%d--%H') AS bucket, decode(value) AS line
FROM (SELECT DISTINCT ON (partition, "offset") "timestamp", value FROM passage_records)
WHERE value IS NOT NULL
