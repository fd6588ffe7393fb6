-- passage_topic_decode: reference result in DuckDB SQL over views named after the input tables.
SELECT DISTINCT ON (partition, "offset")
       partition, "offset", "timestamp", decode(key) AS key_text, decode(value) AS value_text
FROM passage_records
