-- top_urls: reference result in DuckDB SQL over views named after the input tables.
WITH trimmed AS (
    SELECT trim(decode(value), ' ' || chr(9) || chr(13) || chr(10)) AS s FROM url_records
),
clicks AS (
    SELECT toks[1] AS url, toks[2] AS referer
    FROM (SELECT regexp_split_to_array(s, '[ \t\r\n]+') AS toks FROM trimmed WHERE s <> '')
    WHERE len(toks) >= 2
),
counts AS (SELECT url, count(*) AS n FROM clicks GROUP BY url),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, url) AS INTEGER) AS rank, url, n FROM counts)
SELECT rank, url, n FROM ranked WHERE rank <= 20
