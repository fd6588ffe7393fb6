-- site_referrals: reference result in DuckDB SQL over views named after the input tables.
WITH trimmed AS (
    SELECT trim(decode(value), ' ' || chr(9) || chr(13) || chr(10)) AS s FROM url_records
),
clicks AS (
    SELECT toks[1] AS url, toks[2] AS referer
    FROM (SELECT regexp_split_to_array(s, '[ \t\r\n]+') AS toks FROM trimmed WHERE s <> '')
    WHERE len(toks) >= 2
),
hosts AS (
    SELECT translate(CASE WHEN contains(url, '://') THEN regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*') ELSE '' END, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site,
           translate(CASE WHEN contains(referer, '://') THEN regexp_extract(substr(referer, strpos(referer, '://') + 3), '^[^/?#]*') ELSE '' END, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS referrer
    FROM clicks
),
pairs AS (
    SELECT site, referrer, count(*) AS clicks FROM hosts WHERE site <> '' GROUP BY 1, 2
)
SELECT site, referrer, clicks, clicks / sum(clicks) OVER (PARTITION BY site) AS share FROM pairs
