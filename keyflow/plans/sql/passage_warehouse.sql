-- passage_warehouse: reference result in DuckDB SQL over views named after the input tables.
WITH export AS (
    SELECT source, string_split(line, ',') AS parts
    FROM (SELECT 1 AS source, file_name, line FROM camera_lines UNION ALL SELECT 2, file_name, line FROM recorder_lines)
    WHERE ends_with(file_name, '.csv') AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
),
export_fields AS (
    SELECT source, len(parts) AS n,
           trim(replace(parts[1], '''', ''), ' ' || chr(9) || chr(13)) AS f0,
           trim(replace(parts[3], '''', ''), ' ' || chr(9) || chr(13)) AS f2,
           trim(replace(parts[5], '''', ''), ' ' || chr(9) || chr(13)) AS f4,
           trim(parts[7], ' ' || chr(9) || chr(13)) AS f6
    FROM export
),
converted AS (
    SELECT source, f0, f2, f4, f6
    FROM export_fields
    WHERE n >= 7 AND f0 <> 'monitor_id' AND f0 <> '' AND f2 <> ''
      AND regexp_full_match(f4, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND try_strptime(f4, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND regexp_full_match(f6, '-?[0-9]+') AND TRY_CAST(f6 AS BIGINT) IS NOT NULL
),
records AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value
    FROM passage_records
),
fields AS (
    SELECT partition, "offset", "timestamp" AS arrival, value IS NULL AS is_null,
           string_split(decode(value), chr(9)) AS parts
    FROM records
),
cleaned AS (
    SELECT partition, "offset", arrival, is_null, len(parts) AS n,
           trim(parts[1], ' ' || chr(13)) AS f0,
           trim(parts[2], ' ' || chr(13)) AS f1,
           trim(parts[3], ' ' || chr(13)) AS f2,
           trim(parts[4], ' ' || chr(13)) AS f3
    FROM fields
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f2, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN try_strptime(f2, '%Y-%m-%d %H:%M:%S') END AS t,
           CASE WHEN regexp_full_match(f3, '-?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS s
    FROM cleaned
),
parsed AS (
    SELECT partition, "offset", arrival, f0, f1, t, s,
           CASE WHEN is_null THEN 'null_value'
                WHEN n < 4 THEN 'too_few_fields'
                WHEN f0 = '' OR f1 = '' THEN 'empty_field'
                WHEN t IS NULL THEN 'bad_time'
                WHEN s IS NULL THEN 'bad_speed'
                ELSE 'ok' END AS status
    FROM typed
),
valid AS (
    SELECT partition, "offset", arrival, f0 AS monitor_id, f1 AS car_id, t AS event_time, s AS speed
    FROM parsed WHERE status = 'ok'
),
reports AS (
    SELECT 0 AS source, monitor_id, car_id, event_time, speed FROM valid
    UNION ALL
    SELECT source, f0, f2, strptime(f4, '%Y-%m-%d %H:%M:%S'), CAST(f6 AS BIGINT) FROM converted
),
marked AS (
    SELECT *, lag(event_time) OVER (PARTITION BY monitor_id, car_id ORDER BY event_time) AS before FROM reports
),
numbered AS (
    SELECT *, sum(CASE WHEN before >= event_time - INTERVAL 5 SECOND THEN 0 ELSE 1 END)
              OVER (PARTITION BY monitor_id, car_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS passage
    FROM marked
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY monitor_id, car_id, passage ORDER BY source, event_time, speed) AS rank
    FROM numbered
)
SELECT monitor_id, car_id,
       max(event_time) FILTER (WHERE rank = 1) AS event_time, max(speed) FILTER (WHERE rank = 1) AS speed,
       count(*) FILTER (WHERE source = 0) AS topic_reports,
       count(*) FILTER (WHERE source = 1) AS export_reports,
       count(*) FILTER (WHERE source = 2) AS recorder_reports
FROM ranked GROUP BY monitor_id, car_id, passage
