-- passage_export_etl: reference result in DuckDB SQL over views named after the input tables.
WITH export AS (
    SELECT line_id, string_split(line, ',') AS parts
    FROM camera_lines
    WHERE ends_with(file_name, '.csv') AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
),
export_fields AS (
    SELECT line_id, len(parts) AS n,
           trim(replace(parts[1], '''', ''), ' ' || chr(9) || chr(13)) AS f0,
           trim(replace(parts[3], '''', ''), ' ' || chr(9) || chr(13)) AS f2,
           trim(replace(parts[5], '''', ''), ' ' || chr(9) || chr(13)) AS f4,
           trim(parts[7], ' ' || chr(9) || chr(13)) AS f6
    FROM export
),
converted AS (
    SELECT line_id, f0, f2, f4, f6, f0 || chr(9) || f2 || chr(9) || f4 || chr(9) || f6 AS out_line
    FROM export_fields
    WHERE n >= 7 AND f0 <> 'monitor_id' AND f0 <> '' AND f2 <> ''
      AND regexp_full_match(f4, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND try_strptime(f4, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND regexp_full_match(f6, '-?[0-9]+') AND TRY_CAST(f6 AS BIGINT) IS NOT NULL
)
SELECT line_id, out_line FROM converted
