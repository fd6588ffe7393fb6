-- export_file_scan: reference result in DuckDB SQL over views named after the input tables.
SELECT line_id, file_name, line FROM camera_lines
WHERE NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
