-- drop_lines_containing: reference result in DuckDB SQL over views named after the input tables.
SELECT line_id, line FROM text_lines WHERE NOT contains(line, 'abc')
