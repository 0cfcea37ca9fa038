SELECT file_name, count(*) AS line_count, count(reason) AS malformed_lines,
    min(line_no) FILTER (reason IS NOT NULL) AS first_malformed_line_no,
    malformed_lines = 0 AS accepted, if(accepted, line_count, 0) AS loaded_lines
FROM inspected_lines
GROUP BY file_name
