SELECT file_name, count(*) FILTER (reason IS NULL) AS loaded_lines,
    count(reason) AS quarantined_lines,
    coalesce(sum(line_total) FILTER (reason IS NULL), 0)::BIGINT AS total_sales
FROM inspected_lines
GROUP BY file_name
