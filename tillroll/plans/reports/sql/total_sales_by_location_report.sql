SELECT location, sum(line_total)::BIGINT AS total_sales,
    location || chr(9) || total_sales AS report_line
FROM valid_lines
GROUP BY location
