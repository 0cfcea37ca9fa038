SELECT location, sum(if(is_target, line_total, 0))::BIGINT AS target_sales,
    sum(line_total)::BIGINT AS total_sales, target_sales / nullif(total_sales, 0) AS share
FROM valid_lines
GROUP BY location
