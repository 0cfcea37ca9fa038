SELECT location, buyer_sex, buyer_age, sum(if(is_target, line_total, 0))::BIGINT AS target_sales,
    sum(line_total)::BIGINT AS total_sales, target_sales / nullif(total_sales, 0) AS share
FROM till_lines
WHERE location IS NOT NULL AND line_total IS NOT NULL
GROUP BY location, buyer_sex, buyer_age
