SELECT
    CASE WHEN area_type IS NULL THEN 'chain' WHEN location IS NULL THEN 'area'
        WHEN sale_month IS NULL THEN 'location' ELSE 'month' END AS grain,
    area_type, location, sale_month, sum(if(is_target, line_total, 0))::BIGINT AS target_sales,
    sum(line_total)::BIGINT AS total_sales, target_sales / nullif(total_sales, 0) AS share
FROM till_lines
WHERE location IS NOT NULL AND sale_date IS NOT NULL AND line_total IS NOT NULL
GROUP BY ROLLUP (area_type, location, sale_month)
HAVING count(*) > 0
