WITH sides AS (
    SELECT location, sale_date, category_name, line_total AS was, 0 AS now FROM first_deliveries
    UNION ALL
    SELECT location, sale_date, category_name, 0, line_total FROM corrected_lines
)
SELECT location, sale_date,
    sum(if(category_name IN (FROM nutrition), was, 0))::BIGINT AS target_before,
    sum(was)::BIGINT AS total_before,
    sum(if(category_name IN (FROM nutrition), now, 0))::BIGINT AS target_after,
    sum(now)::BIGINT AS total_after,
    sum(if(category_name IN (FROM nutrition), now, 0)) / nullif(sum(now), 0) AS share_after
FROM sides
WHERE location IS NOT NULL AND sale_date IS NOT NULL AND was + now IS NOT NULL
GROUP BY location, sale_date
HAVING sum(now - was) <> 0 OR sum(if(category_name IN (FROM nutrition), now - was, 0)) <> 0
