WITH months AS (
    SELECT location, category_name, sale_month, sum(line_total)::BIGINT AS sales
    FROM till_lines
    WHERE location IS NOT NULL AND category_name IS NOT NULL
        AND sale_date IS NOT NULL AND line_total IS NOT NULL
    GROUP BY ALL
), shifted AS (
    SELECT location, category_name, (sale_month + INTERVAL 1 MONTH)::DATE AS sale_month,
        sales AS previous_sales
    FROM months
)
SELECT *, if(previous_sales > 0, (sales - previous_sales) / previous_sales, NULL) AS growth
FROM months LEFT JOIN shifted USING (location, category_name, sale_month)
