SELECT location, sale_date,
    (sum(amount) FILTER (received_at < TIMESTAMP '2024-03-01'))::BIGINT AS sales_before,
    sum(amount)::BIGINT AS sales,
    CASE WHEN sales_before IS NULL THEN 'new' WHEN sales_before = sales THEN 'unchanged'
        ELSE 'restated' END AS status
FROM till_lines
WHERE is_target AND location IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL
GROUP BY location, sale_date
