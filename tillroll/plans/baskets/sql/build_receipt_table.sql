SELECT location, sale_date, receipt_id, count(*) AS line_count,
    count(DISTINCT nullif(jan_code, '')) AS product_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(line_total), 0)::BIGINT AS total_sales,
    coalesce(sum(line_total) FILTER (is_target), 0)::BIGINT AS target_sales,
    bool_or(quantity < 0) IS TRUE AS has_return
FROM first_deliveries
WHERE receipt IS NOT NULL
GROUP BY location, sale_date, receipt_id
