SELECT location, sale_date, receipt_id, count(*) AS line_count,
    coalesce(sum(line_total), 0)::BIGINT AS total_sales, max(received_at) AS completed_at,
    if(total_sales > 0, 'large_sale', 'large_refund') AS kind
FROM first_deliveries
WHERE receipt IS NOT NULL
GROUP BY location, sale_date, receipt_id
HAVING total_sales >= 10000 OR total_sales <= -1000
