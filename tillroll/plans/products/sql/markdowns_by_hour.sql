SELECT category_name, hour, count(*) AS line_count,
    count(*) FILTER (line_total < amount) AS marked_down_lines,
    sum(amount)::BIGINT AS priced_sales,
    sum(greatest(amount - line_total, 0))::BIGINT AS markdown,
    markdown / priced_sales AS markdown_rate
FROM till_lines
WHERE unit_price > 0 AND quantity > 0 AND line_total IS NOT NULL AND hour BETWEEN 0 AND 23
GROUP BY category_name, hour
