SELECT category_name, maker, sum(quantity)::BIGINT AS units, sum(amount)::BIGINT AS sales,
    sales / nullif(units, 0) AS mean_price
FROM till_lines
WHERE amount IS NOT NULL
GROUP BY category_name, maker
