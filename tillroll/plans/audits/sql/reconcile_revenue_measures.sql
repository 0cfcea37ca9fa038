SELECT location, category_name, count(*) AS line_count,
    count(*) FILTER (amount + line_total IS NULL) AS incomplete_lines,
    count(*) FILTER (line_total < amount) AS lines_below,
    count(*) FILTER (line_total > amount) AS lines_above,
    coalesce(sum(amount) FILTER (line_total IS NOT NULL), 0)::BIGINT AS priced_sales,
    coalesce(sum(line_total) FILTER (amount IS NOT NULL), 0)::BIGINT AS charged_sales,
    charged_sales - priced_sales AS difference
FROM till_lines
GROUP BY location, category_name
