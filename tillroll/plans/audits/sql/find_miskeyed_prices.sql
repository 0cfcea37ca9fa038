WITH medians AS (
    SELECT category_name, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM valid_lines GROUP BY category_name
)
SELECT file_name, line_no, location, category_name, unit_price, median_price
FROM valid_lines JOIN medians USING (category_name)
WHERE median_price > 0 AND (unit_price > 10 * median_price OR 10 * unit_price < median_price)
