WITH usable AS (
    SELECT * FROM till_lines WHERE location IS NOT NULL AND amount + line_total IS NOT NULL
), totals AS (
    SELECT location, sum(line_total)::BIGINT AS total_sales,
        unnest((SELECT list(DISTINCT set_name) FROM category_sets)) AS set_name
    FROM usable GROUP BY location
), parts AS (
    SELECT set_name, location, sum(quantity) AS sold, sum(line_total) AS taken,
        sum(amount) AS priced
    FROM usable JOIN (SELECT DISTINCT * FROM category_sets) USING (category_name) GROUP BY ALL
)
SELECT set_name, location, coalesce(sold, 0)::BIGINT AS units,
    coalesce(taken, 0)::BIGINT AS set_sales, total_sales,
    set_sales / nullif(total_sales, 0) AS share, priced / nullif(sold, 0) AS avg_unit_price
FROM totals LEFT JOIN parts USING (set_name, location)
