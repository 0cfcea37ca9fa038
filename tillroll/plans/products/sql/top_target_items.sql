WITH items AS (
    SELECT location, item_name, sum(quantity)::BIGINT AS units, sum(amount)::BIGINT AS sales
    FROM till_lines
    WHERE is_target AND location IS NOT NULL AND item_name IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT location,
    (row_number() OVER (PARTITION BY location ORDER BY sales DESC, units DESC, item_name))::INTEGER
        AS sales_rank,
    item_name, units, sales
FROM items
QUALIFY sales_rank <= 10
