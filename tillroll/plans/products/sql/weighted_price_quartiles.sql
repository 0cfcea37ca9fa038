WITH cumulated AS (
    SELECT location, category_name, unit_price,
        sum(quantity) OVER (PARTITION BY location, category_name ORDER BY unit_price) AS so_far,
        (sum(quantity) OVER (PARTITION BY location, category_name))::BIGINT AS units
    FROM till_lines
    WHERE is_target AND quantity > 0 AND location IS NOT NULL AND unit_price IS NOT NULL
)
SELECT location, category_name, units,
    min(unit_price) FILTER (4 * so_far >= units) AS p25_price,
    min(unit_price) FILTER (2 * so_far >= units) AS median_price,
    min(unit_price) FILTER (4 * so_far >= 3 * units) AS p75_price
FROM cumulated
GROUP BY ALL
